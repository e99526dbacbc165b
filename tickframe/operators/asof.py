"""Looking up what stood at a moment: the latest quote, or running totals, as of given times.

Both lookups put the moments asked for among the events of their group and run
one window over them. The window is cut into blocks of time, so a hot symbol
is spread over many tasks. What earlier blocks hand on (the latest quote, or
the totals so far) comes from one row per block, and joins the block as one
more event at its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.functions.parsing import day_seconds

BLOCK_SECONDS = 3600
# Order of rows at one moment: totals before it, its events, then lookups that include them.
_BEFORE, _EVENT, _AFTER = 0, 1, 2


def _block(at: Column, block_seconds: int) -> Column:
    """The block of a moment; a lookup without a moment gets the first block, which no event is in."""
    return F.coalesce(F.floor(day_seconds(at) / block_seconds), F.lit(-(1 << 62)))


def _merge(events: DataFrame, rows: DataFrame, by: list[str], ts: str, at: str, event: Column,
           order: Column, block_seconds: int) -> DataFrame:
    """Events and lookups as one table: ``_event`` or ``_row`` is set, beside group, block, time and order."""
    marked = events.select(*by, _block(F.col(ts), block_seconds).alias("_block"), F.col(ts).alias("_at"),
                           F.lit(_EVENT).alias("_order"), event.alias("_event"))
    asked = rows.select(*by, _block(F.col(at), block_seconds).alias("_block"), F.col(at).alias("_at"),
                        order.alias("_order"), F.struct(*rows.columns).alias("_row"))
    return marked.unionByName(asked, allowMissingColumns=True)


def standing(rows: DataFrame, quotes: DataFrame, by: list[str], at: str, values: list[str], ts: str = "timestamp",
             tie: str = "seq", out: str = "quote", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``rows`` with the quote of their group that stood at ``at``, as a struct ``out`` of ``values``.

    That is the quote with the latest ``ts`` not after ``at``, and of those the
    one with the largest ``tie``. It is null before the group's first quote and
    where ``at`` is null.
    """
    quote = F.struct(F.col(ts).alias("_ts"), F.col(tie).alias("_tie"), F.struct(*values).alias("_values"))
    merged = _merge(quotes, rows, by, ts, at, quote, F.lit(_AFTER), block_seconds)
    # Quotes compare by time, then tie, so the latest one is the greatest.
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy(*by, "_block").agg(F.max("_event").alias("_last")).select(
        *by, "_block", F.max("_last").over(earlier).alias("_event"))
    carried = carried.where("_event IS NOT NULL").withColumns({"_at": F.col("_event._ts"), "_order": F.lit(_EVENT)})
    so_far = Window.partitionBy(*by, "_block").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.unionByName(carried, allowMissingColumns=True).withColumn("_event", F.max("_event").over(so_far))
    return found.where("_row IS NOT NULL").select("_row.*", F.col("_event._values").alias(out))


def totals_at(rows: DataFrame, events: DataFrame, by: list[str], at: str, sums: dict[str, Column], included: str,
              ts: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``rows`` with the sums of their group's events up to ``at``; 0 if there are none or ``at`` is null.

    ``sums`` maps a new column to what it adds up, never null. The boolean column
    ``included`` says whether events at ``at`` itself count.
    """
    order = F.when(F.col(included), _AFTER).otherwise(_BEFORE)
    merged = _merge(events, rows, by, ts, at, F.struct(*[value.alias(name) for name, value in sums.items()]),
                    order, block_seconds)

    def add(window: Window | None = None) -> list[Column]:
        total = [F.sum(F.col("_event")[name]) for name in sums]
        return [(t.over(window) if window else t).alias(name) for t, name in zip(total, sums)]

    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = merged.groupBy(*by, "_block").agg(*add())
    carried = per_block.select(*by, "_block", *[F.sum(name).over(earlier).alias(f"_{name}") for name in sums])
    so_far = Window.partitionBy(*by, "_block").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    # Sums of decimals get wider with every step, so what is carried stands beside the events.
    first = carried.withColumns({"_at": F.lit(None).cast("timestamp_ntz"), "_order": F.lit(-1)})
    found = merged.unionByName(first, allowMissingColumns=True).select(
        "_row", *add(so_far), *[F.max(f"_{name}").over(Window.partitionBy(*by, "_block").orderBy("_at", "_order")).alias(f"_{name}")
                                for name in sums])
    return found.where("_row IS NOT NULL").select(
        "_row.*", *[(F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums])
