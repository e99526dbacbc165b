"""Typing the raw log: strict typing with rejection reasons, and lenient casts.

Strict typing is what the analytics use: a tick whose timestamp, prices or
volumes do not parse exactly is set aside with the first reason it fails.
Lenient casting is what the model input uses: unparseable text becomes NULL
and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.parsing import (
    code_of,
    finite,
    lenient_number,
    lenient_timestamp,
    strict_decimal,
    strict_int32,
    strict_timestamp,
)
from tickframe.schema import (
    MARKET_EVENT_CODES,
    ORDER_FLOW_CODES,
    TYPED_COLUMNS,
)
from tickframe.session import written_table
from tickframe.sources.ticks import distinct_ticks, newest_ticks

NUMERIC_FIELDS = ["bid_price", "ask_price", "bid_volume", "ask_volume"]
MODEL_FILL_COLUMNS = NUMERIC_FIELDS + ["order_flow", "market_event"]


def parse_strict(raw: DataFrame) -> DataFrame:
    """Raw rows with their strictly parsed fields and the first failing check.

    ``reason`` is NULL for a valid tick. The typed columns are kept under
    their own names with a ``_typed`` suffix so the raw text stays available
    for quarantine.
    """
    parsed = raw.select(
        "*",
        strict_timestamp("timestamp").alias("timestamp_typed"),
        strict_decimal("bid_price").alias("bid_price_typed"),
        strict_decimal("ask_price").alias("ask_price_typed"),
        strict_int32("bid_volume").alias("bid_volume_typed"),
        strict_int32("ask_volume").alias("ask_volume_typed"),
    )
    # The reason reads the parsed columns, so each field is parsed once.
    reason = (
        F.when(F.col("timestamp_typed").isNull(), F.lit("bad_timestamp"))
        .when(F.col("bid_price_typed").isNull(), F.lit("bad_bid_price"))
        .when(F.col("ask_price_typed").isNull(), F.lit("bad_ask_price"))
        .when(F.col("bid_volume_typed").isNull(), F.lit("bad_bid_volume"))
        .when(F.col("ask_volume_typed").isNull(), F.lit("bad_ask_volume"))
    )
    return parsed.withColumn("reason", reason)


def typed_projection(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "seq",
        "symbol",
        F.col("timestamp_typed").alias("timestamp"),
        F.col("bid_price_typed").alias("bid_price"),
        F.col("ask_price_typed").alias("ask_price"),
        F.col("bid_volume_typed").alias("bid_volume"),
        F.col("ask_volume_typed").alias("ask_volume"),
        "order_flow",
        "market_event",
    )


def parsed_once(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the parsed rows, unchanged, behind a generator.

    A filter on a parsed column would otherwise be pushed below the
    projection that parses, with the parse expressions copied into it, so
    every field would be parsed twice. A filter on a generator's output
    stays above it; ``inline`` of a one-element array is a cheap,
    code-generated pass-through.
    """
    return parsed.select(F.inline(F.array(F.struct(*columns))))


def parsed_log(raw: DataFrame) -> DataFrame:
    """Every seq of the log once, with its parsed fields and ``reason``, written for jobs that read them several times.

    ``typed_ticks``, ``tick_rejects`` and ``tick_validation`` take it as ``parsed`` and then don't read the log itself.
    """
    parsed = parse_strict(distinct_ticks(raw.drop("source_file")))
    return written_table(parsed.drop("timestamp", *NUMERIC_FIELDS), "parsed-ticks")


def typed_ticks(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The valid ticks, one row per seq, strictly typed.

    The copies are dropped first, so each seq is parsed once and the
    parsing runs on the evenly hashed shuffle partitions rather than on the
    scan's splits, whose sizes follow the files.
    """
    if parsed is None:
        parsed = parse_strict(distinct_ticks(raw.drop("source_file")))
        parsed = parsed_once(parsed, [c for c in parsed.columns if c not in NUMERIC_FIELDS + ["timestamp"]])
    return typed_projection(parsed.where(F.col("reason").isNull())).select(*TYPED_COLUMNS)


def tick_rejects(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The raw rows that fail strict typing, one per seq, with their reason; with ``parsed``, its rows that do."""
    if parsed is None:
        parsed = parse_strict(distinct_ticks(raw))
        parsed = parsed_once(parsed, [c for c in parsed.columns if not c.endswith("_typed")])
    return parsed.where(F.col("reason").isNotNull())


def tick_validation(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every seq that fails strict typing, with the first reason it fails."""
    return tick_rejects(raw, parsed).select("seq", "symbol", "reason")


def cast_lenient(raw: DataFrame) -> DataFrame:
    """One row per seq; numbers and timestamp cast leniently, categories unchanged."""
    # Copies are found among the cast fields, which are shorter: tasks hold many rows in memory for that.
    return _finite_numbers(distinct_ticks(raw.drop("source_file"), prepare=_parsed_fields))


def cast_fields(ticks: DataFrame) -> DataFrame:
    """Each row with its numbers and timestamp cast leniently, categories unchanged."""
    return _finite_numbers(_parsed_fields(ticks))


def _parsed_fields(ticks: DataFrame) -> DataFrame:
    # Behind a generator, as in ``parsed_once``: means and gaps that read a number don't parse it again.
    numbers = F.inline(F.array(F.struct(*[lenient_number(c).alias(f"{c}_parsed") for c in NUMERIC_FIELDS])))
    return ticks.select(
        "seq", "symbol", lenient_timestamp("timestamp").alias("timestamp"), "order_flow", "market_event", numbers)


def _finite_numbers(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "seq",
        "symbol",
        "timestamp",
        *[finite(f"{c}_parsed").alias(c) for c in NUMERIC_FIELDS],
        "order_flow",
        "market_event",
    )


def category_codes(raw: DataFrame) -> DataFrame:
    """The fixed numeric codes of order flow and market event, one row per seq."""
    # Coded first, so that the copies are found among three short columns.
    return raw.select(
        "seq",
        code_of("order_flow", ORDER_FLOW_CODES).cast("int").alias("order_flow_code"),
        code_of("market_event", MARKET_EVENT_CODES).cast("int").alias("market_event_code"),
    ).distinct()


def _coded(lenient: DataFrame) -> DataFrame:
    return lenient.select(
        "seq",
        "symbol",
        "timestamp",
        *NUMERIC_FIELDS,
        code_of("order_flow", ORDER_FLOW_CODES).cast("double").alias("order_flow"),
        code_of("market_event", MARKET_EVENT_CODES).cast("double").alias("market_event"),
    )


def fill_with_means(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Replace NULLs by the mean of the column's non-NULL values, over the table or per ``by`` group.

    For the whole table the means are scalar subqueries, which the optimizer
    merges into one aggregate evaluated once; per group they are one row per
    group joined back on the key.
    """
    if by:
        stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
        joined = df.join(stats, on=by, how="left")
        fill = {c: F.col(f"_mean_{c}") for c in columns}
    else:
        joined = df
        fill = {c: df.agg(F.avg(c)).scalar() for c in columns}
    filled = [F.coalesce(F.col(c), fill[c]).alias(c) if c in columns else F.col(c) for c in df.columns]
    return joined.select(*filled)


def model_frame(raw: DataFrame, also: list[str] = ["symbol", "timestamp"]) -> DataFrame:
    """The model input over the whole log: lenient numbers, category codes, gaps mean-filled.

    The features need neither symbol nor timestamp; left out of ``also``, they are not parsed.
    """
    coded = _coded(cast_lenient(raw)).select("seq", *also, *MODEL_FILL_COLUMNS)
    # Written, as each mean and the gaps read it: the log is parsed once.
    return fill_with_means(written_table(coded, "coded-ticks"), MODEL_FILL_COLUMNS)


def recent_model_frame(raw: DataFrame, last_n: int = 100) -> DataFrame:
    """The model input as the model job builds it: each symbol's last ``last_n`` seqs, filled within them.

    The cut comes before the parsing and the means, so the rest of the log is never parsed.
    """
    # Written, as the means and the gaps read it: the log is searched for its newest ticks once.
    newest = written_table(_coded(cast_fields(newest_ticks(raw, last_n))), "newest-ticks")
    return fill_with_means(newest, MODEL_FILL_COLUMNS, by=["symbol"])
