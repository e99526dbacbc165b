"""Data-quality views of the raw log: replays, rejects, odd categories, late ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.cleaning import parsed_once, parse_strict
from tickframe.session import written_table
from tickframe.sources.ticks import distinct_ticks
from tickframe.operators.ordering import out_of_order_ticks
from tickframe.schema import MARKET_EVENT_CODES, ORDER_FLOW_CODES


def replayed_ticks(raw: DataFrame) -> DataFrame:
    """Seqs delivered more than once, with their symbol and number of copies."""
    # Copies of a seq are identical rows, so grouping on (seq, symbol) is
    # grouping on seq, and keeps the aggregate hash-based.
    copies = raw.groupBy("seq", "symbol").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1).select("seq", "symbol", "copies")


def tick_quality_report(raw: DataFrame) -> DataFrame:
    """Per symbol: raw rows, distinct ticks, valid ticks, rejects by kind, odd categories, late ticks.

    One pass types every distinct seq and writes its flags; they then fold into one
    per-symbol aggregate, and the late-tick counts join on the symbol.
    """
    raw_rows = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("raw_rows"))
    columns = ["seq", "symbol", "order_flow", "market_event", "timestamp_typed", "reason"]
    parsed = written_table(parsed_once(parse_strict(distinct_ticks(raw.drop("source_file"))), columns), "parsed-ticks")
    reason = F.col("reason")
    valid = reason.isNull()
    odd_flow = valid & ~F.coalesce(F.col("order_flow").isin(*ORDER_FLOW_CODES), F.lit(False))
    odd_event = valid & ~F.coalesce(F.col("market_event").isin(*MARKET_EVENT_CODES), F.lit(False))

    def n(cond):
        return F.sum(cond.cast("bigint"))

    per_symbol = parsed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        n(valid).alias("valid_ticks"),
        n(reason == "bad_timestamp").alias("bad_timestamp"),
        n(reason.isin("bad_bid_price", "bad_ask_price")).alias("bad_price"),
        n(reason.isin("bad_bid_volume", "bad_ask_volume")).alias("bad_volume"),
        n(odd_flow).alias("odd_order_flow"),
        n(odd_event).alias("odd_market_event"),
    )
    typed = parsed.where(valid).select(
        "seq", "symbol", F.col("timestamp_typed").alias("timestamp")
    )
    late = out_of_order_ticks(typed).groupBy("symbol").agg(F.count(F.lit(1)).alias("late_ticks"))
    out = raw_rows.join(per_symbol, "symbol", "left").join(late, "symbol", "left")
    counts = ["ticks", "valid_ticks", "bad_timestamp", "bad_price", "bad_volume",
              "odd_order_flow", "odd_market_event", "late_ticks"]
    return out.select(
        "symbol",
        "raw_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
