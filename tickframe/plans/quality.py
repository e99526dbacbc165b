"""Data-quality queries over the raw tick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import quality
from tickframe.plans.inputs import raw_ticks


def replayed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seqs the feed delivered more than once."""
    return quality.replayed_ticks(raw_ticks(spark, data_dir))


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol data-quality summary of the raw log."""
    return quality.tick_quality_report(raw_ticks(spark, data_dir))


# Reference SQL (DuckDB dialect) of the quality queries.
REPLAYED_TICKS_SQL = """
SELECT seq, any_value(symbol) AS symbol, count(*) AS copies
FROM quote_ticks GROUP BY seq HAVING count(*) > 1"""


def _report_sql() -> str:
    from tickframe.plans.inputs import PARSED_TICKS_SQL
    return "WITH " + PARSED_TICKS_SQL + """,
late AS (
  SELECT symbol, count(*) AS late_ticks FROM (
    SELECT symbol, ts, max(ts) OVER (PARTITION BY symbol ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM checked_ticks WHERE reason IS NULL)
  WHERE ts < prior_max GROUP BY symbol),
per_symbol AS (
  SELECT symbol, count(*) AS ticks,
         count(*) FILTER (WHERE reason IS NULL) AS valid_ticks,
         count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
         count(*) FILTER (WHERE reason IN ('bad_bid_price', 'bad_ask_price')) AS bad_price,
         count(*) FILTER (WHERE reason IN ('bad_bid_volume', 'bad_ask_volume')) AS bad_volume,
         count(*) FILTER (WHERE reason IS NULL AND coalesce(order_flow NOT IN ('BUY', 'SELL', 'HOLD'), true))
           AS odd_order_flow,
         count(*) FILTER (WHERE reason IS NULL AND coalesce(market_event NOT IN ('NORMAL', 'SPIKE', 'DROP'), true))
           AS odd_market_event
  FROM checked_ticks GROUP BY symbol),
raw_rows AS (SELECT symbol, count(*) AS raw_rows FROM quote_ticks GROUP BY symbol)
SELECT r.symbol, r.raw_rows, coalesce(p.ticks, 0) AS ticks, coalesce(p.valid_ticks, 0) AS valid_ticks,
       coalesce(p.bad_timestamp, 0) AS bad_timestamp, coalesce(p.bad_price, 0) AS bad_price,
       coalesce(p.bad_volume, 0) AS bad_volume, coalesce(p.odd_order_flow, 0) AS odd_order_flow,
       coalesce(p.odd_market_event, 0) AS odd_market_event, coalesce(l.late_ticks, 0) AS late_ticks
FROM raw_rows r LEFT JOIN per_symbol p USING (symbol) LEFT JOIN late l USING (symbol)"""


TICK_QUALITY_REPORT_SQL = _report_sql()
