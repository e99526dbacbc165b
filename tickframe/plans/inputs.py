"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.cleaning import typed_ticks
from tickframe.operators.features import enrich
from tickframe.session import written_table
from tickframe.sources.ticks import read_raw_ticks, table_path


def raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_ticks(spark, table_path(data_dir, "quote_ticks"))


def valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_ticks(raw_ticks(spark, data_dir))


def typed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ticks, parsed and written once, for queries that read them several times."""
    return written_table(valid_ticks(spark, data_dir), "typed-ticks")


def enriched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(typed_once(spark, data_dir))


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "feed_responses"))


def flow_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "flow_predictions"))


# Reference SQL (DuckDB dialect) for the shared inputs of the tick queries,
# used by the tests to check the Spark plans. ``DISTINCT_TICKS_SQL`` reduces
# the log to one row per seq (copies are identical rows); ``VALID_TICKS_SQL``
# types it strictly and keeps the rows that parse; ``ENRICHED_TICKS_SQL``
# adds momentum and volatility.
DISTINCT_TICKS_SQL = "distinct_ticks AS (SELECT DISTINCT * FROM quote_ticks)"

PARSED_TICKS_SQL = DISTINCT_TICKS_SQL + r""",
parsed_ticks AS (
  SELECT seq, symbol, source_file, timestamp AS raw_timestamp, bid_price AS raw_bid_price,
         ask_price AS raw_ask_price, bid_volume AS raw_bid_volume, ask_volume AS raw_ask_volume,
         order_flow, market_event,
         CASE WHEN regexp_full_match(timestamp, '\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s*')
               AND CAST(substr(regexp_extract(timestamp, '^\s*(.*?)\s*$', 1), 18, 2) AS INT) < 60
              THEN CAST(try_strptime(regexp_extract(timestamp, '^\s*(.*?)\s*$', 1), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
         END AS ts,
         CASE WHEN regexp_full_match(bid_price, '\s*[+-]?\d+(\.\d+)?\s*')
              THEN CAST(regexp_extract(bid_price, '^\s*(.*?)\s*$', 1) AS DOUBLE) END AS bid,
         CASE WHEN regexp_full_match(ask_price, '\s*[+-]?\d+(\.\d+)?\s*')
              THEN CAST(regexp_extract(ask_price, '^\s*(.*?)\s*$', 1) AS DOUBLE) END AS ask,
         CASE WHEN regexp_full_match(bid_volume, '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_extract(bid_volume, '^\s*(.*?)\s*$', 1) AS INTEGER) END AS bid_v,
         CASE WHEN regexp_full_match(ask_volume, '\s*[+-]?\d+\s*')
              THEN TRY_CAST(regexp_extract(ask_volume, '^\s*(.*?)\s*$', 1) AS INTEGER) END AS ask_v
  FROM distinct_ticks
),
checked_ticks AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN bid IS NULL THEN 'bad_bid_price'
                 WHEN ask IS NULL THEN 'bad_ask_price' WHEN bid_v IS NULL THEN 'bad_bid_volume'
                 WHEN ask_v IS NULL THEN 'bad_ask_volume' END AS reason
  FROM parsed_ticks
)"""

VALID_TICKS_SQL = PARSED_TICKS_SQL + """,
valid_ticks AS (
  SELECT seq, symbol, ts AS timestamp, bid AS bid_price, ask AS ask_price,
         bid_v AS bid_volume, ask_v AS ask_volume, order_flow, market_event
  FROM checked_ticks WHERE reason IS NULL
)"""

ENRICHED_TICKS_SQL = VALID_TICKS_SQL + """,
enriched_ticks AS (
  SELECT v.*, bid_price - ask_price AS momentum,
         (bid_price - avg(bid_price) OVER (PARTITION BY symbol)) * (bid_price - avg(bid_price) OVER (PARTITION BY symbol)) AS volatility
  FROM valid_ticks v
)"""
