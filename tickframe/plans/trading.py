"""The queries over trades and orders: what they paid against the quotes, and how prices moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import trading
from tickframe.plans.inputs import VALID_TICKS_SQL, valid_ticks
from tickframe.session import written_table
from tickframe.sources.ticks import table_path


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trades"))


def _quotes(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """The middle of every valid quote, written so that the log is parsed once."""
    return written_table(trading.mid_quotes(valid_ticks(spark, data_dir), *also), "mid-quotes")


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted trade with the quote that stood when it happened, its effective spread and who started it."""
    return trading.trade_quote_match(_trades(spark, data_dir), _quotes(spark, data_dir))


def order_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each desk order's executions cost against the quote at placing, with the market's average price."""
    orders = spark.read.parquet(table_path(data_dir, "desk_orders"))
    return trading.order_cost_report(orders, _trades(spark, data_dir), _quotes(spark, data_dir))


def event_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far prices moved one, five and ten minutes after normal, spike and drop ticks, per symbol."""
    return trading.event_price_impact(_quotes(spark, data_dir, "market_event"))


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute price bars of every symbol's trades."""
    return trading.trade_bars(_trades(spark, data_dir))


# Reference SQL (DuckDB dialect). ``counted_trades`` and ``quotes`` are shared.
COUNTED_TRADES_SQL = """counted_trades AS (
  SELECT * FROM trades WHERE isfinite(price) AND price > 0 AND volume > 0
)"""

QUOTES_SQL = VALID_TICKS_SQL + """,
quotes AS (SELECT *, (bid_price + ask_price) / 2 AS mid FROM valid_ticks),
standing_quotes AS (
  SELECT symbol, timestamp, max(seq) AS seq, arg_max(mid, seq) AS mid FROM quotes GROUP BY symbol, timestamp
)"""

TRADE_QUOTE_MATCH_SQL = f"""WITH {QUOTES_SQL}, {COUNTED_TRADES_SQL}
SELECT t.trade_id, t.symbol, t.traded_at, t.price, t.volume, q.seq AS quote_seq, q.mid AS mid_price,
       CASE WHEN abs(price - mid) <= 0.000001 THEN 0 ELSE 2 * abs(price - mid) END AS effective_spread,
       CASE WHEN price - mid > 0.000001 THEN 'BUY' WHEN mid - price > 0.000001 THEN 'SELL' END AS aggressor
FROM counted_trades t ASOF LEFT JOIN standing_quotes q ON t.symbol = q.symbol AND t.traded_at >= q.timestamp
"""

ORDER_COST_REPORT_SQL = f"""WITH {QUOTES_SQL}, {COUNTED_TRADES_SQL},
fills AS (
  SELECT order_id, count(*) AS fills, sum(volume) AS filled_volume, sum(price * volume) / sum(volume) AS avg_fill_price,
         max(traded_at) AS last_fill
  FROM counted_trades GROUP BY order_id
),
filled AS (
  SELECT o.*, q.mid AS arrival_mid, f.fills, f.filled_volume, f.avg_fill_price, f.last_fill
  FROM desk_orders o
  ASOF LEFT JOIN standing_quotes q ON o.symbol = q.symbol AND o.placed_at >= q.timestamp
  LEFT JOIN fills f ON o.order_id = f.order_id
),
market AS (
  SELECT order_id, sum(price * volume) / sum(volume) AS market_vwap
  FROM (SELECT f.order_id, t.price, t.volume FROM filled f JOIN counted_trades t
        ON t.symbol = f.symbol AND t.traded_at BETWEEN f.placed_at AND f.last_fill)
  GROUP BY order_id
),
costs AS (
  SELECT *, CASE WHEN arrival_mid > 0 THEN 10000 * (avg_fill_price - arrival_mid) / arrival_mid END
            * CASE upper(regexp_replace(side, '^\\s+|\\s+$', '', 'g')) WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END AS cost
  FROM filled LEFT JOIN market USING (order_id)
)
SELECT order_id, symbol, coalesce(fills, 0) AS fills, CAST(coalesce(filled_volume, 0) AS BIGINT) AS filled_volume,
       avg_fill_price, arrival_mid, market_vwap, CASE WHEN abs(cost) < 0.000001 THEN 0 ELSE cost END AS slippage_bps
FROM costs
"""

EVENT_PRICE_IMPACT_SQL = f"""WITH {QUOTES_SQL},
asked AS (
  SELECT symbol, market_event, h AS horizon_minutes, mid, timestamp + to_minutes(h) AS later
  FROM quotes, (SELECT unnest([1, 5, 10])::INTEGER AS h) WHERE mid > 0
  AND timestamp + to_minutes(h) <= (SELECT max(timestamp) FROM quotes last WHERE last.symbol = quotes.symbol)
)
SELECT a.symbol, market_event, horizon_minutes, count(*) AS ticks,
       count(*) FILTER (abs(q.mid - a.mid) > 0.000001) AS moved, avg(10000 * (q.mid - a.mid) / a.mid) AS avg_move_bps
FROM asked a ASOF JOIN standing_quotes q ON a.symbol = q.symbol AND a.later >= q.timestamp
GROUP BY ALL
"""

TRADE_BARS_SQL = f"""WITH {COUNTED_TRADES_SQL}
SELECT symbol, date_trunc('minute', traded_at) AS bar_start, arg_min(price, (traded_at, trade_id)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (traded_at, trade_id)) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, sum(price * volume) / sum(volume) AS vwap, count(*) AS trades
FROM counted_trades GROUP BY symbol, bar_start
"""
