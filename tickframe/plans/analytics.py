"""The analytics queries over the tick log, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import cleaning, features, metrics, ordering
from tickframe.plans import storage
from tickframe.plans.inputs import enriched_ticks as _enriched
from tickframe.plans.inputs import (
    DISTINCT_TICKS_SQL,
    ENRICHED_TICKS_SQL,
    PARSED_TICKS_SQL,
    VALID_TICKS_SQL,
    raw_ticks,
    typed_once,
    valid_ticks,
)
from tickframe.session import session_folder


def typed_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ticks of the raw log, strictly typed, one row per seq, from the stored table."""
    folder = session_folder(spark, "tick-store")
    storage.store_ticks(raw_ticks(spark, data_dir), f"{folder}/ticks", f"{folder}/rejects")
    return storage.stored_ticks(spark, f"{folder}/ticks")


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seq that fails strict typing, with the first failing check, from the stored quarantine."""
    folder = session_folder(spark, "tick-store")
    storage.store_rejects(cleaning.tick_rejects(raw_ticks(spark, data_dir)), f"{folder}/rejects")
    return storage.stored_rejects(spark, f"{folder}/rejects").select("seq", "symbol", "reason")


def enriched_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks with momentum and volatility."""
    return _enriched(spark, data_dir)


def weighted_avg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted mean bid and mean ask per symbol and market event."""
    return metrics.weighted_avg_prices(valid_ticks(spark, data_dir))


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean bid, mean ask and tick count per symbol and market event."""
    return metrics.event_metrics(valid_ticks(spark, data_dir))


def order_flow_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks per symbol and order flow."""
    return metrics.order_flow_distribution(valid_ticks(spark, data_dir))


def order_flow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order flow's share of its symbol's valid ticks."""
    return metrics.order_flow_share(metrics.order_flow_distribution(valid_ticks(spark, data_dir)))


def volatility_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, twice the mean volatility."""
    return metrics.volatility_threshold(valid_ticks(spark, data_dir))


def volatility_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks whose volatility is strictly above their symbol's threshold."""
    return metrics.volatility_anomalies(typed_once(spark, data_dir))


def price_volatility_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the Pearson correlation of bid price and volatility."""
    return metrics.price_volatility_corr(_enriched(spark, data_dir))


def rolling_avg_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched tick with its centred eleven-tick mean bid."""
    return ordering.rolling_avg_bid(_enriched(spark, data_dir))


def volatility_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, a 50-bin histogram of the anomalies' volatility."""
    return metrics.volatility_histogram(metrics.volatility_anomalies(typed_once(spark, data_dir)))


def event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks per symbol and market event."""
    return metrics.event_frequency(valid_ticks(spark, data_dir))


def anomaly_share_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and event: ticks, volatility anomalies and their share."""
    return metrics.anomaly_share_by_event(typed_once(spark, data_dir))


def bid_ask_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid-ask spread of every valid tick."""
    return features.bid_ask_spread(valid_ticks(spark, data_dir))


def spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, least and greatest spread per symbol and market event."""
    return metrics.spread_summary(valid_ticks(spark, data_dir))


def avg_ask_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ask per symbol and one-minute bucket."""
    return metrics.avg_ask_over_time(valid_ticks(spark, data_dir))


def event_frequency_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks per symbol, one-minute bucket and market event."""
    return metrics.event_frequency_over_time(valid_ticks(spark, data_dir))


def rolling_avg_bid_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick's symbol mean bid over the ten minutes centred on it."""
    return ordering.rolling_avg_bid_10min(typed_once(spark, data_dir))


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day: ticks, weighted bid, mean ask, mean spread and bid range."""
    return metrics.daily_symbol_summary(valid_ticks(spark, data_dir))


def symbol_liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and hour of day: ticks, median spread and quoted volumes, to rank trading windows."""
    return metrics.liquidity_profile(valid_ticks(spark, data_dir))


def price_shock_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks repriced by the default what-if shock."""
    return features.price_shock(valid_ticks(spark, data_dir))


def shocked_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event metrics over the shocked prices."""
    shocked = features.price_shock(valid_ticks(spark, data_dir))
    return metrics.event_metrics(shocked)


def ml_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ticks with their group's weighted price and event metrics."""
    return metrics.ml_input_table(_enriched(spark, data_dir))


def next_flow_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid tick with the order flow of its symbol's next tick."""
    return ordering.next_flow_label(typed_once(spark, data_dir))


def volatility_top_decile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the ticks above an approximate 90th percentile of volatility."""
    return metrics.volatility_top_decile_approx(_enriched(spark, data_dir))


def recent_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten ticks of each symbol by arrival, raw."""
    return ordering.recent_ticks(raw_ticks(spark, data_dir))


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks that arrived after a later-stamped tick of their symbol."""
    return ordering.out_of_order_ticks(typed_once(spark, data_dir))


def cast_ticks_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numeric fields cast leniently, one row per seq."""
    return cleaning.cast_lenient(raw_ticks(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed numeric codes of order flow and market event, one row per seq."""
    return cleaning.category_codes(raw_ticks(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole-table model input, gaps mean-filled."""
    return cleaning.model_frame(raw_ticks(spark, data_dir))


def recent_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input over each symbol's last 100 ticks, filled within them."""
    return cleaning.recent_model_frame(raw_ticks(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what each query returns, over the
# ``quote_ticks`` table registered as a view. The tests compare the Spark
# plans above with these.
TYPED_TICK_TABLE_SQL = "WITH " + VALID_TICKS_SQL + " SELECT * FROM valid_ticks"

TICK_VALIDATION_SQL = (
    "WITH " + PARSED_TICKS_SQL + " SELECT seq, symbol, reason FROM checked_ticks WHERE reason IS NOT NULL"
)

ENRICHED_TICKS_QUERY_SQL = "WITH " + ENRICHED_TICKS_SQL + " SELECT * FROM enriched_ticks"

WEIGHTED_AVG_PRICES_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, market_event,
       CASE WHEN sum(bid_volume) <> 0 THEN sum(bid_price * bid_volume) / sum(bid_volume) END
         AS weighted_avg_bid_price,
       avg(ask_price) AS avg_ask_price
FROM valid_ticks GROUP BY symbol, market_event"""

EVENT_METRICS_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, market_event, avg(bid_price) AS avg_bid_price, avg(ask_price) AS avg_ask_price,
       count(*) AS event_count
FROM valid_ticks GROUP BY symbol, market_event"""

ORDER_FLOW_DISTRIBUTION_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, order_flow, count(*) AS count FROM valid_ticks GROUP BY symbol, order_flow"""

ORDER_FLOW_SHARE_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, order_flow, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM valid_ticks GROUP BY symbol, order_flow"""

VOLATILITY_THRESHOLD_SQL = "WITH " + ENRICHED_TICKS_SQL + """
SELECT symbol, 2 * avg(volatility) AS threshold FROM enriched_ticks GROUP BY symbol"""

VOLATILITY_ANOMALIES_SQL = "WITH " + ENRICHED_TICKS_SQL + """
SELECT e.* FROM enriched_ticks e
JOIN (SELECT symbol, 2 * avg(volatility) AS threshold FROM enriched_ticks GROUP BY symbol) t
  USING (symbol)
WHERE e.volatility > t.threshold * (1 + 1e-9)"""

PRICE_VOLATILITY_CORR_SQL = "WITH " + ENRICHED_TICKS_SQL + """
SELECT symbol,
       CASE WHEN regr_sxx(volatility, bid_price) * regr_syy(volatility, bid_price) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(volatility, bid_price)
                 / sqrt(regr_sxx(volatility, bid_price) * regr_syy(volatility, bid_price)))) END
         AS correlation
FROM enriched_ticks GROUP BY symbol"""

ROLLING_AVG_BID_SQL = "WITH " + ENRICHED_TICKS_SQL + """
SELECT *, avg(bid_price) OVER (PARTITION BY symbol ORDER BY timestamp, seq
                               ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS rolling_avg_bid
FROM enriched_ticks"""

VOLATILITY_HISTOGRAM_SQL = "WITH " + ENRICHED_TICKS_SQL + """,
anomalies AS (
  SELECT e.symbol, e.volatility FROM enriched_ticks e
  JOIN (SELECT symbol, 2 * avg(volatility) AS threshold FROM enriched_ticks GROUP BY symbol) t
    USING (symbol)
  WHERE e.volatility > t.threshold * (1 + 1e-9)
),
stats AS (
  SELECT symbol, min(volatility) AS lo0, max(volatility) AS hi0,
         (max(volatility) - min(volatility)) / 50 AS w
  FROM anomalies GROUP BY symbol
),
binned AS (
  SELECT a.symbol,
         CASE WHEN s.w = 0 THEN 1 ELSE least(50, CAST(floor((a.volatility - s.lo0) / s.w) AS INT) + 1) END AS bin
  FROM anomalies a JOIN stats s USING (symbol)
),
counts AS (SELECT symbol, bin, count(*) AS count FROM binned GROUP BY symbol, bin),
grid AS (
  SELECT s.symbol, s.lo0, s.w, CAST(b.bin AS INT) AS bin
  FROM stats s, LATERAL (SELECT unnest(range(1, CASE WHEN s.w = 0 THEN 2 ELSE 51 END)) AS bin) b
)
SELECT g.symbol, g.bin, g.lo0 + (g.bin - 1) * g.w AS lo, g.lo0 + g.bin * g.w AS hi,
       CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON g.symbol = c.symbol AND g.bin = c.bin"""

EVENT_FREQUENCY_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, market_event, count(*) AS count FROM valid_ticks GROUP BY symbol, market_event"""

ANOMALY_SHARE_BY_EVENT_SQL = "WITH " + ENRICHED_TICKS_SQL + """
SELECT e.symbol, e.market_event, count(*) AS ticks,
       CAST(sum(CASE WHEN e.volatility > t.threshold * (1 + 1e-9) THEN 1 ELSE 0 END) AS BIGINT) AS anomalies,
       sum(CASE WHEN e.volatility > t.threshold * (1 + 1e-9) THEN 1 ELSE 0 END) / count(*) AS share
FROM enriched_ticks e
JOIN (SELECT symbol, 2 * avg(volatility) AS threshold FROM enriched_ticks GROUP BY symbol) t
  USING (symbol)
GROUP BY e.symbol, e.market_event"""

BID_ASK_SPREAD_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT seq, symbol, timestamp, ask_price - bid_price AS spread FROM valid_ticks"""

SPREAD_SUMMARY_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, market_event, count(*) AS ticks, avg(ask_price - bid_price) AS avg_spread,
       min(ask_price - bid_price) AS min_spread, max(ask_price - bid_price) AS max_spread
FROM valid_ticks GROUP BY symbol, market_event"""

AVG_ASK_OVER_TIME_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, date_trunc('minute', timestamp) AS bucket_start, avg(ask_price) AS avg_ask_price,
       count(*) AS ticks
FROM valid_ticks GROUP BY symbol, date_trunc('minute', timestamp)"""

EVENT_FREQUENCY_OVER_TIME_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, date_trunc('minute', timestamp) AS bucket_start, market_event, count(*) AS count
FROM valid_ticks GROUP BY symbol, date_trunc('minute', timestamp), market_event"""

ROLLING_AVG_BID_10MIN_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT seq, symbol, timestamp, bid_price,
       avg(bid_price) OVER w AS avg_bid_10min, count(*) OVER w AS window_ticks
FROM valid_ticks
WINDOW w AS (PARTITION BY symbol ORDER BY timestamp
             RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING)"""

DAILY_SYMBOL_SUMMARY_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, CAST(timestamp AS DATE) AS day, count(*) AS ticks,
       CASE WHEN sum(bid_volume) <> 0 THEN sum(bid_price * bid_volume) / sum(bid_volume) END
         AS weighted_avg_bid_price,
       avg(ask_price) AS avg_ask_price, avg(ask_price - bid_price) AS avg_spread,
       min(bid_price) AS min_bid, max(bid_price) AS max_bid
FROM valid_ticks GROUP BY symbol, CAST(timestamp AS DATE)"""

SYMBOL_LIQUIDITY_PROFILE_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT symbol, hour(timestamp) AS hour, count(*) AS ticks, median(ask_price - bid_price) AS median_spread,
       sum(bid_volume) AS total_bid_volume, sum(ask_volume) AS total_ask_volume
FROM valid_ticks GROUP BY symbol, hour(timestamp)"""

PRICE_SHOCK_SQL = VALID_TICKS_SQL + """,
chosen AS (
  SELECT *, CAST(('0x' || substr(md5('shock:' || CAST(seq AS VARCHAR)), 1, 8)) AS UBIGINT) % 10 = 0 AS pick
  FROM valid_ticks
),
shocked AS (
  SELECT seq, symbol, market_event,
         CASE WHEN pick AND market_event = 'SPIKE'
                THEN CAST(floor((CAST(round(CAST(bid_price AS DECIMAL(38, 6)), 2) * 100 AS DECIMAL(30, 0)) * 11 + 5) / 10) / 100 AS DOUBLE)
              WHEN pick AND market_event = 'DROP'
                THEN CAST(floor((CAST(round(CAST(bid_price AS DECIMAL(38, 6)), 2) * 100 AS DECIMAL(30, 0)) * 9 + 5) / 10) / 100 AS DOUBLE)
              ELSE bid_price END AS bid_price,
         CASE WHEN pick AND market_event = 'SPIKE'
                THEN CAST(floor((CAST(round(CAST(ask_price AS DECIMAL(38, 6)), 2) * 100 AS DECIMAL(30, 0)) * 11 + 5) / 10) / 100 AS DOUBLE)
              WHEN pick AND market_event = 'DROP'
                THEN CAST(floor((CAST(round(CAST(ask_price AS DECIMAL(38, 6)), 2) * 100 AS DECIMAL(30, 0)) * 9 + 5) / 10) / 100 AS DOUBLE)
              ELSE ask_price END AS ask_price,
         coalesce(pick AND market_event IN ('SPIKE', 'DROP'), false) AS shocked
  FROM chosen
)"""

PRICE_SHOCK_WHATIF_SQL = "WITH " + PRICE_SHOCK_SQL + " SELECT * FROM shocked"

SHOCKED_EVENT_METRICS_SQL = "WITH " + PRICE_SHOCK_SQL + """
SELECT symbol, market_event, avg(bid_price) AS avg_bid_price, avg(ask_price) AS avg_ask_price,
       count(*) AS event_count
FROM shocked GROUP BY symbol, market_event"""

ML_INPUT_TABLE_SQL = "WITH " + ENRICHED_TICKS_SQL + """
SELECT e.*, m.weighted_avg_bid_price, m.avg_bid_price, m.avg_ask_price, m.event_count
FROM enriched_ticks e
JOIN (SELECT symbol, market_event,
             CASE WHEN sum(bid_volume) <> 0 THEN sum(bid_price * bid_volume) / sum(bid_volume) END
               AS weighted_avg_bid_price,
             avg(bid_price) AS avg_bid_price, avg(ask_price) AS avg_ask_price, count(*) AS event_count
      FROM enriched_ticks GROUP BY symbol, market_event) m
  ON e.symbol = m.symbol AND e.market_event IS NOT DISTINCT FROM m.market_event"""

NEXT_FLOW_LABEL_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT seq, symbol, order_flow, next_order_flow FROM (
  SELECT seq, symbol, order_flow,
         lead(order_flow) OVER w AS next_order_flow, lead(seq) OVER w AS next_seq
  FROM valid_ticks WINDOW w AS (PARTITION BY symbol ORDER BY timestamp, seq)
) WHERE next_seq IS NOT NULL"""

RECENT_TICKS_SQL = "WITH " + DISTINCT_TICKS_SQL + """
SELECT seq, symbol, timestamp, bid_price, ask_price, bid_volume, ask_volume, order_flow,
       market_event, CAST(position AS INT) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) AS position
      FROM distinct_ticks)
WHERE position <= 10"""

OUT_OF_ORDER_TICKS_SQL = "WITH " + VALID_TICKS_SQL + """
SELECT seq, symbol, timestamp, prior_max_timestamp,
       CAST(epoch(prior_max_timestamp) - epoch(timestamp) AS BIGINT) AS lag_seconds
FROM (SELECT *, max(timestamp) OVER (PARTITION BY symbol ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS prior_max_timestamp
      FROM valid_ticks)
WHERE timestamp < prior_max_timestamp"""
