"""Each tick query equals its reference SQL in DuckDB, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tickframe.plans import analytics as A

CASES = [
    (A.typed_tick_table, A.TYPED_TICK_TABLE_SQL),
    (A.tick_validation, A.TICK_VALIDATION_SQL),
    (A.enriched_ticks, A.ENRICHED_TICKS_QUERY_SQL),
    (A.weighted_avg_prices, A.WEIGHTED_AVG_PRICES_SQL),
    (A.event_metrics, A.EVENT_METRICS_SQL),
    (A.order_flow_distribution, A.ORDER_FLOW_DISTRIBUTION_SQL),
    (A.order_flow_share, A.ORDER_FLOW_SHARE_SQL),
    (A.volatility_threshold, A.VOLATILITY_THRESHOLD_SQL),
    (A.volatility_anomalies, A.VOLATILITY_ANOMALIES_SQL),
    (A.price_volatility_corr, A.PRICE_VOLATILITY_CORR_SQL),
    (A.rolling_avg_bid, A.ROLLING_AVG_BID_SQL),
    (A.volatility_histogram, A.VOLATILITY_HISTOGRAM_SQL),
    (A.event_frequency, A.EVENT_FREQUENCY_SQL),
    (A.anomaly_share_by_event, A.ANOMALY_SHARE_BY_EVENT_SQL),
    (A.bid_ask_spread, A.BID_ASK_SPREAD_SQL),
    (A.spread_summary, A.SPREAD_SUMMARY_SQL),
    (A.avg_ask_over_time, A.AVG_ASK_OVER_TIME_SQL),
    (A.event_frequency_over_time, A.EVENT_FREQUENCY_OVER_TIME_SQL),
    (A.rolling_avg_bid_10min, A.ROLLING_AVG_BID_10MIN_SQL),
    (A.daily_symbol_summary, A.DAILY_SYMBOL_SUMMARY_SQL),
    (A.symbol_liquidity_profile, A.SYMBOL_LIQUIDITY_PROFILE_SQL),
    (A.price_shock_whatif, A.PRICE_SHOCK_WHATIF_SQL),
    (A.shocked_event_metrics, A.SHOCKED_EVENT_METRICS_SQL),
    (A.ml_input_table, A.ML_INPUT_TABLE_SQL),
    (A.next_flow_label, A.NEXT_FLOW_LABEL_SQL),
    (A.recent_ticks, A.RECENT_TICKS_SQL),
    (A.out_of_order_ticks, A.OUT_OF_ORDER_TICKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_at_sf001(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_liquidity_profile_matches_brute_force(spark):
    """Exact median per symbol and hour against Python's, on hand-built groups.

    The groups cover an odd and an even count, tied spreads, a crossed quote,
    NULL prices and a group with no spread at all.
    """
    import statistics
    from datetime import datetime

    from tickframe.operators.metrics import liquidity_profile
    from tickframe.schema import TYPED_SCHEMA

    def tick(seq, symbol, hour, bid, ask, bv=1, av=2):
        return (seq, symbol, datetime(2024, 1, 2, hour, seq % 60), bid, ask, bv, av, "BUY", "NORMAL")

    rows = [
        tick(1, "A", 9, 10.0, 10.5),
        tick(2, "A", 9, 10.0, 10.1),
        tick(3, "A", 9, 10.0, 10.9),
        tick(4, "A", 10, 10.0, 10.2),
        tick(5, "A", 10, 10.0, 10.2),
        tick(6, "A", 10, 10.0, 10.6),
        tick(7, "A", 10, 10.0, 11.0),
        tick(8, "B", 9, 5.0, 4.9),
        tick(9, "B", 9, None, 5.0),
        tick(10, "B", 9, 5.0, 5.3, bv=None),
        tick(11, "C", 0, None, 7.0, bv=4, av=5),
        tick(12, None, 23, 1.0, 1.25),
    ]
    got = {
        (r.symbol, r.hour): (r.ticks, r.median_spread, r.total_bid_volume, r.total_ask_volume)
        for r in liquidity_profile(spark.createDataFrame(rows, TYPED_SCHEMA)).collect()
    }
    expected = {}
    for key in {(r[1], r[2].hour) for r in rows}:
        group = [r for r in rows if (r[1], r[2].hour) == key]
        spreads = [r[4] - r[3] for r in group if r[3] is not None and r[4] is not None]
        bids = [r[5] for r in group if r[5] is not None]
        expected[key] = (
            len(group),
            statistics.median(spreads) if spreads else None,
            sum(bids) if bids else None,
            sum(r[6] for r in group),
        )
    assert got.keys() == expected.keys()
    for key, (ticks, median, bid_volume, ask_volume) in expected.items():
        g = got[key]
        assert (g[0], g[2], g[3]) == (ticks, bid_volume, ask_volume), key
        if median is None:
            assert g[1] is None, key
        else:
            assert abs(g[1] - median) < 1e-12, key
