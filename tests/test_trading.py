"""Trades and orders against the quotes: the whole queries against SQL, and the lookups row by row."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickframe.operators import asof, trading
from tickframe.plans import trading as plans

START = datetime(2024, 3, 4, 9)
QUERIES = [
    (plans.trade_quote_match, plans.TRADE_QUOTE_MATCH_SQL),
    (plans.order_cost_report, plans.ORDER_COST_REPORT_SQL),
    (plans.event_price_impact, plans.EVENT_PRICE_IMPACT_SQL),
    (plans.trade_bars, plans.TRADE_BARS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=lambda x: getattr(x, "__name__", ""))
def test_same_as_sql(spark, folder, query, sql):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, data), data, sql, rel=1e-7)


@pytest.fixture(scope="module")
def moments():
    """Made-up events and lookups of a hot and a quiet symbol, with ties, gaps of hours and no time at all."""
    rng = random.Random(11)
    symbols = ["HOT"] * 5 + ["QUIET", None]
    def at():
        return START + timedelta(seconds=rng.choice([rng.randrange(40), rng.randrange(20_000)]), milliseconds=rng.choice([0, 500]))
    events = [(k, rng.choice(symbols), at(), float(rng.randrange(1, 90))) for k in range(150)]
    rows = [(k, rng.choice(symbols), rng.choice([at(), at(), at(), None]), rng.random() < 0.5) for k in range(150)]
    return events, rows


@pytest.mark.parametrize("block_seconds", [1, 60, 10**6])
def test_standing_quote(spark, moments, block_seconds):
    events, rows = moments
    found = asof.standing(spark.createDataFrame(rows, "id int, symbol string, at timestamp_ntz, included boolean"),
                          spark.createDataFrame(events, "seq int, symbol string, timestamp timestamp_ntz, price double"),
                          ["symbol"], "at", ["seq", "price"], block_seconds=block_seconds)
    expected = {}
    for row, symbol, at, _ in rows:
        before = [(when, seq, price) for seq, s, when, price in events if s == symbol and at and when <= at]
        expected[row] = max(before)[1:] if before else None
    assert {row["id"]: row["quote"] and tuple(row["quote"]) for row in found.collect()} == expected


@pytest.mark.parametrize("block_seconds", [1, 60, 10**6])
def test_running_totals(spark, moments, block_seconds):
    events, rows = moments
    found = asof.totals_at(spark.createDataFrame(rows, "id int, symbol string, at timestamp_ntz, included boolean"),
                           spark.createDataFrame(events, "seq int, symbol string, timestamp timestamp_ntz, price double"),
                           ["symbol"], "at", {"total": F.col("price"), "n": F.lit(1)}, "included", "timestamp",
                           block_seconds=block_seconds)
    expected = {}
    for row, symbol, at, included in rows:
        before = [price for _, s, when, price in events if s == symbol and at and (when < at or included and when == at)]
        expected[row] = (sum(before), len(before))
    assert {row["id"]: (row["total"], row["n"]) for row in found.collect()} == expected


@pytest.mark.parametrize("block_seconds", [60, 7 * 60, 10**6])
def test_moves_after_events(spark, moments, block_seconds):
    """Blocks shorter and longer than the horizons give the same moves, and ticks are sorted once for all horizons."""
    events = [(seq, symbol, when, price, "SPIKE" if seq % 3 else None) for seq, symbol, when, price in moments[0]]
    ticks = spark.createDataFrame(events, "seq int, symbol string, timestamp timestamp_ntz, mid double, market_event string")
    found = trading.event_price_impact(ticks, (1, 5), block_seconds)
    expected = {}
    for _, symbol, when, price, event in events:
        others = [(at, seq, mid) for seq, s, at, mid, _ in events if s == symbol]
        for minutes in (1, 5):
            then = when + timedelta(minutes=minutes)
            if then <= max(others)[0]:
                later = max(other for other in others if other[0] <= then)[2]
                expected.setdefault((symbol, event, minutes), []).append(later - price)
    assert {tuple(row)[:5] for row in found.collect()} == {
        (*key, len(moves), sum(move != 0 for move in moves)) for key, moves in expected.items()}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "Union" not in plan


def test_long_totals_stay_exact(spark):
    """An order of a few cents after a billion: the market's average is a difference of large totals."""
    trades = [(1, None, "A", START, 9e8, 10**9)] * 3 + [(2, 7, "A", START + timedelta(days=1), 0.01, 3)]
    found = trading.order_cost_report(
        spark.createDataFrame([(7, "A", "buy ", START + timedelta(hours=20), 3)],
                              "order_id bigint, symbol string, side string, placed_at timestamp_ntz, volume bigint"),
        spark.createDataFrame(trades, "trade_id bigint, order_id bigint, symbol string, traded_at timestamp_ntz, "
                                      "price double, volume bigint"),
        spark.createDataFrame([(1, "A", START, 0.01)], "seq bigint, symbol string, timestamp timestamp_ntz, mid double"))
    row = found.first()
    assert (row["fills"], row["filled_volume"], row["slippage_bps"]) == (1, 3, 0.0)
    assert row["market_vwap"] == pytest.approx(0.01, rel=1e-9)
