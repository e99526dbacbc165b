"""The model's input, from lenient casts to scaled features, against plain Python over the odd ticks."""

from __future__ import annotations

import datetime
import math
import os
import re
import statistics
from collections import Counter

import pandas as pd
import pytest

from tickframe.plans import analytics, modeling

NUMBERS = ["bid_price", "ask_price", "bid_volume", "ask_volume"]
CODES = {"order_flow": {"HOLD": 0, "BUY": 1, "SELL": 2}, "market_event": {"NORMAL": 0, "SPIKE": 1, "DROP": 2}}


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
        return None
    return float(text) if math.isfinite(float(text)) else None


def moment(text: str | None) -> datetime.datetime | None:
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?", text):
        return None
    try:
        return datetime.datetime.fromisoformat(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def ticks(odd) -> dict[int, dict]:
    """The raw ticks by seq; nulls are None."""
    table = pd.read_parquet(os.path.join(odd, "quote_ticks.parquet")).astype(object)
    return {row["seq"]: row for row in table.where(table.notna(), None).to_dict("records")}


def coded(tick: dict) -> dict:
    return {**{c: number(tick[c]) for c in NUMBERS}, **{c: codes.get(tick[c]) for c, codes in CODES.items()}}


def filled(rows: dict[int, dict]) -> dict[int, tuple]:
    known = {c: [r[c] for r in rows.values() if r[c] is not None] for c in [*NUMBERS, *CODES]}
    means = {c: math.fsum(v) / len(v) if v else None for c, v in known.items()}
    return {seq: tuple(means[c] if r[c] is None else float(r[c]) for c in means) for seq, r in rows.items()}


@pytest.fixture(scope="module")
def frame(ticks) -> dict[int, tuple]:
    return filled({seq: coded(tick) for seq, tick in ticks.items()})


@pytest.fixture(scope="module")
def prepared(frame) -> dict[int, tuple]:
    """Both category indexes and the features of each seq."""
    numbered = []
    for place in (4, 5):
        counts = Counter(round(row[place], 9) for row in frame.values())
        numbered.append({v: k for k, v in enumerate(sorted(counts, key=lambda v: (-counts[v], str(v))))})
    found = {}
    for seq, row in frame.items():
        index = [numbers[round(row[place], 9)] for numbers, place in zip(numbered, (4, 5))]
        slots = [float(k == i) for i, numbers in zip(index, numbered) for k in range(len(numbers) - 1)]
        found[seq] = (*index, [*row[:4], *slots])
    return found


def same(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9), key


def test_lenient_casts_and_codes(spark, odd, ticks):
    cast = {r.seq: tuple(r)[1:] for r in analytics.cast_ticks_lenient(spark, odd).collect()}
    assert cast == {seq: (t["symbol"], moment(t["timestamp"]), *(number(t[c]) for c in NUMBERS), t["order_flow"], t["market_event"])
                    for seq, t in ticks.items()}
    codes = {r.seq: tuple(r)[1:] for r in analytics.category_codes(spark, odd).collect()}
    assert codes == {seq: tuple(values.get(t[c]) for c, values in CODES.items()) for seq, t in ticks.items()}


def test_gaps_take_the_mean_of_the_table_or_of_the_newest_ticks(spark, odd, ticks, frame):
    same({r.seq: tuple(r)[3:] for r in analytics.model_frame(spark, odd).collect()}, frame)
    symbols: dict[str, list[int]] = {}
    for seq, tick in ticks.items():
        symbols.setdefault(tick["symbol"], []).append(seq)
    newest = {}
    for seqs in symbols.values():
        newest |= filled({seq: coded(ticks[seq]) for seq in sorted(seqs)[-100:]})
    same({r.seq: tuple(r)[3:] for r in analytics.recent_model_frame(spark, odd).collect()}, newest)


def test_categories_vectors_and_labels(spark, odd, frame, prepared):
    hot = {r.seq: r for r in modeling.one_hot_features(spark, odd).collect()}
    assert {seq: (r.order_flow_index, r.market_event_index, r.order_flow_onehot + r.market_event_onehot) for seq, r in hot.items()} \
        == {seq: (flow, event, features[4:]) for seq, (flow, event, features) in prepared.items()}
    same({r.seq: r.features for r in modeling.assembled_features(spark, odd).collect()}, {s: f for s, (_, _, f) in prepared.items()})
    same({r.seq: (r.label, r.class_code) for r in modeling.flow_label(spark, odd).collect()},
         {seq: (flow, frame[seq][4]) for seq, (flow, _, _) in prepared.items()})


def test_feature_table_is_stored_with_what_was_fitted(spark, odd, prepared, tmp_path):
    raw_frame = analytics.model_frame(spark, odd)
    modeling.store_model_features(raw_frame, str(tmp_path))
    deviations = [statistics.stdev(slot) for slot in zip(*(features for _, _, features in prepared.values()))]
    same({r.slot: r.std for r in spark.read.parquet(f"{tmp_path}/scale_factors").collect()}, dict(enumerate(deviations)))
    scaled = {seq: [x / d for x, d in zip(features, deviations)] for seq, (_, _, features) in prepared.items()}
    rows = spark.read.parquet(f"{tmp_path}/features")
    same({r.seq: r.scaled_features for r in rows.collect()}, scaled)
    # A few rows alone are prepared as they were among all.
    few = raw_frame.where("seq % 50 = 0")
    assert sorted(map(tuple, modeling.prepare_with_stored(few, str(tmp_path)).collect())) \
        == sorted(map(tuple, rows.where("seq % 50 = 0").collect()))
