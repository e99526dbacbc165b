"""Feed payload loading, the wire exports, the analytics job and the dashboard table."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pytest

from tests.conftest import assert_same_rows
from tickframe.plans import analytics as A
from tickframe.plans import payloads
from tickframe.sources.payloads import classify_responses, payload_rejects, payload_rows

TICK_FIELDS = ["timestamp", "bid_price", "ask_price", "bid_volume", "ask_volume", "order_flow", "market_event"]


def _expected_payload_rows(responses: pd.DataFrame) -> list[tuple]:
    """Brute force: parse each body with numbers kept as their text."""
    out = []
    for r in responses.itertuples():
        if pd.isna(r.status) or r.status != 200 or r.body is None:
            continue
        try:
            records = json.loads(r.body, parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(records, list) or not all(isinstance(x, dict) for x in records):
            continue
        for i, rec in enumerate(records):
            vals = [rec.get(f) for f in TICK_FIELDS]
            vals = [v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":")) for v in vals]
            out.append((r.response_id, r.symbol, i, *vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_payload_ingest_equals_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted((tuple(r) for r in payloads.payload_ingest(spark, data_dir).collect()), key=repr)
    expected = _expected_payload_rows(pd.read_parquet(os.path.join(data_dir, "feed_responses.parquet")))
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_payload_rejects_equal_reference_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(payloads.payload_rejects(spark, data_dir), data_dir, payloads.PAYLOAD_REJECTS_SQL)


def test_payload_edge_cases(spark):
    # Made-up feed responses covering each way a body can be unusable.
    rows = [
        (1, "A", 200, '[{"timestamp":"t","bid_price":1.50,"ask_price": 1e3 ,"bid_volume":191,'
                      '"ask_volume":"a\\": 5,","extra":"x","order_flow":null}]'),
        (2, "A", 200, "[]"),
        (3, "A", 200, '{"timestamp":"t"}'),
        (4, "A", 200, '[{"timestamp":"t"}, "s"]'),
        (5, "A", 200, '[{"timestamp":"t"}, null]'),
        (6, "A", 200, '[{"timestamp":"t"'),
        (7, "A", None, None),
        (8, "A", 503, "<html>busy</html>"),
        (9, "A", 200, None),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, symbol string, status int, body string")
    classified = classify_responses(df)
    loaded = [tuple(r) for r in payload_rows(classified).collect()]
    assert loaded == [(1, "A", 0, "t", "1.50", "1e3", "191", 'a": 5,', None, None)]
    rejected = {r.response_id: r.reason for r in payload_rejects(classified).collect()}
    assert rejected == {3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed",
                        7: "no_response", 8: "http_status", 9: "malformed"}


def _wire(raw_row) -> str:
    return json.dumps({f: raw_row[f] for f in TICK_FIELDS if raw_row[f] is not None},
                      separators=(",", ":"), ensure_ascii=False)


def test_json_export_records_and_files(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "quote_ticks.parquet")).drop_duplicates("seq")
    expected = {r["seq"]: (r["symbol"], _wire(r)) for r in raw.to_dict("records")}
    got = {r.seq: (r.symbol, r.record) for r in payloads.tick_json_export(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for seq, (symbol, record) in got.items():
        assert symbol == expected[seq][0]
        assert json.loads(record) == json.loads(expected[seq][1])
        assert list(json.loads(record)) == list(json.loads(expected[seq][1]))
    out = os.path.join(tempfile.mkdtemp(prefix="tickframe-export-"), "export")
    raw_df = spark.read.parquet(os.path.join(odd, "quote_ticks.parquet"))
    for _ in range(2):
        payloads.export_tick_json(raw_df, out)
    back = spark.read.text(out)
    assert back.count() == len(expected)
    assert {d.split("=", 1)[1] for d in os.listdir(out) if d.startswith("symbol=")} == set(raw["symbol"])


def test_recent_data_payload_equals_brute_force(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "quote_ticks.parquet")).drop_duplicates("seq")
    expected = {}
    for symbol, group in raw.sort_values("seq").groupby("symbol"):
        tail = group.tail(10)
        expected[symbol] = ([json.loads(_wire(r)) for r in tail.to_dict("records")], len(tail))
    got = {r.symbol: (json.loads(r.body), r.records) for r in payloads.recent_data_payload(spark, odd).collect()}
    assert got == expected


def _csv_field(v) -> str:
    if v is None:
        return ""
    s = str(v)
    return '"' + s.replace('"', '""') + '"' if any(c in s for c in ',"\r\n') else s
