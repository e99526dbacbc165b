"""The streaming jobs over a log that arrives in files, with replays and a restart in the middle.

The odd tick table is cut into files in arrival order; a file of copies of
earlier lines (a feed replay) arrives between them. The first run sees the
first two files and stops; the second run restarts from the same checkpoint
after the rest have arrived. The final tables must equal the batch queries
over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tickframe.plans import analytics as A
from tickframe.schema import TYPED_COLUMNS
from tickframe.sources import payloads
from tickframe.streaming import ticks as T


def _cut(table, parts: int):
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.fixture(scope="module")
def arrivals(odd):
    """The odd tick log as four arrival files: chunk 1, chunk 2, a replay of chunk 1's head, chunk 3."""
    table = pq.read_table(os.path.join(odd, "quote_ticks.parquet"))
    first, second, third = _cut(table, 3)
    return [first, second, first.slice(0, 300), third]


def _run_in_two_steps(spark, arrivals, start):
    """Run ``start(stream, out, checkpoint)`` over the first two files, then again after the rest arrive."""
    root = tempfile.mkdtemp(prefix="tickframe-stream-")
    inbox, out, checkpoint = (os.path.join(root, d) for d in ("inbox", "out", "checkpoint"))
    os.makedirs(inbox)
    for step in (arrivals[:2], arrivals[2:]):
        for table in step:
            name = f"{len(os.listdir(inbox)):03d}.parquet"
            pq.write_table(table, os.path.join(inbox, name))
        start(T.read_tick_stream(spark, inbox, max_files_per_trigger=1), out, checkpoint)
    return out


def test_typed_table_and_quarantine(spark, odd, arrivals):
    def start(stream, out, checkpoint):
        T.type_ticks(stream, os.path.join(out, "typed"), os.path.join(out, "quarantine"), checkpoint)

    out = _run_in_two_steps(spark, arrivals, start)
    assert_same_rows(T.read_batches(spark, os.path.join(out, "typed"), TYPED_COLUMNS), odd, A.TYPED_TICK_TABLE_SQL)
    assert_same_rows(T.read_batches(spark, os.path.join(out, "quarantine"), ["seq", "symbol", "reason"]), odd,
                     A.TICK_VALIDATION_SQL)


def test_typing_caches_only_what_it_writes(spark, tmp_path, capsys):
    """Made-up ticks, each of which comes twice: two are valid, one has no price, and one has no fields at all."""
    fields = ["timestamp", "bid_price", "ask_price", "bid_volume", "ask_volume", "order_flow", "market_event"]
    good = ["2024-03-04 10:00:00", "1.5", "1.6", "10", "20"]
    rows = [(1, "A", "a.csv", *good, "BUY", "DROP"), (2, "A", "a.csv", *good, None, None),
            (3, "B", "b.csv", good[0], "", *good[2:], "SELL", "SPIKE"), (4, "B", "b.csv", *[None] * 7)]
    inbox, typed, rejects = (str(tmp_path / name) for name in ("inbox", "typed", "rejects"))
    columns = "seq bigint, symbol string, source_file string, " + ", ".join(f"{name} string" for name in fields)
    spark.createDataFrame(rows + rows, columns).write.parquet(inbox)
    query = T.type_ticks(T.read_tick_stream(spark, inbox), typed, rejects, str(tmp_path / "checkpoint"))
    query.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan and "source_file" not in plan
    assert sorted(r.seq for r in T.read_batches(spark, typed, TYPED_COLUMNS).collect()) == [1, 2]
    found = T.read_batches(spark, rejects, ["seq", "symbol", "reason"]).collect()
    assert sorted(map(tuple, found)) == [(3, "B", "bad_bid_price"), (4, "B", "bad_timestamp")]


@pytest.mark.parametrize("name,columns,sql", [
    ("order_flow_distribution", ["symbol", "order_flow", "count"], A.ORDER_FLOW_DISTRIBUTION_SQL),
    ("avg_ask_per_minute", ["symbol", "bucket_start", "avg_ask_price", "ticks"], A.AVG_ASK_OVER_TIME_SQL),
    ("event_frequency_per_minute", ["symbol", "bucket_start", "market_event", "count"],
     A.EVENT_FREQUENCY_OVER_TIME_SQL),
])
def test_running_aggregates_equal_batch_results(spark, odd, arrivals, name, columns, sql):
    out = _run_in_two_steps(spark, arrivals, lambda s, o, c: T.track_aggregate(name, s, o, c))
    assert_same_rows(T.read_aggregate(spark, name, out, columns), odd, sql, rel=1e-9)


def test_per_minute_state_has_a_row_per_symbol_and_hour(spark, tmp_path):
    """600 ticks in 600 minutes and their copies: ten hours of state, with no second store for the seqs."""
    ticks = spark.range(600).select(
        F.col("id").alias("seq"), F.lit("A").alias("symbol"), F.lit("a.csv").alias("source_file"),
        F.date_format(F.timestamp_seconds(F.col("id") * 60), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        *[F.lit("1").alias(c) for c in ("bid_price", "ask_price", "bid_volume", "ask_volume")],
        F.lit("BUY").alias("order_flow"), F.lit("DROP").alias("market_event"))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    ticks.union(ticks).write.parquet(inbox)
    query = T.track_aggregate("event_frequency_per_minute", T.read_tick_stream(spark, inbox), out, str(tmp_path / "checkpoint"))
    assert [op["numRowsUpdated"] for op in query.recentProgress[0]["stateOperators"]] == [10]
    found = T.read_aggregate(spark, "event_frequency_per_minute", out, ["bucket_start", "count"])
    assert [(r["count"], r["n"]) for r in found.groupBy("count").agg(F.count("*").alias("n")).collect()] == [(1, 600)]


def test_payload_stream_equals_batch_load(spark, odd):
    root = tempfile.mkdtemp(prefix="tickframe-payload-stream-")
    inbox = os.path.join(root, "inbox")
    os.makedirs(inbox)
    table = pq.read_table(os.path.join(odd, "feed_responses.parquet"))
    for i, part in enumerate(_cut(table, 3)):
        pq.write_table(part, os.path.join(inbox, f"{i:03d}.parquet"))
    rows, rejects = os.path.join(root, "rows"), os.path.join(root, "rejects")
    stream = T.read_response_stream(spark, inbox, spark.read.parquet(inbox).schema, max_files_per_trigger=1)
    T.ingest_payload_stream(stream, rows, rejects, os.path.join(root, "checkpoint"))
    batch = payloads.classify_responses(spark.read.parquet(os.path.join(odd, "feed_responses.parquet")))
    got = T.read_batches(spark, rows, payloads.PAYLOAD_COLUMNS)
    assert sorted(got.collect()) == sorted(payloads.payload_rows(batch).collect())
    got_rejects = T.read_batches(spark, rejects, payloads.REJECT_COLUMNS)
    assert sorted(got_rejects.collect()) == sorted(payloads.payload_rejects(batch).collect())
