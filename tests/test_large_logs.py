"""What keeps the work small on large logs: alike rows learnt once, one parse, a short tail, state on disk."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.functions.formatting import shortest_double_text
from tickframe.operators import cleaning, features
from tickframe.schema import RAW_SCHEMA
from tickframe.session import in_small_tasks, written_table
from tickframe.sources import ticks
from tickframe.streaming import ticks as streams


def test_a_number_is_parsed_once(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    plan = cleaning.cast_lenient(raw).agg(F.avg("bid_price"), F.max("bid_price"))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("regexp_extract(bid_price") == 1


def test_only_the_tail_of_a_log_is_sorted(spark):
    # Made-up log: one long symbol whose ticks come twice, one with three ticks.
    log = spark.range(20_000).select((F.col("id") % 10_000).alias("seq"), F.lit("LONG").alias("symbol")).union(
        spark.range(3).select("id", F.lit("SHORT")))
    tail = ticks.log_tail(log, 10)
    assert tail.count() < 200
    found = sorted(tuple(row) for row in ticks.newest_ticks(log, 10).collect())
    assert found == sorted([*((k, "LONG") for k in range(9_990, 10_000)), *((k, "SHORT") for k in range(3))])


def test_stream_state_is_kept_on_disk_in_any_session(spark, sf0001, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(key)
    spark.conf.set(key, in_memory)
    try:
        stream = streams.read_tick_stream(spark, ticks.table_path(sf0001, "quote_ticks"))
        query = streams.ingest_ticks(stream, str(tmp_path / "log"), str(tmp_path / "checkpoint"))
        assert spark.conf.get(key) == in_memory
    finally:
        spark.conf.set(key, before)
    metrics = [name for progress in query.recentProgress for state in progress["stateOperators"] for name in state["customMetrics"]]
    assert any(name.startswith("rocksdb") for name in metrics)


def test_a_models_tasks_stay_small(spark):
    rows = in_small_tasks(spark.range(50_000).withColumnRenamed("id", "seq").coalesce(1), rows=1_000)
    assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1_500


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_join_without_moving_the_ticks(spark):
    """Two groups of 100,000 made-up ticks: the statistics go to the ticks, which aren't shuffled for them."""
    ticks = spark.range(100_000).selectExpr("id AS seq", "IF(id % 2 = 0, 'A', 'B') AS symbol", "double(id % 4) AS bid_price")
    stats = ticks.groupBy("symbol").agg(F.avg("bid_price").alias("mean"))
    joined = features.join_group_stats(ticks, stats, ["symbol"])
    assert "Exchange hashpartitioning" not in plan(joined)
    assert sorted(tuple(r) for r in joined.select("symbol", "mean").distinct().collect()) == [("A", 1.0), ("B", 2.0)]


def test_copies_are_found_among_cast_fields(spark):
    fields = ["timestamp", "bid_price", "ask_price", "bid_volume", "ask_volume", "order_flow", "market_event"]
    raw = spark.range(3).selectExpr("id AS seq", "'A' AS symbol", "'a.csv' AS source_file", *[f"'1.5' AS {name}" for name in fields])
    found = cleaning.cast_lenient(raw.union(raw))
    shuffled = [line for line in plan(found).splitlines() if "Exchange" in line]
    assert shuffled and not any("source_file" in line or " bid_price#" in line for line in shuffled)
    assert sorted((r.seq, r.bid_price) for r in found.collect()) == [(0, 1.5), (1, 1.5), (2, 1.5)]


def test_only_copied_ticks_are_shuffled_whole(spark):
    # Made-up log: 100 ticks, of which ten arrive again, one of them often.
    log = spark.range(100).union(spark.range(10)).union(spark.range(50).select(F.lit(3))).select(
        F.col("id").alias("seq"), F.concat(F.lit("text"), "id").alias("bid_price"))
    expected = sorted((k, f"text{k}") for k in range(100))
    for found in (ticks.distinct_ticks(log), ticks.distinct_ticks(log, few=5), ticks.distinct_ticks(log, few=5, copied_at_most=5)):
        assert sorted(map(tuple, found.collect())) == expected
    plan = ticks.distinct_ticks(log, few=5)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.startswith("Union")


def test_plain_prices_are_rendered_by_a_cast(spark):
    values = [150.0, 123.45, 0.1 + 0.2, 1e-5, 12345678.25, 1e16, -0.0, -7.5, 1 / 3, 0.001, None]
    found = spark.createDataFrame([(v,) for v in values], "x double").select(shortest_double_text("x")).collect()
    assert [r[0] for r in found] == ["150.0", "123.45", "0.30000000000000004", "0.00001", "12345678.25", "10000000000000000.0",
                                     "-0.0", "-7.5", "0.3333333333333333", "0.001", None]
    plan = spark.range(1).select(shortest_double_text(F.col("id").cast("double")))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("printf") + plan.toString().count("format_string") < 5


def test_the_newest_ticks_are_parsed_once(spark, sf0001):
    frame = cleaning.recent_model_frame(ticks.read_raw_ticks(spark, ticks.table_path(sf0001, "quote_ticks")), 5)
    assert "regexp_extract" not in plan(frame)


def test_written_tables_are_compressed_well(spark):
    files = written_table(spark.range(10), "compressed").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
