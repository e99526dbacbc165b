"""The appended tick table: merging keeps every row, repeats without effect, and survives a stop midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickframe.plans import tick_table
from tickframe.schema import TYPED_COLUMNS, TYPED_SCHEMA


def batch(spark, first, n):
    """Made-up ticks over three days, with nulls in the columns that allow them."""
    seq = F.col("id") + first
    return spark.range(0, n, 1, 4).select(
        seq.alias("seq"), F.when(seq % 3 == 0, "A").otherwise("B").alias("symbol"),
        (F.lit("2024-03-04 23:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=(seq % 26).cast("int"))).alias("timestamp"),
        (seq / 7).alias("bid_price"), (seq / 3).alias("ask_price"), F.lit(5).alias("bid_volume"), F.lit(6).alias("ask_volume"),
        F.when(seq % 2 == 0, "BUY").alias("order_flow"), F.when(seq % 5 == 0, " Drop").alias("market_event"),
    ).select(*[F.col(field.name).cast(field.dataType) for field in TYPED_SCHEMA.fields])


def rows(df):
    return sorted(map(str, df.select(*TYPED_COLUMNS).collect()))


def files(spark, path):
    return {r.day.day: (r.ticks, r.files) for r in tick_table.day_files(spark, path).collect()}


def test_merge_append_and_merge_again(spark, tmp_path):
    path, batches = str(tmp_path), [batch(spark, first, 60) for first in (0, 60, 120)]
    for k, ticks in enumerate(batches):
        tick_table.append_ticks(ticks, path, f"batch-{k}")
    tick_table.append_ticks(batches[0], path, "batch-0")  # a batch that runs again
    whole = rows(batches[0].union(batches[1]).union(batches[2]))
    before = files(spark, path)
    assert rows(tick_table.current_ticks(spark, path)) == whole and min(n for _, n in before.values()) > 2
    tick_table.merge_files(spark, path, ticks_per_file=100)
    after = files(spark, path)
    assert rows(tick_table.current_ticks(spark, path)) == whole
    assert {day: ticks for day, (ticks, _) in after.items()} == {day: ticks for day, (ticks, _) in before.items()}
    assert all(n <= -(-ticks // 100) for ticks, n in after.values())
    tick_table.merge_files(spark, path, ticks_per_file=100)
    assert files(spark, path) == after
    tick_table.append_ticks(batch(spark, 500, 30), path, "batch-3")
    tick_table.merge_files(spark, path, ticks_per_file=100)
    assert rows(tick_table.current_ticks(spark, path)) == rows(tick_table.current_ticks(spark, path).distinct())
    assert all(n <= -(-ticks // 100) for ticks, n in files(spark, path).values())
    assert tick_table.current_ticks(spark, path).count() == 210


def test_replaced_files_are_not_opened(spark, tmp_path):
    path = str(tmp_path)
    for k in range(2):
        tick_table.append_ticks(batch(spark, k * 50, 50), path, f"batch-{k}")
    whole = rows(tick_table.current_ticks(spark, path))
    tick_table.merge_files(spark, path)
    for file in tmp_path.glob("data/entry=batch-*/*/*.parquet"):
        file.write_bytes(b"not Parquet")  # made up: opening a replaced file would fail
    assert rows(tick_table.current_ticks(spark, path)) == whole
    assert all(n == 1 for _, n in files(spark, path).values())
    year_0 = F.lit("0000-03-04 10:00:00").cast("timestamp_ntz")
    tick_table.append_ticks(batch(spark, 100, 50), path, "batch-2")
    tick_table.append_ticks(batch(spark, 150, 50).withColumn("timestamp", year_0), path, "batch-3")
    tick_table.merge_files(spark, path)
    assert tick_table.current_ticks(spark, path).count() == 200


def test_a_merge_that_stops_before_its_end_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    for k in range(2):
        tick_table.append_ticks(batch(spark, k * 50, 50), path, f"batch-{k}")
    whole, before = rows(tick_table.current_ticks(spark, path)), files(spark, path)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tick_table, "_commit", stop)
        tick_table.merge_files(spark, path)
    assert rows(tick_table.current_ticks(spark, path)) == whole and files(spark, path) == before
    tick_table.merge_files(spark, path)
    assert rows(tick_table.current_ticks(spark, path)) == whole


def test_empty_table(spark, tmp_path):
    tick_table.merge_files(spark, str(tmp_path))
    assert tick_table.current_ticks(spark, str(tmp_path)).count() == 0
