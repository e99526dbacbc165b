"""Reading the raw tick log.

The log is stored with every tick field as text (``RAW_SCHEMA``). Replays of
the feed deliver some lines again verbatim, so copies share a ``seq``; every
reader here can reduce the log to one row per ``seq``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.schema import RAW_COLUMNS, RAW_SCHEMA, TICK_FIELDS
from tickframe.session import written_table


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_raw_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The raw tick log from Parquet, read with the declared all-text schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def distinct_ticks(rows: DataFrame, few: int = 1_000_000, copied_at_most: int = 4_000_000,
                   prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """One row per ``seq``. Copies of a seq are identical rows, so a plain ``distinct`` keeps one.

    ``distinct`` is a hash aggregate keyed on the whole row with a map-side
    partial step, so a seq copied very many times leaves each map task once.
    (``dropDuplicates(["seq"])`` would keep the other columns with ``first``,
    whose string buffers force a slower sort-based aggregate.)

    It shuffles every row whole. With more than ``few`` rows, the seqs that
    occur more than once are therefore listed first. Unless the list is
    longer than ``copied_at_most``, only their rows are shuffled.

    ``prepare`` changes each row by itself, before copies are compared.
    """
    if rows.isStreaming or rows.count() <= few:
        return prepare(rows).distinct()
    copied = written_table(rows.groupBy(F.col("seq").alias("_copied")).count().where("count > 1").select("_copied"), "copied-seqs")
    if copied.count() > copied_at_most:
        return prepare(rows).distinct()
    is_copied = F.col("seq") == F.col("_copied")
    once = rows.join(F.broadcast(copied), is_copied, "left_anti")
    return prepare(once).unionByName(prepare(rows.join(F.broadcast(copied), is_copied, "left_semi")).distinct())


def log_tail(raw: DataFrame, n: int) -> DataFrame:
    """The rows of the last ``n`` seqs of each symbol, and few others, without sorting the log.

    A symbol's seqs are dealt into ``2 * n`` portions. From the ``n``-th
    largest of the portions' maxima on, there are at least ``n`` seqs.
    """
    portion = F.pmod(F.xxhash64("seq"), F.lit(2 * n))
    tops = raw.groupBy("symbol", portion).agg(F.max("seq").alias("top"))
    # Null for a symbol with fewer portions, of which every row stays.
    least = F.get(F.sort_array(F.collect_list("top"), asc=False), F.lit(n - 1))
    # Written, so that Spark knows its size: a short list of symbols is broadcast.
    cuts = written_table(tops.groupBy(F.col("symbol").alias("_symbol")).agg(least.alias("_least")), "newest-seqs")
    tail = raw.join(cuts, F.col("symbol").eqNullSafe(F.col("_symbol"))).where("_least IS NULL OR seq >= _least")
    return tail.select(*raw.columns)


def newest_ticks(raw: DataFrame, n: int) -> DataFrame:
    """The last ``n`` seqs of each symbol, one row each.

    The log is cut before its copies are removed, so only few rows are sorted
    and shuffled, and later steps parse no others.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("seq").desc())
    tail = log_tail(raw, n).withColumn("_rank", F.dense_rank().over(newest)).where(F.col("_rank") <= n).drop("_rank")
    return tail.distinct()


def read_tick_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV tick log written by ``append_csv_log``: the seven tick fields then ``seq``.

    The log keeps its header once, in the hidden ``_header`` folder, and each
    line carries its arrival number as a trailing field, so arrival order
    survives Spark's unordered reading of file splits.
    """
    schema = ",".join(f"`{c}` string" for c in TICK_FIELDS) + ", `seq` bigint, `symbol` string"
    df = spark.read.schema(schema).options(header=False, escape='"', multiLine=True).csv(path)
    return df.withColumn("source_file", F.col("_metadata.file_path")).select(*RAW_COLUMNS)
