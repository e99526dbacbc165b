"""A typed tick table that streams append to, and the job that merges its small files.

Every append and every merge writes its files to a folder of its own, split by
date, and then adds one small file to the table's log. Only the log makes
files part of the table, so a job that stops midway changes nothing, and
readers see either the many small files of a date or the merged ones, never both.

Merged files replace others in the log alone. The replaced ones stay on disk
for readers that have started; ``replaced_folders`` names them for removal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schema import TYPED_COLUMNS, TYPED_SCHEMA
from tickframe.session import written_table
from tickframe.sources.exports import path_exists

LOG = "entry string, tick_date date, replaces string"
DATA_SCHEMA = T.StructType([*TYPED_SCHEMA.fields, T.StructField("entry", T.StringType()), T.StructField("tick_date", T.DateType())])
PARTITION = ["entry", "tick_date"]


def _log(spark: SparkSession, path: str) -> DataFrame:
    """Per entry and date: what it replaces there, or null."""
    if not path_exists(spark, f"{path}/log"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{path}/log")


def _commit(lines: DataFrame, path: str) -> None:
    """Add lines to the log in one file, which appears whole or not at all."""
    lines.select("entry", "tick_date", "replaces").coalesce(1).write.mode("append").parquet(f"{path}/log")


def _data(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """The rows of some entries and dates, with their ``file``. Only the folders of these are listed and opened."""
    # Dates as text, since Python has none before the year 1.
    found = parts.where("tick_date IS NOT NULL").select("entry", F.col("tick_date").cast("string")).distinct().collect()
    if not found:
        return spark.createDataFrame([], DATA_SCHEMA).withColumn("file", F.lit(""))
    folders = [f"{path}/data/entry={part.entry}/tick_date={part.tick_date}" for part in found]
    rows = spark.read.schema(DATA_SCHEMA).option("basePath", f"{path}/data").parquet(*folders)
    return rows.select("*", F.col("_metadata.file_name").alias("file"))


def current_parts(spark: SparkSession, path: str) -> DataFrame:
    """The entries and dates that make up the table now."""
    log = _log(spark, path)
    return log.select(*PARTITION).distinct().join(replaced_folders(spark, path), PARTITION, "left_anti")


def replaced_folders(spark: SparkSession, path: str) -> DataFrame:
    """The entries and dates whose files a merge has replaced."""
    return _log(spark, path).where("replaces IS NOT NULL").select(F.col("replaces").alias("entry"), "tick_date").distinct()


def append_ticks(ticks: DataFrame, path: str, entry: str) -> None:
    """Add typed ticks under the name ``entry``, such as a stream's batch; an entry that is there already stays as it is."""
    spark = ticks.sparkSession
    if not _log(spark, path).where(F.col("entry") == entry).isEmpty():
        return
    folder = f"{path}/data/entry={entry}"
    dated = ticks.select(*TYPED_COLUMNS, F.to_date("timestamp").alias("tick_date"))
    dated.write.mode("overwrite").partitionBy("tick_date").parquet(folder)
    days = spark.read.schema(DATA_SCHEMA).parquet(folder).select("tick_date").distinct()
    _commit(days.withColumns({"entry": F.lit(entry), "replaces": F.lit(None).cast("string")}), path)


def current_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The table's ticks."""
    return _data(spark, path, current_parts(spark, path)).select(*TYPED_COLUMNS)


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Per date, the table's ticks and data files."""
    per_file = _data(spark, path, current_parts(spark, path)).groupBy(*PARTITION, "file").count()
    return per_file.groupBy(F.col("tick_date").alias("day")).agg(
        F.sum("count").alias("ticks"), F.count("*").alias("files"))


def merge_files(spark: SparkSession, path: str, ticks_per_file: int = 1_000_000) -> None:
    """Merge the files of every date that has more than one per started ``ticks_per_file`` ticks.

    Entries appended while the job runs are left to the next one.
    """
    parts = written_table(current_parts(spark, path), "merged-parts")
    wanted = F.ceil(F.col("ticks") / ticks_per_file)
    crowded = written_table(day_files(spark, path).where(F.col("files") > wanted).select(
        F.col("day").alias("tick_date"), wanted.alias("n_files")), "crowded-days")
    if crowded.isEmpty():
        return
    entry = f"merged-{uuid.uuid4().hex}"
    replaced = parts.join(crowded.select("tick_date"), "tick_date", "left_semi")
    # A slot holds about a file's ticks, so that no task gets a whole busy date.
    slot = F.pmod(F.xxhash64("seq"), F.col("n_files"))
    (_data(spark, path, replaced).join(crowded, "tick_date").withColumn("slot", slot)
     .repartition("tick_date", "slot").select(*TYPED_COLUMNS, "tick_date")
     .write.partitionBy("tick_date").parquet(f"{path}/data/entry={entry}"))
    _commit(replaced.select(F.lit(entry).alias("entry"), "tick_date", F.col("entry").alias("replaces")), path)
