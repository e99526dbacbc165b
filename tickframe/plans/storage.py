"""The stored tick tables: typed ticks by date, and the raw rows that fail typing.

A load replaces only the dates that its input holds, and adds only rejects that
are new, so running it again doubles nothing and leaves other dates alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators import cleaning
from tickframe.schema import RAW_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS, TYPED_SCHEMA
from tickframe.session import written_table
from tickframe.sources.exports import path_exists
from tickframe.sources.ticks import distinct_ticks


def store_ticks(raw: DataFrame, ticks_path: str, rejects_path: str) -> None:
    """Type the raw log once; store valid ticks by the date of their timestamp, and the rest as rejects."""
    parsed = written_table(cleaning.parse_strict(distinct_ticks(raw)), "parsed-ticks")
    typed = cleaning.typed_projection(parsed.where("reason IS NULL")).select(*TYPED_COLUMNS)
    # Rebalanced by date, which gives a day a few large files however many tasks hold its ticks.
    (typed.withColumn("tick_date", F.to_date("timestamp")).hint("rebalance", F.col("tick_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("tick_date").parquet(ticks_path))
    store_rejects(parsed.where("reason IS NOT NULL"), rejects_path)


def store_rejects(rejects: DataFrame, path: str) -> None:
    """Add rejected raw rows with their reason to the quarantine; those it already holds are left out."""
    if path_exists(rejects.sparkSession, path):
        rejects = rejects.join(rejects.sparkSession.read.parquet(path).select("seq"), "seq", "left_anti")
    rejects.select(*RAW_COLUMNS, "reason").write.mode("append").parquet(path)


def stored_ticks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_SCHEMA).parquet(path).select(*TYPED_COLUMNS)


def stored_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected raw rows with their ``reason``."""
    return spark.read.schema(T.StructType([*RAW_SCHEMA.fields, T.StructField("reason", T.StringType())])).parquet(path)
