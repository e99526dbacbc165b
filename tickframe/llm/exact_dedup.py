"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest. A new batch is reduced to its own distinct digests first;
a sort-merge anti join then finds those the index lacks, and they are
appended. The join reads the index in place: only the batch is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.text_stats import without_white_space
from tickframe.session import written_table


def open_index(spark: SparkSession, table: str, folder: str, id_type: str = "bigint", buckets: int = 64) -> str:
    """Register the digest index stored in ``folder`` as ``table``, creating it when the folder is new."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
    )
    return table


def deduplicate(docs: DataFrame, index: str, buckets: int = 64,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge each document of a batch by ``index``, and add the batch's new texts to it.

    Texts are equal when they are identical without white space; null counts
    as empty. The text that an earlier batch indexed stays. Within a batch,
    the row with the longest original text stays, then the smallest id.
    Returns id, ``keep_id`` (the row that stays), ``group_size`` (equal texts
    in this batch), ``kept`` and ``digest``. Rows repeated under one id stay
    or go together. A batch that is run again gives the same answer, since
    the index then already names the rows that stayed.
    """
    spark = docs.sparkSession
    digests = written_table(docs.select(
        F.col(id_col),
        F.unhex(F.sha2(without_white_space(F.col(text_col)), 256)).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
    ), "digests")
    groups = written_table(
        digests.groupBy("digest").agg(
            F.min(F.struct((-F.col("n_chars")).alias("less"), F.col(id_col).alias("id"))).alias("best"),
            F.count("*").alias("group_size"),
        ).select("digest", F.col("best.id").alias("best_id"), "group_size"),
        "digest-groups",
    )
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    # Dealt by bucket, so that a bucket gets one new file whatever the number of tasks.
    bucket = F.pmod(F.hash("digest"), F.lit(buckets))
    (fresh.select("digest", F.col("best_id").alias("keep_id"))
     .repartition(buckets, bucket)
     .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))
    # Written, so that both sides of the last join are shuffled and adaptive
    # execution can split the partition of a text with very many copies.
    keepers = written_table(groups.join(spark.table(index).hint("merge"), "digest")
                            .select("digest", "keep_id", "group_size"), "digest-keepers")
    return digests.join(keepers, "digest").select(
        F.col(id_col), "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )
