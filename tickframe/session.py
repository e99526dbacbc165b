"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions;
# zone-less timestamps never depend on the session zone, but UTC keeps
# rendered times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams keep every seq they have seen; this store keeps them on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tickframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where neither the setting nor the context's checkpoint directory is set,
    a local session gets a fresh folder, set as the context's checkpoint
    directory so later calls find the same root. A cluster session must name
    a shared folder: a machine-local one would be lost with its executor.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickframe-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def session_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root, deleted when the session's JVM ends."""
    folder = scratch_dir(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root, and read back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on any one executor. The folder is this run's own; it is deleted when the
    session's JVM ends. Zstandard takes about as long as the default
    compression and leaves texts much smaller.
    """
    spark = df.sparkSession
    folder = session_folder(spark, name) + "/rows"
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def in_small_tasks(df: DataFrame, key: str = "seq", rows: int = 1_000_000) -> DataFrame:
    """``df`` in tasks of about ``rows`` rows at most, for models that hold a task's rows in memory.

    A larger table is dealt out by ``key``; others stay as they are.
    """
    count = df.count()
    if count <= rows:
        return df
    return df.repartition(max(-(-count // rows), df.sparkSession.sparkContext.defaultParallelism), key)
