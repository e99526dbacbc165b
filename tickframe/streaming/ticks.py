"""Streaming jobs over the tick log: durable ingest, typing, running metrics and the recent tail.

Every job reads its source with ``readStream`` and a declared schema, keeps
its progress in a checkpoint folder and survives a stop: the source offsets
and the state of each stateful operator are committed per micro-batch, and
every sink is idempotent per batch, so a batch that runs again after a
failure replaces its own output instead of adding to it.

- ``ingest_ticks`` appends the raw log through the exactly-once file sink,
  after a streaming ``dropDuplicates`` on ``seq``.
- ``type_ticks`` writes valid ticks and rejects through ``foreachBatch``,
  each batch into its own ``batch_id=N`` folder, overwritten on a rerun.
- The running aggregates (``stream_*_metrics`` and the per-minute tables)
  are streaming aggregations in update mode: each batch writes only the
  groups it changed to ``batch_id=N``; the current table is the newest row of
  every key (``read_current``), so late ticks update their own old buckets.
  The per-minute tables have about as many groups as ticks. Their state is
  one row per symbol and hour, which holds the hour's ticks once per seq; the
  minutes of the hours that a batch changed are worked out anew.
- ``track_recent_ticks`` keeps the tail of every symbol as a small versioned
  table: each batch merges its own per-symbol top ``n`` with the previous
  version.

No watermark bounds the deduplication state: a replay may arrive at any
time after a restart, so every seen ``seq`` stays in the state store, which
is sharded by key over the shuffle partitions (RocksDB keeps it on disk).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.operators import cleaning, metrics, ordering
from tickframe.schema import RAW_COLUMNS, RAW_SCHEMA
from tickframe.sources import payloads

BATCH_COLUMN = "batch_id"
# Every seq seen stays in the state, which outgrows memory; this store keeps it on disk.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the rows of the state would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file source over a folder, or over a single file through its folder and a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def read_tick_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw tick log at ``path`` (a Parquet file or folder) as a stream, with the declared all-text schema."""
    return _parquet_stream(spark, path, RAW_SCHEMA, max_files_per_trigger).select(*RAW_COLUMNS)


def read_response_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Captured feed responses at ``path`` (a Parquet file or folder) as a stream."""
    return _parquet_stream(spark, path, schema, max_files_per_trigger)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    try:
        # A query keeps the settings that the session has when it starts.
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def _run(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").partitionBy(*by or []).parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))


def run_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch and its number to ``sink``."""
    return _run(_start(stream.writeStream.foreachBatch(sink), checkpoint, available_now), available_now)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All rows written by ``write_batch`` under ``path``, without the batch column."""
    return spark.read.parquet(path).select(*columns)


def read_current(spark: SparkSession, path: str, key: list[str], columns: list[str]) -> DataFrame:
    """The current value of every key of an update-mode table: its row from the newest batch.

    One aggregation on the key with ``max_by``, which combines map-side, so
    a key updated in many batches is reduced before the shuffle. A batch has
    one row of a key at most, so all values come from the same row.
    """
    values = [F.max_by(c, BATCH_COLUMN).alias(c) for c in columns if c not in key]
    return spark.read.parquet(path).groupBy(*key).agg(*values).select(*columns)


# --- durable raw log -------------------------------------------------------

def ingest_ticks(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving raw ticks to the Parquet log at ``log_path``, each seq once across restarts.

    The file sink commits each batch's files in its own metadata log, so a
    rerun batch never doubles rows; ``dropDuplicates`` keeps every seen seq in
    state, so a replay in any later batch adds nothing.
    """
    deduped = stream.dropDuplicates(["seq"])
    writer = deduped.writeStream.format("parquet").outputMode("append").option("path", log_path)
    return _run(_start(writer, checkpoint, available_now), available_now)


def read_tick_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The durable raw log written by ``ingest_ticks`` (only committed files)."""
    return spark.read.schema(RAW_SCHEMA).parquet(log_path).select(*RAW_COLUMNS)


# --- typing with quarantine -------------------------------------------------

def type_ticks(stream: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Type arriving ticks: valid ones to ``typed_path``, rejects with reason to ``quarantine_path``.

    Each seq is kept once (state of a streaming ``dropDuplicates``), then
    parsed; the batch is cached on the executors so both outputs come from
    one evaluation of it.
    """
    # Neither output has the raw texts, which would be cached too, nor the source file, which would be read and shuffled.
    parsed = cleaning.parse_strict(stream.dropDuplicates(["seq"])).drop("source_file", "timestamp", *cleaning.NUMERIC_FIELDS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(cleaning.typed_projection(batch.where(F.col("reason").isNull())), typed_path, batch_id)
            write_batch(batch.where(F.col("reason").isNotNull()).select("seq", "symbol", "reason"),
                        quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = parsed.writeStream.foreachBatch(sink)
    return _run(_start(writer, checkpoint, available_now), available_now)


# --- running aggregates -----------------------------------------------------

def valid_stream(stream: DataFrame) -> DataFrame:
    """Valid, typed ticks of the stream, each seq once across batches and restarts.

    The streaming ``dropDuplicates`` on ``seq`` is a state-store operator,
    so an aggregation can follow it in the same query.
    """
    return _valid(stream.dropDuplicates(["seq"]))


def _valid(stream: DataFrame) -> DataFrame:
    parsed = cleaning.parse_strict(stream)
    keep = [c for c in parsed.columns if c not in cleaning.NUMERIC_FIELDS + ["timestamp", "source_file"]]
    return cleaning.typed_projection(cleaning.parsed_once(parsed, keep).where(F.col("reason").isNull()))


def run_update_aggregate(aggregated: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing each batch's changed groups to ``out_path``."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_path, batch_id)
    )
    return _run(_start(writer, checkpoint, available_now), available_now)


def hourly_ticks(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Per symbol and hour, the set of its valid ticks (``seq``, ``timestamp`` and ``columns``).

    Copies of a seq are equal, so a replay adds nothing to the set.
    """
    ticks = F.collect_set(F.struct("seq", "timestamp", *columns)).alias("ticks")
    return _valid(stream).groupBy("symbol", metrics.time_bucket("1 hour").alias("hour")).agg(ticks)


# Each running aggregate: its key and the aggregation over the valid ticks.
RUNNING_AGGREGATES: dict[str, tuple[list[str], Callable[[DataFrame], DataFrame]]] = {
    "event_metrics": (metrics.EVENT_KEY, metrics.event_price_metrics),
    "order_flow_distribution": (metrics.FLOW_KEY, metrics.order_flow_distribution),
    "avg_ask_per_minute": (["symbol", "bucket_start"], metrics.avg_ask_over_time),
    "event_frequency_per_minute": (["symbol", "bucket_start", "market_event"], metrics.event_frequency_over_time),
}

# The aggregates over buckets within an hour: the columns they need of its ticks.
WITHIN_HOURS = {"avg_ask_per_minute": ["ask_price"], "event_frequency_per_minute": ["market_event"]}


def track_aggregate(name: str, stream: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the running aggregate ``name`` of the valid ticks current under ``out_path``."""
    _, aggregate = RUNNING_AGGREGATES[name]
    if name in WITHIN_HOURS:
        writer = hourly_ticks(stream, WITHIN_HOURS[name]).writeStream.outputMode("update").foreachBatch(
            lambda hours, batch_id: write_batch(aggregate(hours.select("symbol", F.inline("ticks"))), out_path, batch_id))
        return _run(_start(writer, checkpoint, available_now), available_now)
    return run_update_aggregate(aggregate(valid_stream(stream)), out_path, checkpoint, available_now)


def read_aggregate(spark: SparkSession, name: str, out_path: str, columns: list[str]) -> DataFrame:
    """The current table of the running aggregate ``name``."""
    key, _ = RUNNING_AGGREGATES[name]
    return read_current(spark, out_path, key, columns)


# --- recent tail --------------------------------------------------------------

def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest completely written version under ``path``, or None; no other version is read."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, f"{BATCH_COLUMN}=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    numbers = [int(status.getPath().getParent().getName().split("=")[1]) for status in found]
    numbers = [number for number in numbers if before is None or number < before]
    return spark.read.parquet(os.path.join(path, f"{BATCH_COLUMN}={max(numbers)}")) if numbers else None


def track_recent_ticks(stream: DataFrame, tail_path: str, checkpoint: str, n: int = 10,
                       available_now: bool = True) -> StreamingQuery:
    """Keep each symbol's ``n`` newest distinct ticks (by seq) current under ``tail_path``.

    Version N of the tail is the top ``n`` per symbol of version N-1 together
    with batch N, written to ``batch_id=N``; the batch's own rows are first cut
    to a partial top ``n`` per symbol, so a hot symbol sends at most ``n``
    rows per task into the merge. A replayed batch holds only seqs already
    in the tail or older ones, so it leaves the tail unchanged.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = ordering.latest_rows(batch.dropDuplicates(["seq"]), n, ["symbol"]).drop("position")
        previous = _latest_version(spark, tail_path, batch_id)
        merged = incoming if previous is None else incoming.unionByName(previous.select(*RAW_COLUMNS))
        tail = ordering.latest_rows(merged.dropDuplicates(["seq"]), n, ["symbol"])
        write_batch(tail, tail_path, batch_id)

    writer = stream.writeStream.foreachBatch(sink)
    return _run(_start(writer, checkpoint, available_now), available_now)


def read_recent_ticks(spark: SparkSession, tail_path: str) -> DataFrame:
    """The current tail: the newest version written by ``track_recent_ticks``."""
    newest = _latest_version(spark, tail_path)
    if newest is None:
        raise FileNotFoundError(f"no version of the recent ticks under {tail_path}")
    return newest.select(*RAW_COLUMNS, "position")


# --- feed responses -------------------------------------------------------------

def ingest_payload_stream(stream: DataFrame, rows_path: str, rejects_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Load arriving feed responses: tick rows to ``rows_path``, rejects with reason to ``rejects_path``."""
    classified = payloads.classify_responses(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(payloads.payload_rows(batch), rows_path, batch_id)
            write_batch(payloads.rejected_bodies(batch), rejects_path, batch_id)
        finally:
            batch.unpersist()

    writer = classified.writeStream.foreachBatch(sink)
    return _run(_start(writer, checkpoint, available_now), available_now)
