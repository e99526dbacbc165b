"""Feed payload loading and wire exports: the feed's routes as Spark jobs.

``payload_ingest`` and ``payload_rejects`` split captured feed responses into
raw tick rows and a quarantine of unusable responses; ``tick_json_export``,
``recent_data_payload`` and ``tick_csv_append`` render ticks the way the feed
serves and stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.formatting import json_record, typed_csv_line
from tickframe.operators import ordering
from tickframe.plans.inputs import feed_responses, raw_ticks, valid_ticks
from tickframe.session import session_folder, written_table
from tickframe.sources import exports, payloads
from tickframe.sources.ticks import distinct_ticks


def payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw tick row per record of each usable feed response, from the tables that the load writes."""
    folder = session_folder(spark, "feed-load")
    ingest_payloads(feed_responses(spark, data_dir), f"{folder}/rows", f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/rows")


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed responses that cannot be loaded, with the reason, from the quarantine that the load writes."""
    folder = session_folder(spark, "feed-load")
    ingest_payloads(feed_responses(spark, data_dir), f"{folder}/rows", f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/rejects").select(*payloads.REJECT_COLUMNS)


def ingest_payloads(responses: DataFrame, rows_path: str, rejects_path: str) -> None:
    """Load feed responses: raw tick rows to ``rows_path``, rejects with their bodies to ``rejects_path``.

    The responses are classified once and written as an intermediate table
    for both outputs. A response that either table already holds is left out,
    so running the load again adds nothing.
    """
    spark = responses.sparkSession
    for path in (rows_path, rejects_path):
        if exports.path_exists(spark, path):
            responses = responses.join(spark.read.parquet(path).select("response_id").distinct(), "response_id", "left_anti")
    classified = written_table(payloads.classify_responses(responses), "classified-responses")
    payloads.payload_rows(classified).write.mode("append").parquet(rows_path)
    payloads.rejected_bodies(classified).write.mode("append").parquet(rejects_path)


def json_export_records(raw: DataFrame) -> DataFrame:
    """Every distinct seq of the log as a compact JSON record of its raw tick fields."""
    return distinct_ticks(raw).select("seq", "symbol", json_record().alias("record"))


def tick_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole tick log as JSON wire records, one per distinct seq, valid or not, exported as JSON Lines."""
    return export_tick_json(raw_ticks(spark, data_dir), f"{session_folder(spark, 'tick-export')}/json")


def export_tick_json(raw: DataFrame, path: str) -> DataFrame:
    """Write the JSON export of the log to ``path``, one folder per symbol, replacing an earlier one; returns its records."""
    records = written_table(json_export_records(raw), "json-records")
    exports.write_json_lines(records, path)
    return records


def recent_payloads(raw: DataFrame, n: int = 10) -> DataFrame:
    """Per symbol, the JSON array body of its last ``n`` ticks, oldest first.

    The tail is cut with a per-symbol top-n before any grouping, so a group
    holds at most ``n`` small records even for the busiest symbol.
    """
    tail = ordering.recent_ticks(raw, n)
    grouped = tail.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("seq", json_record().alias("record")))).alias("_tail")
    )
    return grouped.select(
        "symbol",
        F.concat(F.lit("["), F.array_join(F.transform("_tail", lambda r: r["record"]), ","), F.lit("]")).alias("body"),
        F.size("_tail").cast("int").alias("records"),
    )


def recent_data_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last ten ticks as the recent-data route's JSON body."""
    return recent_payloads(raw_ticks(spark, data_dir))


def csv_lines(typed: DataFrame) -> DataFrame:
    """Each typed tick as its CSV log line in header order, with seq and symbol."""
    return typed.select("seq", "symbol", typed_csv_line().alias("line"))


def tick_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV log lines of the valid ticks, appended to a new tick log."""
    return append_ticks_to_csv_log(valid_ticks(spark, data_dir), f"{session_folder(spark, 'tick-export')}/csv")


def append_ticks_to_csv_log(typed: DataFrame, path: str) -> DataFrame:
    """Append typed ticks to the CSV tick log at ``path``, creating it with its header if absent; returns the new lines."""
    lines = written_table(csv_lines(typed), "csv-lines")
    exports.append_csv_log(lines, path)
    return lines


# Reference SQL (DuckDB dialect) of the response quarantine: every response
# that is not an HTTP 200 whose body is a JSON array of objects.
PAYLOAD_REJECTS_SQL = """
SELECT response_id, symbol, status,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_status'
            ELSE 'malformed' END AS reason
FROM feed_responses
WHERE status IS NULL OR status <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)
   OR json_type(body) <> 'ARRAY'
   OR NOT coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$[*]') AS JSON[]),
                                                lambda x: json_type(x) = 'OBJECT')), true)
"""
