"""Number-topic jobs: exactly-once ingest of the topic dump and the even numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators.relational import filter_modulo
from tabmine.operators.sequences import missing_ranges
from tabmine.plans.store import file_system
from tabmine.session import work_path
from tabmine.sources.tables import table_path
from tabmine.streaming import traffic
from tabmine.streaming.topics import MESSAGE_KEYS, ingest_numbers, read_collection, read_quarantine


def ingest_topic_folder(spark: SparkSession, folder: str, work: str, glob: str | None = None,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Ingest every message file of ``folder`` on the checkpoint under ``work``; return the sink.

    Calling it again with the same ``work`` resumes: only files that arrived
    since the last run are read.  ``max_files_per_batch`` cuts a large backlog
    into several micro-batches, each committed on its own.
    """
    options = {"pathGlobFilter": glob} if glob else {}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    ingest_numbers(spark, "parquet", options, f"{work}/messages", f"{work}/checkpoint", path=folder)
    return read_collection(spark, f"{work}/messages").select(*MESSAGE_KEYS, "number")


def topic_dump(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder and file pattern that a stream reads the topic dump by: a table may be one file or a folder of files."""
    path = table_path(data_dir, "messages")
    store, at = file_system(spark, path)
    return (path, None) if store.getFileStatus(at).isDirectory() else (data_dir, at.getName())


def number_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic dump from its start, appending each valid decoded message once."""
    folder, glob = topic_dump(spark, data_dir)
    return ingest_topic_folder(spark, folder, work_path(spark, "number_ingest"), glob)


def even_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded non-null numbers with remainder 0 modulo 2, largest first."""
    sink = number_stream_ingest(spark, data_dir)
    kept = filter_modulo(sink.where(F.col("number").isNotNull()), "number", 2, 0)
    return kept.select("partition", "offset", "number").orderBy(
        F.col("number").desc(), F.col("partition").asc(), F.col("offset").asc())


def number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of numbers that no valid message carries, each as its first and last missing number."""
    return missing_ranges(number_stream_ingest(spark, data_dir), "number")


def topic_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and rejected messages of the topic dump per partition and clock hour, late ones included."""
    work = work_path(spark, "topic_traffic")
    folder, glob = topic_dump(spark, data_dir)
    traffic.count_traffic(spark, "parquet", {"pathGlobFilter": glob} if glob else {}, work, path=folder)
    return traffic.current_traffic(spark, work)


def number_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the topic dump rejected by the ingest, with the reason, each once."""
    work = work_path(spark, "number_quarantine")
    folder, glob = topic_dump(spark, data_dir)
    ingest_topic_folder(spark, folder, work, glob)
    return read_quarantine(spark, f"{work}/messages").select(*MESSAGE_KEYS, "value", "reject_reason")


VALID_MESSAGES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp", try_cast(try(decode(value)) AS JSON) AS j FROM messages)
SELECT topic, "partition", "offset", "timestamp", CAST(json_extract(j, '$.number') AS BIGINT) AS number
FROM m WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.number') IN ('UBIGINT', 'BIGINT', 'NULL')
"""

EVEN_NUMBERS_SQL = f"""
SELECT "partition", "offset", number FROM ({VALID_MESSAGES_SQL}) WHERE number IS NOT NULL AND number % 2 = 0
"""

NUMBER_GAPS_SQL = f"""
SELECT number + 1 AS first_missing, next - 1 AS last_missing
FROM (SELECT number, lead(number) OVER (ORDER BY number) AS next
      FROM (SELECT DISTINCT number FROM ({VALID_MESSAGES_SQL}) WHERE number IS NOT NULL))
WHERE next > number + 1
"""
