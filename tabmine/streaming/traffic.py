"""Messages per topic, partition and hour, kept up to date while a topic is read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.streaming.topics import decode_messages, subscribe

HOUR = ["topic", "partition", "hour"]
COUNTS = "topic STRING, partition INT, hour TIMESTAMP_NTZ, messages BIGINT, rejected BIGINT"


def count_traffic(spark: SparkSession, fmt: str, options: Mapping[str, str], work: str, path: str | None = None) -> None:
    """Count all messages that the checkpoint under ``work`` has not seen, and those that don't decode.

    Each batch writes the new totals of the hours it touched to a folder of its own, so a late message corrects an
    hour that was delivered before, and a batch that is replayed after a crash replaces its own totals.
    The state is one row per partition and hour.
    """
    messages = decode_messages(subscribe(spark, fmt, options, path=path))
    # Whole hours by the clock that the timestamp states, whatever the session's time zone.
    hour = F.expr("timestamp - make_dt_interval(0, 0, minute(timestamp), extract(SECOND FROM timestamp))")
    totals = messages.groupBy("topic", "partition", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("reject_reason").alias("rejected"))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/totals/batch={batch_id}")

    write_totals(spark.createDataFrame([], COUNTS), -1)  # readable before the first message
    (totals.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint").foreachBatch(write_totals)
     .trigger(availableNow=True).start().awaitTermination())


def current_traffic(spark: SparkSession, work: str) -> DataFrame:
    """The latest totals of every hour with messages."""
    written = spark.read.schema(f"{COUNTS}, batch BIGINT").parquet(f"{work}/totals")
    latest = F.max_by(F.struct("messages", "rejected"), "batch").alias("latest")
    return written.groupBy(*HOUR).agg(latest).select(*HOUR, "latest.*")
