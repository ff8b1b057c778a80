"""Publishing rows as JSON messages and ingesting a topic exactly once with Structured Streaming.

Source and sink formats are arguments.  ``kafka`` reads a topic from its
earliest offsets (the connector jar must be on the classpath); any file
format reads a folder of files, such as a dump of the topic with the Kafka
source's columns ``topic, partition, offset, timestamp, key, value``.

Exactly-once delivery comes from Spark itself: the query's checkpoint
records which input each micro-batch consumed, and the file sink's metadata
log records which files each batch committed, so a batch that is replayed
after a crash is never visible twice and a restart resumes after the last
committed batch.  One query reads and decodes every message once; valid and rejected
ones go to separate folders of one collection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.sources.records import decode_json

MESSAGE_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, key BINARY, value BINARY"
MESSAGE_KEYS = ("topic", "partition", "offset", "timestamp")
# Microsecond timestamps in published JSON.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def as_messages(df: DataFrame) -> DataFrame:
    """Each row as a key-less message whose value is the row's UTF-8 JSON text."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def publish_json(df: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Write every row as a message: to a Kafka topic (``topic`` option) or to a folder (``path``)."""
    msgs = as_messages(df)
    writer = msgs.write.format(fmt).options(**{k: v for k, v in options.items() if k != "path"})
    if "path" in options:
        writer.mode("errorifexists").save(options["path"])
    else:
        writer.save()


def subscribe(spark: SparkSession, fmt: str, options: Mapping[str, str], schema: str = MESSAGE_SCHEMA,
              path: str | None = None) -> DataFrame:
    """A stream of messages from the earliest available offset (or every file of a folder)."""
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    else:
        reader = reader.schema(schema)
    reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


NUMBER_FIELDS = {"number": "integer"}


def decode_messages(stream: DataFrame, fields: Mapping[str, str] = NUMBER_FIELDS,
                    keys: tuple[str, ...] = MESSAGE_KEYS) -> DataFrame:
    """Message bytes to typed fields, with ``reject_reason`` null for valid messages."""
    return decode_json(stream, "value", fields, keep=keys, binary=True)


def append_documents(decoded: DataFrame, path: str, checkpoint: str) -> None:
    """Append every row of a decoded stream to a file collection, processing all available input.

    Rows with a ``reject_reason`` go to a folder of their own: the collection's quarantine.
    """
    (decoded.withColumn("rejected", F.col("reject_reason").isNotNull()).writeStream.format("parquet").outputMode("append")
     .partitionBy("rejected").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path).awaitTermination())


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """The committed valid rows of a collection; the quarantine's files aren't read."""
    return spark.read.parquet(path).where("rejected = 'false'").drop("rejected", "reject_reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The committed rejected rows of a collection, with their reason."""
    return spark.read.parquet(path).where("rejected = 'true'").drop("rejected")


def ingest_numbers(spark: SparkSession, fmt: str, options: Mapping[str, str], collection: str, checkpoint: str,
                   path: str | None = None) -> None:
    """Decode every message once into a collection, rejected ones with a reason into its quarantine.

    Run it again on the same checkpoint to resume after a stop; only input
    that arrived since the last committed batch is read.
    """
    decoded = decode_messages(subscribe(spark, fmt, options, path=path))
    # Valid messages are kept as numbers only.
    value = F.when(F.col("reject_reason").isNotNull(), F.col("raw_value")).alias("value")
    append_documents(decoded.select(*MESSAGE_KEYS, "number", value, "reject_reason"), collection, checkpoint)
