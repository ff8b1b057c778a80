"""Running mention counts over post lines that arrive as files.

The counts live in Spark's state store inside the query checkpoint.  Each
micro-batch emits the mentions whose totals changed (update mode) and
appends them, tagged with the batch id, to a change log; the current total
of a mention is its row with the highest batch id.  A batch replayed after a
crash re-emits identical rows under the same id, so reading the log never
counts a batch twice, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators.text import mentions_in
from tabmine.sources.records import decode_json
from tabmine.streaming.topics import append_documents

# The keys every post must carry and their JSON kinds.
POST_FIELDS = {"id": "integer", "user": "string", "text": "string", "place": "string", "country": "string"}


def run_mention_counts(spark: SparkSession, folder: str, work: str, country: str = "Indonesia",
                       max_files_per_batch: int | None = None) -> None:
    """Process every post-line file in ``folder`` that the checkpoint under ``work`` has not seen.

    ``max_files_per_batch`` splits a large backlog into several micro-batches
    (all of them still run before the call returns), so no batch outgrows
    the executors.
    """
    reader = spark.readStream.schema("value STRING")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    decoded = decode_json(reader.text(folder), "value", POST_FIELDS)
    append_documents(decoded, f"{work}/posts", f"{work}/checkpoint/posts")

    # The counts follow the decoded posts, so the lines are read once.
    posts = spark.readStream.schema("text STRING, country STRING, rejected BOOLEAN").parquet(f"{work}/posts")
    valid = posts.where(~F.col("rejected") & (F.col("country") == F.lit(country)))
    counts = (valid.select(F.explode(mentions_in("text")).alias("mention"))
              .groupBy("mention").agg(F.count(F.lit(1)).alias("occurrences")))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{work}/changes")

    (counts.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint/counts")
     .foreachBatch(append_changes).trigger(availableNow=True).start().awaitTermination())


def current_counts(spark: SparkSession, work: str) -> DataFrame:
    """The latest total of every mention in the change log."""
    log = spark.read.parquet(f"{work}/changes")
    return log.groupBy("mention").agg(F.max_by("occurrences", "batch_id").alias("occurrences"))
