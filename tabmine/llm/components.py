"""Connected components of a link table, as repeated joins over stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.plans.store import materialize


def components(links: DataFrame) -> DataFrame:
    """``id, component`` (smallest id reachable) for every id in ``links (a, b)``.

    Each step takes the smallest label among the neighbours and then the label of
    that label, so a chain of n links needs about log n steps.  Labels are written
    after every step; only the number of changes comes to the driver.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(spark, both.where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = materialize(spark, labels, "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jumps = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        moved = nearer.join(jumps, F.col("next") == F.col("via"), "left").select(
            "id", F.coalesce(F.least("next", "beyond"), "next").alias("component"), "old")
        moved = materialize(spark, moved, "labels")
        if moved.where("component <> old").limit(1).count() == 0:
            return labels
        labels = moved.select("id", "component")
