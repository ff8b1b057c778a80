"""Gaps in whole-number sequences, and stretches of time in which a state holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmine.plans.store import materialize


def missing_ranges(numbers: DataFrame, number: str) -> DataFrame:
    """Every longest stretch of missing whole numbers between the smallest and the largest: ``first_missing, last_missing``.

    Numbers are compared within ranges of 2^16, then each range stands for its smallest and largest number among 2^16
    ranges, and so on.  So a gap across ranges comes out as one row, and no task sorts more than 65,536 rows,
    however many numbers there are.  Nulls and repeats don't count.
    """
    spans = numbers.select(F.col(number).cast("long").alias("low")).where("low IS NOT NULL").distinct().withColumn("high", F.col("low"))
    gaps = []
    for bits in (16, 32, 48, None):
        spans = spans.withColumn("range", F.shiftright("low", bits) if bits else F.lit(0))
        after = F.lead("low").over(Window.partitionBy("range").orderBy("low"))
        gaps.append(spans.select((F.col("high") + 1).alias("first_missing"), (after - 1).alias("last_missing"))
                    .where("last_missing >= first_missing"))
        spans = spans.groupBy("range").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return reduce(DataFrame.unionByName, gaps)


def state_periods(moments: DataFrame, key: str, at: str, state: str, counted: str) -> DataFrame:
    """Longest runs of consecutive moments in which a state holds: ``key, started_at, ended_at, counted``.

    ``moments`` has one row per key and time, a boolean ``state`` and a whole number ``counted``, which is summed over each run.

    Runs are found within days first.  Only the runs at a day's ends can go on in another day, so these alone are looked at
    within months, and those at the ends of months within the whole key.  No task sorts all moments of a key.
    """
    runs = moments.select(key, F.col(at).alias("started_at"), F.col(at).alias("ended_at"), F.col(state).alias("__on"),
                          F.col(counted).cast("long").alias(counted))
    found = []
    day = F.col("started_at").cast("date")
    for span in (day, F.trunc(day, "month"), F.lit(0)):
        runs = runs.withColumn("__span", span)
        order = Window.partitionBy(key, "__span").orderBy("started_at")
        before = F.lag("__on").over(order)
        runs = runs.withColumn("__turn", F.coalesce((before != F.col("__on")).cast("int"), F.lit(0)))
        runs = runs.withColumn("__run", F.sum("__turn").over(order)).groupBy(key, "__span", "__run").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.first("__on").alias("__on"),
            F.sum(counted).alias(counted))
        last = F.max("__run").over(Window.partitionBy(key, "__span"))
        # Up to two runs without the state stay as well: they keep the runs at both ends apart.
        runs = runs.withColumn("__open", (F.col("__run") == 0) | (F.col("__run") == last)
                               | (~F.col("__on") & (F.col("__run") == 1)))
        runs = materialize(moments.sparkSession, runs.select(key, "started_at", "ended_at", "__on", "__open", counted), "state_runs")
        found.append(runs.where("__on AND NOT __open").select(key, "started_at", "ended_at", counted))
        runs = runs.where("__open").drop("__open")
    return reduce(DataFrame.unionByName, [*found, runs.where("__on").drop("__on")])
