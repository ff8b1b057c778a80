"""Metrics over any scored table: errors, R², accuracy, confusion cells, slices, silhouette.

Every metric is one aggregation pass whose result is a single number or a
handful of rows; nothing row-sized reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str, prediction: str) -> float | None:
    """Root-mean-square error over rows where both values are present."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.sqrt(F.avg(err * err))).first()[0]


def r_squared(df: DataFrame, label: str, prediction: str) -> float | None:
    """``1 - SS_res / SS_tot`` on the given rows."""
    y, p = F.col(label), F.col(prediction)
    row = df.agg(F.sum((y - p) * (y - p)).alias("res"), F.var_pop(y).alias("var"),
                 F.count(y).alias("n")).first()
    if not row["n"] or not row["var"]:
        return None
    return 1.0 - row["res"] / (row["var"] * row["n"])


def adjusted_r2_value(r2: float, n: int, p: int) -> float | None:
    """``1 - (1 - R²)(n - 1)/(n - p - 1)`` with ``p`` the number of features."""
    if n - p - 1 <= 0:
        return None
    return 1.0 - (1.0 - r2) * (n - 1) / (n - p - 1)


def adjusted_r_squared(df: DataFrame, label: str, prediction: str, p: int) -> float | None:
    """R² adjusted for ``p`` features on the given rows."""
    r2 = r_squared(df, label, prediction)
    n = df.where(F.col(label).isNotNull()).count()
    return None if r2 is None else adjusted_r2_value(r2, n, p)


def accuracy(df: DataFrame, label: str, prediction: str) -> tuple[float | None, float | None]:
    """``(accuracy, test error)``: the share of rows whose prediction equals the label, and its complement."""
    acc = df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]
    return acc, (None if acc is None else 1.0 - acc)


def prediction_slices(df: DataFrame, label: str, prediction: str, actual=None, predicted=None) -> DataFrame:
    """Rows of one predicted class, one actual class, or one cell of the confusion matrix."""
    cond = F.lit(True)
    if actual is not None:
        cond = cond & (F.col(label) == F.lit(actual))
    if predicted is not None:
        cond = cond & (F.col(prediction) == F.lit(predicted))
    return df.where(cond)


def misclassified(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows whose prediction differs from the label."""
    return df.where(F.col(label) != F.col(prediction))


def confusion_counts(spark: SparkSession, df: DataFrame, label: str, prediction: str,
                     classes: Sequence) -> DataFrame:
    """One row per (actual, predicted) pair of ``classes``, empty cells as 0, with the share of all rows."""
    counts = df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    types = [f.dataType.simpleString() for f in counts.schema.fields[:2]]
    cells = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                  f"actual {types[0]}, predicted {types[1]}")
    total = df.count()
    return (
        cells.join(F.broadcast(counts), ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        .withColumn("share", F.try_divide(F.col("rows").cast("double"), F.lit(float(total))))
    )


def silhouette(df: DataFrame, features: str = "features", cluster: str = "prediction") -> float:
    """Mean silhouette under squared Euclidean distance; a point alone in its cluster scores 0.

    Spark evaluates it from per-cluster sums in one pass plus one per point,
    never pairwise, so the cost is linear in the rows.
    """
    ev = ClusteringEvaluator(featuresCol=features, predictionCol=cluster, metricName="silhouette",
                             distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(df))


def compare_clusterings(points: DataFrame, coords: Sequence[str], clusterings: Mapping[int, Sequence[Sequence[float]]],
                        weight: str) -> DataFrame:
    """Cost and mean silhouette of several sets of centres over the same weighted points: ``k, cost, silhouette``.

    ``clusterings`` maps a number to its centres; each point belongs to the nearest one.  The cost sums squared distances.
    The silhouette is that of :func:`silhouette`, and null when all points lie in one cluster.  One pass over the points sums
    each cluster's size, coordinates and squares for every clustering.  These fix the mean squared distance from any
    point to any cluster, which a second pass averages.
    """
    centres = {k: np.array(c, np.float64) for k, c in clusterings.items()}
    middle = next(iter(centres.values())).mean(axis=0)  # small numbers keep the squares exact

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy() for c in coords]) - middle
            for k, centre in centres.items():
                yield k, ((x[:, None] - (centre - middle)) ** 2).sum(axis=2), x, batch["w"].to_numpy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, far, x, w in assigned(batches):
            own = far.argmin(axis=1)
            columns = [w, w * far.min(axis=1), w * (x * x).sum(axis=1), *(w * x.T)]
            total = np.array([np.bincount(own, c, far.shape[1]) for c in columns]).T
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(total), pa.int32()), pa.array(np.arange(len(total)), pa.int32()),
                                              *[pa.array(c) for c in total.T]], ["k", "cluster", *names])

    names = ["size", "cost", "squares", *[f"sum_{i}" for i in range(len(coords))]]
    rows = points.select(*[F.col(c).cast("double").alias(c) for c in coords], F.col(weight).cast("double").alias("w"))
    found = (rows.mapInArrow(sums, "k int, cluster int, " + ", ".join(f"{n} double" for n in names))
             .groupBy("k", "cluster").agg(*[F.sum(n).alias(n) for n in names]).collect())
    totals = {k: np.zeros((len(c), len(names))) for k, c in centres.items()}
    for k, cluster, *values in found:
        totals[k][cluster] = values

    def silhouettes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, far, x, w in assigned(batches):
            size, _, squares, *sums_of = totals[k].T
            row, own = np.arange(len(x)), far.argmin(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                apart = (x * x).sum(axis=1)[:, None] + squares / size - 2 * x @ (np.array(sums_of) / size)
                inner = np.maximum(apart[row, own], 0) * size[own] / (size[own] - 1)
                apart[:, size == 0] = np.inf
                apart[row, own] = np.inf
                outer = apart.min(axis=1)
                value = np.where((size[own] > 1) & (np.maximum(inner, outer) > 0), (outer - inner) / np.maximum(inner, outer), 0)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([float((w * value).sum())])], ["k", "s"])

    spark = points.sparkSession
    cost = spark.createDataFrame([(k, float(t[:, 1].sum()), float(t[:, 0].sum()), int((t[:, 0] > 0).sum())) for k, t in totals.items()],
                                 "k int, cost double, n double, clusters int")
    mean = rows.mapInArrow(silhouettes, "k int, s double").groupBy("k").agg(F.sum("s").alias("s"))
    return cost.join(mean, "k").select("k", "cost", F.when(F.col("clusters") > 1, F.col("s") / F.col("n")).alias("silhouette"))
