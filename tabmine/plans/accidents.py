"""Accident locations: k-means on start and end coordinates, held-out counts per cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.sources.tables import load_table

COORDS = ["start_lat", "start_lng", "end_lat", "end_lng"]


def accident_location_clusters(accidents: DataFrame, coords: Sequence[str] = COORDS, k: int = 8, seed: int = 1,
                               train_share: float = 0.8) -> DataFrame:
    """Fit k-means on a hashed share of complete rows; count the other rows per nearest centre."""
    rows = accidents.select(*[F.col(c).cast("double").alias(c) for c in coords]).dropna()
    marked = E.split_rows(rows, train_share, seed, key=None, flag="is_train")
    train = marked.where("is_train").drop("is_train")
    test = marked.where(~F.col("is_train")).drop("is_train")
    model = M.fit_kmeans(train, coords, k=k, seed=seed)
    return M.cluster_sizes(model, test).withColumnRenamed("points", "accidents")


def accident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accidents of the table per cluster of start and end places."""
    return accident_location_clusters(load_table(spark, data_dir, "accidents"))
