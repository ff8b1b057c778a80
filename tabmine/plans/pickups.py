"""Ride-pickup jobs: k-means clusters of coordinates, held-out sizes, silhouette, assignment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.plans.store import materialize, save_model, shared
from tabmine.sources.files import read_delimited
from tabmine.sources.tables import load_table

COORDS = ["lat", "lon"]
#: Columns of pickup files without a header line, by position.
FILE_COLUMNS = "base STRING, dt STRING, lat DOUBLE, lon DOUBLE"
SPLIT_SEED = 3
CLUSTER_COUNTS = range(2, 13)


def import_pickups(spark: SparkSession, path: str) -> DataFrame:
    """Pickups from headerless comma-separated files: ``base, dt, picked_up_at, lat, lon``, one row per line.

    ``picked_up_at`` is the wall-clock time that ``dt`` states as ``M/D/YYYY H:MM:SS``, whatever the session's
    time zone, or null when it states none.
    """
    # Year first, as casts read it; text of any other form stays as it is and gives null.
    form = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2}:\d{2})$"
    at = F.when(F.col("dt").rlike(form), F.regexp_replace("dt", form, "$3-$1-$2 $4")).try_cast("timestamp_ntz")
    rows = read_delimited(spark, path, ",", schema=FILE_COLUMNS)
    return rows.select("base", "dt", at.alias("picked_up_at"), "lat", "lon")


def located(pickups: DataFrame) -> DataFrame:
    """Pickups with both coordinates, repeats and outliers kept."""
    return pickups.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


@dataclass
class PickupClusters:
    model: object
    train: DataFrame
    test: DataFrame
    saved_at: str = ""


def cluster_pickups(pickups: DataFrame, k: int = 8, seed: int = 1) -> PickupClusters:
    """k-means on an 80/20 keyed split of any table of pickups."""
    spark = pickups.sparkSession
    marked = E.split_rows(located(pickups), 0.8, SPLIT_SEED, key=None, flag="is_train")
    train = materialize(spark, marked.where("is_train").drop("is_train"), "pickup_train")
    test = materialize(spark, marked.where(~F.col("is_train")).drop("is_train"), "pickup_test")
    # k-means makes up to 20 passes over the training points, so they are spread once over as many partitions as a shuffle has.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = M.fit_kmeans(train.repartition(parts), COORDS, k=k, seed=seed, max_iter=20, tol=1e-4)
    return PickupClusters(model, train, test, save_model(spark, model, "pickup_model"))


def pickup_model(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 1) -> PickupClusters:
    """The clusters of the pickup table, fitted once per session."""
    return shared(spark, ("pickup_model", data_dir, k, seed),
                  lambda: cluster_pickups(load_table(spark, data_dir, "pickups"), k, seed))


def centre_table(clusters: PickupClusters) -> DataFrame:
    """The fitted centres, one row per cluster."""
    centres = [(i, c[0], c[1]) for i, c in enumerate(M.cluster_centers(clusters.model))]
    return clusters.train.sparkSession.createDataFrame(centres, "cluster int, lat double, lon double")


def pickup_cluster_count(spark: SparkSession, data_dir: str, counts=CLUSTER_COUNTS, seed: int = 1) -> DataFrame:
    """Cost and silhouette of clusterings with 2 to 12 groups, to choose the number of groups.

    Equal points are one weighted point.  All clusterings are evaluated together, so the points are read as
    often as for a single one.
    """
    points = located(load_table(spark, data_dir, "pickups")).groupBy(*COORDS).agg(F.count("*").cast("double").alias("weight"))
    points = materialize(spark, points, "pickup_points")
    if not points.limit(1).count():
        return spark.createDataFrame([], "k int, centres array<array<double>>, cost double, silhouette double")
    fitted = {k: sorted(M.cluster_centers(M.fit_kmeans(points, COORDS, k=k, seed=seed, max_iter=20, weight="weight")))
              for k in counts}
    quality = V.compare_clusterings(points, COORDS, fitted, "weight")
    table = spark.createDataFrame(list(fitted.items()), "k int, centres array<array<double>>")
    return table.join(quality, "k").select("k", "centres", "cost", "silhouette")


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted centres of the pickup table."""
    return centre_table(pickup_model(spark, data_dir))


def assigned_test_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pickups with their nearest centre in ``cluster``."""
    pc = pickup_model(spark, data_dir)
    return M.score(pc.model, pc.test).withColumn("cluster", F.col("prediction").cast("int"))


def pickup_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out pickups per nearest centre."""
    return assigned_test_points(spark, data_dir).groupBy("cluster").agg(F.count(F.lit(1)).alias("pickups"))


def pickup_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the held-out pickups under squared Euclidean distance."""
    value = V.silhouette(assigned_test_points(spark, data_dir), "features", "cluster")
    return spark.createDataFrame([(value,)], "silhouette double")


def assign_points(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """Nearest fitted centre for each ``(point_id, lat, lon)``; null when a coordinate is null."""
    pc = pickup_model(spark, data_dir)
    typed = points.select(F.col("point_id").cast("int"), *[F.col(c).cast("double") for c in COORDS])
    scored = M.score_scenarios(pc.model, typed, "point_id", COORDS, out="cluster")
    return scored.select("point_id", F.col("cluster").cast("int").alias("cluster"))


def pickup_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-null bases and rows with both coordinates, in one pass."""
    raw = load_table(spark, data_dir, "pickups")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("base").alias("non_null_base"),
        F.count(F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), 1)).alias("non_null_coordinates"),
    )


PICKUP_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(base) AS BIGINT) AS non_null_base,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS BIGINT) AS non_null_coordinates
FROM pickups
"""


def pickups_per_hour_and_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per local hour of day (0-23) and dispatch base, from the ``M/D/YYYY H:MM:SS`` text.

    Unparseable times form the null hour; every row counts, repeats included.
    """
    raw = load_table(spark, data_dir, "pickups")
    # The hour is read from the text itself, so no session time zone (and no
    # daylight-saving gap) can move it; the parse only checks that it is a time.
    valid = F.try_to_timestamp("dt", F.lit("M/d/yyyy H:mm:ss")).isNotNull()
    hour = F.when(valid, F.regexp_extract("dt", r" (\d{1,2}):", 1).cast("int"))
    return raw.groupBy(hour.alias("hour"), "base").agg(F.count(F.lit(1)).alias("pickups"))


PICKUPS_PER_HOUR_AND_BASE_SQL = """
SELECT CAST(hour(try_strptime(dt, '%m/%d/%Y %H:%M:%S')) AS INTEGER) AS hour, base, CAST(count(*) AS BIGINT) AS pickups
FROM pickups GROUP BY ALL
"""
