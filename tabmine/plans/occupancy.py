"""Room-occupancy jobs: feature vectors, sensor correlations, a tree and a logistic classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.operators import stats as C
from tabmine.operators.sequences import state_periods
from tabmine.plans.store import materialize, shared
from tabmine.sources.tables import load_table

SENSORS = ["Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]
LABEL = "Occupancy"
SPLIT_SEED = 7
TRAIN_SHARE = 0.7


def complete_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(readings whose five measures are all present, readings left out for a null measure)``."""
    raw = load_table(spark, data_dir, "room_readings")
    complete = F.lit(True)
    for s in SENSORS:
        complete = complete & F.col(s).isNotNull()
    return raw.where(complete), raw.where(~complete)


def occupancy_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete reading's five measures packed in order, next to its label."""
    rows, _ = complete_readings(spark, data_dir)
    packed = E.assemble_features(rows, SENSORS)
    return packed.select("reading_id", vector_to_array("features").alias("features"), F.col(LABEL).alias("label"))


def skipped_readings(spark: SparkSession, data_dir: str) -> int:
    """How many readings were left out because a measure is null."""
    return complete_readings(spark, data_dir)[1].count()


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the five sensor measures."""
    rows, _ = complete_readings(spark, data_dir)
    return C.pearson_matrix(rows.select(*SENSORS), SENSORS)


def sensor_rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation (Pearson over average ranks) of every ordered pair of sensor measures."""
    rows, _ = complete_readings(spark, data_dir)
    return C.spearman_matrix(rows.select(*SENSORS), SENSORS)


def periods_in_use(readings: DataFrame) -> DataFrame:
    """From when to when each room was occupied, with the number of its readings in that time.

    Copies of a reading count once.  A date counts as occupied when one of the room's readings at that date says so.
    """
    dates = readings.dropDuplicates(["reading_id"]).groupBy("room", "date").agg(
        F.coalesce(F.max(F.col(LABEL) == 1), F.lit(False)).alias("occupied"), F.count(F.lit(1)).alias("readings"))
    return state_periods(dates, "room", "date", "occupied", "readings")


def occupied_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of use of every room in the readings table."""
    return periods_in_use(load_table(spark, data_dir, "room_readings"))


OCCUPIED_PERIODS_SQL = """
WITH readings AS (SELECT DISTINCT ON (reading_id) reading_id, room, date, Occupancy FROM room_readings),
dates AS (SELECT room, date, coalesce(max(Occupancy) = 1, false) AS occupied, count(*) AS n FROM readings GROUP BY room, date),
runs AS (SELECT *, row_number() OVER (PARTITION BY room ORDER BY date)
                 - row_number() OVER (PARTITION BY room, occupied ORDER BY date) AS run FROM dates)
SELECT room, min(date) AS started_at, max(date) AS ended_at, sum(n)::BIGINT AS readings
FROM runs WHERE occupied GROUP BY room, run
"""


@dataclass
class OccupancyModels:
    train: DataFrame
    test: DataFrame
    skipped: int
    tree: object | None = None
    logistic: object | None = None


def _split(spark: SparkSession, data_dir: str, seed: int) -> OccupancyModels:
    def build() -> OccupancyModels:
        rows, left_out = complete_readings(spark, data_dir)
        # The split hashes the whole reading, so repeated copies stay together.
        marked = E.split_rows(rows, TRAIN_SHARE, seed, key=None, flag="is_train")
        train = materialize(spark, marked.where("is_train").drop("is_train"), "occupancy_train")
        test = materialize(spark, marked.where(~F.col("is_train")).drop("is_train"), "occupancy_test")
        return OccupancyModels(train, test, left_out.count())
    return shared(spark, ("occupancy_split", data_dir, seed), build)


def occupancy_tree(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> OccupancyModels:
    """The split and the fitted depth-5 Gini tree, fitted once per session."""
    run = _split(spark, data_dir, seed)
    if run.tree is None:
        run.tree = M.fit_tree(run.train, SENSORS, LABEL, max_depth=5, max_bins=32, seed=seed)
    return run


def occupancy_logistic(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> OccupancyModels:
    """The split and the fitted unpenalised logistic model, fitted once per session."""
    run = _split(spark, data_dir, seed)
    if run.logistic is None:
        run.logistic = M.fit_logistic(run.train, SENSORS, LABEL, max_iter=10)
    return run


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with their label and the tree's 0/1 prediction."""
    run = occupancy_tree(spark, data_dir)
    return M.score(run.tree, run.test).select("reading_id", LABEL, F.col("prediction").cast("int").alias("prediction"))


def occupancy_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with the tree's 0/1 prediction."""
    return tree_predictions(spark, data_dir)


def tree_report(spark: SparkSession, data_dir: str) -> dict:
    """Rows left out, tree shape, accuracy and the three slices of the tree job."""
    run = occupancy_tree(spark, data_dir)
    scored = tree_predictions(spark, data_dir)
    acc, err = V.accuracy(scored, LABEL, "prediction")
    shape = dict(M.describe_model(run.tree))
    return {
        "skipped_null_features": run.skipped,
        "depth": int(shape["depth"]), "nodes": int(shape["numNodes"]),
        "accuracy": acc, "test_error": err,
        "predicted_0": V.prediction_slices(scored, LABEL, "prediction", predicted=0),
        "predicted_1": V.prediction_slices(scored, LABEL, "prediction", predicted=1),
        "misclassified": V.misclassified(scored, LABEL, "prediction"),
    }


def occupancy_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with the logistic model's probability of occupancy and its 0/1 prediction."""
    run = occupancy_logistic(spark, data_dir)
    scored = M.score(run.logistic, run.test)
    return scored.select("reading_id", LABEL, vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def logistic_report(spark: SparkSession, data_dir: str) -> dict:
    """Coefficients, intercept and the two prediction slices of the logistic job."""
    run = occupancy_logistic(spark, data_dir)
    lr = run.logistic.stages[-1]
    scored = occupancy_logistic_job(spark, data_dir)
    return {
        "coefficients": dict(zip(SENSORS, map(float, lr.coefficients))),
        "intercept": float(lr.intercept),
        "predicted_0": V.prediction_slices(scored, LABEL, "prediction", predicted=0),
        "predicted_1": V.prediction_slices(scored, LABEL, "prediction", predicted=1),
    }


def occupancy_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (actual, predicted) cell of the tree model, all four cells, with shares."""
    scored = tree_predictions(spark, data_dir)
    return V.confusion_counts(spark, scored, LABEL, "prediction", [0, 1])


def score_readings(spark: SparkSession, data_dir: str, scenarios: DataFrame) -> DataFrame:
    """Tree predictions for hand-written readings ``(scenario_id, five measures)``; null when a measure is."""
    run = occupancy_tree(spark, data_dir)
    typed = scenarios.select(F.col("scenario_id").cast("int"), *[F.col(s).cast("double") for s in SENSORS])
    scored = M.score_scenarios(run.tree, typed, "scenario_id", SENSORS)
    return scored.select("scenario_id", F.col("prediction").cast("int").alias("prediction"))


def _ranks_sql(cols: list[str]) -> str:
    parts = ",\n  ".join(
        f"(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0) AS {c}" for c in cols)
    return parts


_COMPLETE = " AND ".join(f"{s} IS NOT NULL" for s in SENSORS)


def _matrix_sql(source: str) -> str:
    pairs = [(a, b) for a in SENSORS for b in SENSORS]
    return "\n  UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) < 2 OR stddev_samp({a}) = 0 OR "
        f"stddev_samp({b}) = 0 THEN NULL ELSE {'1.0' if a == b else f'corr({a}, {b})'} END AS corr FROM {source}"
        for a, b in pairs)


SENSOR_CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT * FROM room_readings WHERE {_COMPLETE})
{_matrix_sql('r')}
"""

SENSOR_RANK_CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT {_ranks_sql(SENSORS)} FROM room_readings WHERE {_COMPLETE})
{_matrix_sql('r')}
"""

OCCUPANCY_FEATURE_VECTORS_SQL = f"""
SELECT reading_id, [{', '.join(f'CAST({s} AS DOUBLE)' for s in SENSORS)}] AS features, Occupancy AS label
FROM room_readings WHERE {_COMPLETE}
"""


def occupancy_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings left out for a null measure, tree depth and node count, held-out accuracy and error."""
    r = tree_report(spark, data_dir)
    values = [("skipped_null_features", float(r["skipped_null_features"])), ("depth", float(r["depth"])),
              ("nodes", float(r["nodes"])), ("accuracy", r["accuracy"]), ("test_error", r["test_error"])]
    return spark.createDataFrame(values, "property string, value double")


def room_occupancy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and the share of occupied readings per room and hour of day, repeats included."""
    raw = load_table(spark, data_dir, "room_readings")
    return raw.groupBy("room", F.hour("date").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.col(LABEL).cast("double")).alias("occupied_share"))


ROOM_OCCUPANCY_BY_HOUR_SQL = """
SELECT room, CAST(hour(date) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS readings,
       avg(CAST(Occupancy AS DOUBLE)) AS occupied_share
FROM room_readings GROUP BY room, hour(date)
"""
