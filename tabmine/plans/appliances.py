"""Appliance energy: least squares of energy use on many indoor and weather readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.sources.tables import load_table

FEATURES = [*[f"{m}{i}" for i in range(1, 10) for m in ("T", "RH_")],
            "T_out", "Press_mm_hg", "RH_out", "Windspeed", "Visibility"]


def appliance_energy_regression(readings: DataFrame, features: Sequence[str], label: str, key: str,
                                seed: int = 5, train_share: float = 0.75) -> tuple[DataFrame, dict]:
    """Fit on a keyed share of complete rows and score the rest.

    Returns ``(held-out rows with key, label and prediction, metrics)`` where
    the metrics are the training summary and the held-out RMSE and R².
    """
    rows = readings.select(key, *[F.col(f).cast("double").alias(f) for f in features],
                           F.col(label).cast("double").alias(label)).dropna()
    marked = E.split_rows(rows, train_share, seed, key=[key], flag="is_train")
    train = marked.where("is_train").drop("is_train")
    test = marked.where(~F.col("is_train")).drop("is_train")
    model = M.fit_linear(train, features, label)
    scored = M.score(model, test).select(key, label, "prediction")
    metrics = dict(M.regression_summary(model))
    metrics["test_rmse"] = V.rmse(scored, label, "prediction")
    metrics["test_r2"] = V.r_squared(scored, label, "prediction")
    return scored, metrics


def appliance_energy_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy use and its prediction for the held-out readings of the table."""
    readings = load_table(spark, data_dir, "appliance_readings")
    return appliance_energy_regression(readings, FEATURES, "Appliances", "reading_id")[0]
