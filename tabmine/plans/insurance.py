"""Insurance charges: least squares on age, body-mass index, children and a smoker flag."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators import models as M
from tabmine.sources.tables import load_table

FEATURES = ["age", "bmi", "children", "smoker"]
LABEL = "charges"


def insurance_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All holders, with ``smoker`` as a boolean whatever its case and blanks."""
    smoker = F.lower(F.trim("smoker"))
    return load_table(spark, data_dir, "insurance_holders").withColumn(
        "smoker", F.when(smoker == "yes", True).when(smoker == "no", False))


def fit_charges(holders: DataFrame) -> PipelineModel:
    """Fit charges on the four features over every holder with all of them present.

    ``smoker`` is a boolean; it enters the fit as 0 or 1.
    """
    rows = holders.select(*[F.col(f).cast("double").alias(f) for f in FEATURES], F.col(LABEL).cast("double"))
    return M.fit_linear(rows.dropna(), FEATURES, LABEL)


def charges_summary(model: PipelineModel) -> list[tuple[str, float]]:
    """Intercept, one coefficient per feature, R² and the row count of a fitted charges model."""
    s = M.regression_summary(model)
    return [("intercept", s["intercept"]), *zip(FEATURES, s["coefficients"]), ("r2", s["r2"]), ("n", float(s["n"]))]


def score_holders(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """Predicted charges for what-if holders ``(scenario_id, age, bmi, children, smoker)``."""
    typed = scenarios.select(F.col("scenario_id").cast("int"), *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return M.score_scenarios(model, typed, "scenario_id", FEATURES)


def insurance_charges_regression(holders: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Fit on ``holders`` and return ``(scenario_id, prediction)`` for each what-if holder."""
    return score_holders(fit_charges(holders), scenarios)
