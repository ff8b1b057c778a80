"""Regression, classification and clustering on ``pyspark.ml``.

Each ``fit_*`` returns a fitted ``PipelineModel`` whose first stage assembles
the named feature columns, so callers score raw tables with ``score``.  Only
model-sized values (coefficients, centres, tree shape) are read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmine.operators.features import assembler, category_indexer, label_indexer, restore_labels


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Least squares with an intercept and no penalty (normal equations, one pass)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal")
    return Pipeline(stages=[assembler(features), lr]).fit(df)


def fit_elastic_net(df: DataFrame, features: Sequence[str], label: str, reg: float = 0.3,
                    l1_ratio: float = 0.8, max_iter: int = 10) -> PipelineModel:
    """Penalised least squares; features are standardised inside the fit."""
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=l1_ratio,
                          maxIter=max_iter, standardization=True)
    return Pipeline(stages=[assembler(features), lr]).fit(df)


def regression_summary(model: PipelineModel) -> dict:
    """Coefficients, intercept, iterations, objective history, training RMSE, R² and row count."""
    lr = model.stages[-1]
    s = lr.summary
    return {
        "coefficients": [float(c) for c in lr.coefficients],
        "intercept": float(lr.intercept),
        "iterations": int(s.totalIterations),
        "objective_history": [float(x) for x in s.objectiveHistory],
        "rmse": float(s.rootMeanSquaredError),
        "r2": float(s.r2),
        "r2_adjusted": float(s.r2adj),
        "n": int(s.numInstances),
    }


def residuals(model: PipelineModel, df: DataFrame, label: str, key: Sequence[str]) -> DataFrame:
    """Label minus prediction per row, keeping the row key."""
    return score(model, df).select(*key, (F.col(label) - F.col("prediction")).alias("residual"))


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 10) -> PipelineModel:
    """Binary logistic regression with intercept, no penalty, threshold 0.5."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=0.0,
                            family="binomial")
    return Pipeline(stages=[assembler(features), lr]).fit(df)


def fit_tree(df: DataFrame, features: Sequence[str], label: str, max_depth: int = 5,
             max_bins: int = 32, seed: int = 1) -> PipelineModel:
    """Classification tree on a numeric label, Gini impurity."""
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return Pipeline(stages=[assembler(features), tree]).fit(df)


def fit_labelled_tree(df: DataFrame, features: Sequence[str], label: str, max_categories: int = 20,
                      max_depth: int = 5, max_bins: int = 32, seed: int = 1) -> PipelineModel:
    """Tree on a string label with low-cardinality features treated as categorical.

    The label index and the category maps are fitted on ``df`` (the training
    rows) only; unseen categories at scoring time get their own slot.
    The final stage writes the predicted label string to ``predicted_label``.
    """
    labels = label_indexer(label, "label_index").fit(df)
    tree = DecisionTreeClassifier(featuresCol="indexed", labelCol="label_index", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)
    stages = [assembler(features), labels, category_indexer("features", "indexed", max_categories), tree,
              restore_labels("prediction", labels.labels, "predicted_label")]
    return Pipeline(stages=stages).fit(df)


def describe_model(model: PipelineModel) -> list[tuple[str, str]]:
    """Printable properties of the final stage as ``(property, value)`` pairs."""
    stages = model.stages[::-1] if isinstance(model, PipelineModel) else [model]
    # The last stage that carries a fitted shape (a tree, weights or centres), else the last stage.
    m = next((st for st in stages if any(hasattr(st, a) for a in ("depth", "coefficients", "clusterCenters"))),
             stages[0])
    props: list[tuple[str, str]] = [("model", type(m).__name__)]
    for name in ("depth", "numNodes", "numFeatures", "numClasses", "intercept", "rank"):
        if hasattr(m, name):
            props.append((name, str(getattr(m, name))))
    if hasattr(m, "coefficients"):
        props.append(("coefficients", str(list(map(float, m.coefficients)))))
    return props


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int = 8, seed: int = 1, max_iter: int = 20,
               tol: float = 1e-4, weight: str | None = None) -> PipelineModel:
    """Euclidean k-means (k-means|| initialisation) on raw coordinates; ``weight`` names a column of row weights."""
    km = KMeans(featuresCol="features", k=k, seed=seed, maxIter=max_iter, tol=tol, distanceMeasure="euclidean")
    if weight:
        km = km.setWeightCol(weight)
    return Pipeline(stages=[assembler(features), km]).fit(df)


def cluster_centers(model: PipelineModel) -> list[list[float]]:
    """The fitted centres as lists of floats, in cluster order."""
    return [list(map(float, c)) for c in model.stages[-1].clusterCenters()]


def cluster_sizes(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Points assigned to each cluster."""
    return score(model, df).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("points"))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's outputs (``prediction`` and friends) to a table."""
    return model.transform(df)


def score_scenarios(model: PipelineModel, scenarios: DataFrame, id_col: str, features: Sequence[str],
                    out: str = "prediction") -> DataFrame:
    """Score a what-if table; a scenario with a null feature gets a null prediction."""
    complete = F.lit(True)
    for f in features:
        complete = complete & F.col(f).isNotNull()
    full = scenarios.where(complete)
    partial = scenarios.where(~complete).select(id_col, F.lit(None).cast("double").alias(out))
    scored = score(model, full).select(id_col, F.col("prediction").alias(out))
    return scored.unionByName(partial)
