"""Student-placement jobs: typing and encoding, label and category indexes, tree, chi-square, counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.scalar import parse_double
from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.operators import stats as C
from tabmine.operators.relational import count_by, encode_categories
from tabmine.plans.store import materialize, save_model, shared
from tabmine.sources.tables import load_table

PERCENTS = ["ssc_p", "hsc_p", "degree_p", "etest_p", "mba_p"]
# Feature order of the assembled vector.
FEATURES = ["ssc_p", "hsc_p", "hsc_s", "degree_p", "degree_t", "workex", "etest_p", "specialisation", "mba_p"]
CATEGORICAL_ATTRIBUTES = ["gender", "ssc_b", "hsc_b", "hsc_s", "degree_t", "workex", "specialisation"]
FREQUENT_VALUE_COLUMNS = ["hsc_s", "degree_t", "workex", "specialisation", "gender"]
LABEL = "status"
SPLIT_SEED = 11
MAX_CATEGORIES = 20


def encoded_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and encoded records with a status and every feature present.

    Category codes compare the text exactly as stored; anything else takes
    the last code, and a blank percent is null.
    """
    raw = load_table(spark, data_dir, "placements")
    enc = raw.select(
        "sl_no", LABEL,
        *[parse_double(p).alias(p) for p in PERCENTS],
        encode_categories("hsc_s", {"Commerce": 1, "Science": 2}, 3).cast("double").alias("hsc_s"),
        encode_categories("degree_t", {"Comm&Mgmt": 1, "Sci&Tech": 2}, 3).cast("double").alias("degree_t"),
        encode_categories("workex", {"Yes": True}, False).alias("workex"),
        encode_categories("specialisation", {"Mkt&HR": 1}, 2).cast("double").alias("specialisation"),
    )
    return enc.dropna(subset=[LABEL, *FEATURES]).select("sl_no", LABEL, *FEATURES)


@dataclass
class PlacementModel:
    model: object
    train: DataFrame
    test: DataFrame
    saved_at: str = ""


def placement_model(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> PlacementModel:
    """Label index, category index and tree, all fitted on the training rows, once per session."""
    def build() -> PlacementModel:
        marked = E.split_rows(encoded_placements(spark, data_dir), 0.7, seed, key=["sl_no"], flag="is_train")
        train = materialize(spark, marked.where("is_train").drop("is_train"), "placement_train")
        test = materialize(spark, marked.where(~F.col("is_train")).drop("is_train"), "placement_test")
        model = M.fit_labelled_tree(train, FEATURES, LABEL, max_categories=MAX_CATEGORIES, seed=seed)
        return PlacementModel(model, train, test, save_model(spark, model, "placement_model"))
    return shared(spark, ("placement_model", data_dir, seed), build)


def placement_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out students with their status and the tree's decoded predicted status."""
    pm = placement_model(spark, data_dir)
    scored = M.score(pm.model, pm.test)
    return scored.select("sl_no", LABEL, F.col("predicted_label").alias("predicted_status"))


def placement_report(spark: SparkSession, data_dir: str) -> dict:
    """Accuracy, test error and every confusion cell as a slice of the scored test rows."""
    scored = placement_tree_job(spark, data_dir)
    acc, err = V.accuracy(scored, LABEL, "predicted_status")
    labels = placement_model(spark, data_dir).model.stages[1].labels
    cells = {(a, p): V.prediction_slices(scored, LABEL, "predicted_status", actual=a, predicted=p)
             for a in labels for p in labels}
    return {"accuracy": acc, "test_error": err, "cells": cells}


def placement_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of each categorical attribute against placement status."""
    raw = load_table(spark, data_dir, "placements")
    return C.chi_square(raw, CATEGORICAL_ATTRIBUTES, LABEL)


def placement_status_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statuses with counts, indexed most frequent first, ties by status."""
    raw = load_table(spark, data_dir, "placements").where(F.col(LABEL).isNotNull())
    counts = count_by(raw, [LABEL])
    index = E.index_labels(raw, LABEL)
    positions = spark.createDataFrame(list(enumerate(index.labels)), f"label_index int, {LABEL} string")
    return counts.join(F.broadcast(positions), LABEL).select(LABEL, "rows", "label_index")


def placement_feature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each categorical slot of the encoded vector, its values and their codes."""
    rows = encoded_placements(spark, data_dir).withColumn("workex", F.col("workex").cast("double"))
    indexer = E.index_categoricals(E.assemble_features(rows, FEATURES), "features", MAX_CATEGORIES)
    entries = [(FEATURES[slot], float(value), int(code))
               for slot, mapping in indexer.categoryMaps.items() for value, code in mapping.items()]
    return spark.createDataFrame(entries, "feature string, value double, code int")


def placement_counts_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per gender value as stored; null is a group of its own."""
    return count_by(load_table(spark, data_dir, "placements"), ["gender"])


def frequent_values_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values filling at least 40% of each chosen column, with their exact share."""
    return C.frequent_values(load_table(spark, data_dir, "placements"), FREQUENT_VALUE_COLUMNS, 0.4)


def frequent_values_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate values filling 40% of each chosen column, from a one-pass sketch (no misses, maybe extras)."""
    return C.frequent_values_sketch(load_table(spark, data_dir, "placements"), FREQUENT_VALUE_COLUMNS, 0.4)


PLACEMENT_COUNTS_BY_GENDER_SQL = "SELECT gender, CAST(count(*) AS BIGINT) AS rows FROM placements GROUP BY gender"

PLACEMENT_STATUS_INDEX_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) - 1 AS INTEGER) AS label_index
FROM placements WHERE status IS NOT NULL GROUP BY status
"""

FREQUENT_VALUES_EXACT_SQL = """
WITH s AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value FROM placements" for c in FREQUENT_VALUE_COLUMNS) + """),
n AS (SELECT count(*) AS rows FROM placements)
SELECT "column", value, count(*) / any_value(n.rows) AS share
FROM s, n WHERE value IS NOT NULL GROUP BY "column", value HAVING count(*) / any_value(n.rows) >= 0.4
"""


def placement_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and test error of the placement tree, comparing decoded labels."""
    r = placement_report(spark, data_dir)
    return spark.createDataFrame([(r["accuracy"], r["test_error"])], "accuracy double, test_error double")
