"""Feature preparation: vector assembly, label and category indexing, keyed splits, pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hash values are cut to 53 bits so that they map exactly onto doubles in [0, 1).
_UNIT = float(1 << 53)


def assembler(cols: Sequence[str], out: str = "features", invalid: str = "error") -> VectorAssembler:
    """Packs numeric or boolean columns into one vector; a null raises unless ``invalid`` is skip/keep."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features",
                      invalid: str = "error") -> DataFrame:
    """Add a vector column packing ``cols`` in order."""
    return assembler(cols, out, invalid).transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column with ``array<double>`` so results carry no custom type."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def label_indexer(col: str, out: str = "label_index", invalid: str = "error") -> StringIndexer:
    """Most frequent label first; equal counts in alphabetical order."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=invalid)


def index_labels(df: DataFrame, col: str, out: str = "label_index"):
    """Fit a label index; returns the fitted model (its ``labels`` list is model-sized)."""
    return label_indexer(col, out).fit(df)


def category_indexer(col: str = "features", out: str = "indexed", max_categories: int = 20,
                     invalid: str = "keep") -> VectorIndexer:
    """Slots with at most ``max_categories`` distinct values become categorical codes."""
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories, handleInvalid=invalid)


def index_categoricals(df: DataFrame, col: str = "features", max_categories: int = 20):
    """Fit a category index of the low-cardinality slots of a vector column."""
    return category_indexer(col, max_categories=max_categories).fit(df)


def restore_labels(col: str, labels: Sequence[str], out: str = "predicted_label") -> IndexToString:
    """Maps predicted indices back to label strings."""
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels))


def hash_unit(cols: Sequence[Column | str], seed: int) -> Column:
    """A value in [0, 1) that depends only on ``cols`` and ``seed``.

    Unlike ``randomSplit`` it does not depend on partitioning or row order,
    so reruns on any cluster layout put every row on the same side.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def split_rows(df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None,
               flag: str = "is_train") -> DataFrame:
    """Add boolean ``flag``: true for about ``fraction`` of the rows, decided by a keyed hash.

    Rows with equal ``key`` values (all columns when ``key`` is None) always
    land on the same side.
    """
    cols = list(key) if key else df.columns
    return df.withColumn(flag, hash_unit(cols, seed) < F.lit(fraction))


def fit_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit transformers and an estimator as one unit."""
    return Pipeline(stages=list(stages)).fit(df)
