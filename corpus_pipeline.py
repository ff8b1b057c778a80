"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its result is
written as Parquet and read back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.decontaminate import decontaminate
from tabmine.llm.near_duplicates import near_duplicates
from tabmine.llm.packing import pack
from tabmine.llm.quality import THRESHOLD, fit_quality, score_quality
from tabmine.llm.secret_scan import scan_secrets
from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents by id; the ids are written first, so that the planner knows their size."""
    return docs.join(materialize(docs.sparkSession, ids.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, load_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, score="__quality").where(F.col("__quality") >= THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept"))).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    found = decontaminate(docs, load_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; all documents stay."""
    scanned = scan_secrets(docs, found="__secrets", clean="__clean")
    length = F.when(F.size("__secrets") > 0, F.length("__clean").cast("long")).otherwise(F.col("n_chars"))
    return scanned.withColumns({"text": F.col("__clean"), "n_chars": length}).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and lay them into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
