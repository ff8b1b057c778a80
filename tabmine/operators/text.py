"""Word and mention counts over free text.

Tokens are produced by ``split`` and ``explode`` and counted by ``groupBy``,
which aggregates partially before the shuffle, so a word that occurs in
every text costs one row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmine.functions.scalar import lower_tokens, split_literal
from tabmine.operators.relational import top_k
from tabmine.plans.store import materialize


def word_counts(df: DataFrame, col: str, min_count: int = 2, sep: str = " ") -> DataFrame:
    """Case-sensitive counts of the pieces between single separators, empty pieces included."""
    words = df.where(F.col(col).isNotNull()).select(F.explode(split_literal(col, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)


def folded_word_counts(df: DataFrame, col: str, min_count: int = 2) -> DataFrame:
    """Counts of lower-cased tokens split on runs of white space, empty tokens dropped."""
    words = df.where(F.col(col).isNotNull()).select(F.explode(lower_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)


def mentions_in(col: Column | str, sep: str = " ") -> Column:
    """The pieces of a text that start with ``@`` and have at least one more character."""
    pieces = split_literal(col, sep)
    return F.filter(pieces, lambda t: t.startswith("@") & (F.length(t) > 1))


def extract_mentions(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """One row per mention occurrence, in column ``mention``."""
    rows = df if where is None else df.where(where)
    return rows.select(F.explode(mentions_in(col)).alias("mention"))


def mention_totals(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """One row: matching posts and the mention occurrences in them (not distinct handles)."""
    rows = df if where is None else df.where(where)
    return rows.agg(F.count(F.lit(1)).alias("posts"),
                    F.coalesce(F.sum(F.when(F.col(col).isNotNull(), F.size(mentions_in(col)))), F.lit(0))
                    .cast("long").alias("mentions"))


def mention_counts(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Occurrences per distinct mention text."""
    return extract_mentions(df, col, where).groupBy("mention").agg(F.count(F.lit(1)).alias("occurrences"))


def top_mentions(df: DataFrame, col: str, k: int = 10, where: Column | None = None) -> DataFrame:
    """The ``k`` most frequent mention texts, ties by text, ranked 1..k."""
    counts = mention_counts(df, col, where)
    return top_k(counts, [F.col("occurrences").desc(), F.col("mention").asc()], k)


def posts_per_author(df: DataFrame, author: str = "user") -> DataFrame:
    """Rows per author value; null is a group of its own."""
    return df.groupBy(author).agg(F.count(F.lit(1)).alias("posts"))


def group_keywords(df: DataFrame, col: str, group: str, k: int = 10) -> DataFrame:
    """The ``k`` lower-cased words that set each group's texts apart from all others: ``group, rank, word, occurrences, keyness``.

    A word counts for a group in which its share of all words is higher than elsewhere.  ``keyness`` is the log-likelihood
    ratio of its occurrences inside and outside, rounded to 6 decimals; ties rank by word.  Rows with a null group or text
    are left out.  Words are counted per group before anything is joined, so a frequent word is one row per group.
    """
    words = df.where(F.col(group).isNotNull()).select(group, F.explode(lower_tokens(col)).alias("word"))
    counts = materialize(df.sparkSession, words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("occurrences")), "group_words")
    totals = counts.groupBy("word").agg(F.sum("occurrences").alias("__everywhere"))
    sizes = counts.groupBy(group).agg(F.sum("occurrences").alias("__c"))
    whole = counts.agg(F.sum("occurrences")).first()[0] or 0
    a, b, c, d = (F.col(x) for x in ("occurrences", "__b", "__c", "__d"))
    rows = (counts.join(totals, "word").join(sizes, group)
            .withColumn("__b", F.col("__everywhere") - a).withColumn("__d", whole - c)
            .where((d > 0) & (a * d > b * c)))
    inside = a * F.log(a / (c * (a + b) / (c + d)))
    outside = F.when(b > 0, b * F.log(b / (d * (a + b) / (c + d)))).otherwise(0.0)
    rows = rows.withColumn("keyness", F.round(2 * (inside + outside), 6))
    best = Window.partitionBy(group).orderBy(F.col("keyness").desc(), "word")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        group, "rank", "word", "occurrences", "keyness")
