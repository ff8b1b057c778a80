"""Ranked lexical search: the best documents for every item, scored once per class of equal documents.

Only an item's own words can add to its scores, so each document is reduced to its bag: how often
it holds each word of the items.  Its length enters the score as a coarse measure ``m`` alone.
Documents with the same bag and the same ``m`` are one class and have the same score for every item,
so copies and pages that differ elsewhere are scored once.  Classes are found by a digest
and confirmed on the whole bag.

At most ``k`` classes can hold an item's first ``k`` documents: those with the highest scores, equal
ones by their smallest key.  Only these are expanded into their members, in ascending order.

Items are answered in blocks of about ``BLOCK_WORDS`` distinct words, and each block reads all
documents, so a task never holds more than one block's word lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.llm.hashed_words import LETTERS_AND_DIGITS, hashed_words
from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table

#: Words of items that one pass over the documents looks for.
BLOCK_WORDS = 1_000_000
#: Scores that a task adds up at a time.
_STEP = 1 << 20

#: The same search in SQL, for the ten best documents of every benchmark item.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM lengths),
counts AS (SELECT doc_id, word, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
    SELECT word, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY word),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))))::BIGINT AS score
    FROM asked JOIN weights USING (word) JOIN counts USING (word) JOIN lengths USING (doc_id), corpus
    GROUP BY ALL HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""


class Questions(NamedTuple):
    """The items of one block: word ``i`` is asked by the items ``who[bounds[i]:bounds[i + 1]]``."""

    keys: list
    words: np.ndarray
    bounds: np.ndarray
    who: np.ndarray


def item_words(items: DataFrame, key: str, text: str) -> DataFrame:
    """Each distinct word hash of every item: ``item, word``.  Rows with the same key are one item."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch["text"], LETTERS_AND_DIGITS):
                row = part.first + np.repeat(np.arange(part.last - part.first), np.diff(part.bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch["item"].take(pa.array(row)), pa.array(part.hashes.view(np.int64))], ["item", "word"])

    named = items.select(F.col(key).alias("item"), F.col(text).alias("text"))
    return named.mapInArrow(words, f"item {named.schema['item'].dataType.simpleString()}, word long").distinct()


def question_blocks(asked: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[Questions]:
    """Deal the items into blocks of about ``block_words`` words and bring one block at a time to the driver."""
    blocks = max(1, math.ceil(asked.count() / block_words))
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            items = rows["item"].combine_chunks().dictionary_encode(null_encoding="encode")
            words, place = np.unique(rows["word"].to_numpy().view(np.uint64), return_inverse=True)
            order = np.argsort(place, kind="stable")
            bounds = np.searchsorted(place[order], np.arange(len(words) + 1))
            yield Questions(items.dictionary.to_pylist(), words, bounds, items.indices.to_numpy()[order])


def word_bags(docs: DataFrame, vocabulary: np.ndarray, key: str, text: str) -> DataFrame:
    """``doc, n, terms, tfs``: all words of a document, and which of the vocabulary's it holds how often.

    ``vocabulary`` has sorted word hashes; a term is a place in it.  Documents without any word give no row.
    """
    size = len(vocabulary)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(batch["text"], LETTERS_AND_DIGITS):
                n = np.diff(part.bounds)
                term = np.minimum(np.searchsorted(vocabulary, part.hashes), size - 1)
                known = vocabulary[term] == part.hashes
                held, tf = np.unique((np.repeat(np.arange(len(n)), n) * size + term)[known], return_counts=True)
                bounds = pa.array(np.searchsorted(held, np.arange(len(n) + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (held % size, tf)]
                rows = pa.RecordBatch.from_arrays(
                    [batch["doc"].slice(part.first, len(n)), pa.array(n, pa.int64()), *lists], ["doc", "n", "terms", "tfs"])
                yield rows.filter(pa.array(n > 0))

    named = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kind = named.schema["doc"].dataType.simpleString()
    return named.mapInArrow(bags, f"doc {kind}, n long, terms array<int>, tfs array<int>")


def best_classes(classes: DataFrame, asked: Questions, weights: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best classes per item: ``question`` (place in ``asked.keys``), ``class``, ``first``, ``score``."""
    def best(found: list[np.ndarray]) -> list[np.ndarray]:
        question, score, first = found[:3]
        order = np.lexsort((first, -score, question))
        place = np.arange(len(order)) - np.searchsorted(question[order], question[order])
        return [column[order[place < k]] for column in found]

    def scored(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        """Question, score and class row, for some classes at a time."""
        terms, tf = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "tfs"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
        gain = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * batch["m"].to_numpy()[row]))
        n = np.diff(asked.bounds)[terms]
        ends = np.cumsum(n)
        low = 0
        while low < len(terms):
            # Whole classes with about _STEP scores to add.
            high = np.searchsorted(ends, ends[low] + _STEP)
            high = int(np.searchsorted(row, row[min(high, len(row) - 1)], "right"))
            part, many = slice(low, high), n[low:high]
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            question = asked.who[np.repeat(asked.bounds[terms[part]], many) + place]
            cell = np.repeat(row[part], many) * len(asked.keys) + question
            order = np.argsort(cell, kind="stable")
            opens = np.flatnonzero(np.diff(cell[order], prepend=-1))
            score = np.add.reduceat(np.repeat(gain[part], many)[order], opens)
            cell = cell[order][opens][score > 0]
            yield [cell % len(asked.keys), score[score > 0], cell // len(asked.keys)]
            low = high

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            numbers, first = batch["class"].to_numpy(), batch["first"].to_numpy()
            for question, score, row in scored(batch):
                new = [question, score, first[row], numbers[row]]
                kept = best([np.concatenate(pair) for pair in zip(kept, new)])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], ["question", "score", "first", "class"])

    return classes.mapInArrow(top, "question long, score long, first long, class long")


def lexical_search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``k`` best documents of every item: ``item_key, rank`` (from 1), ``key, score``.

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    A word that few documents hold weighs more, and repeats and long documents add less.
    Equal scores rank by ascending ``key``, which must be a whole number and not null; each row is a document, so a repeated key may rank twice.
    Null or empty texts are no documents.  Items without words, or without a document that
    scores above 0, give no row; item rows with the same key, or without one, are one item.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = materialize(spark, item_words(items, item_key, text), "asked-words")
    item_kind, kind = (t.schema[c].dataType.simpleString() for t, c in ((items, item_key), (docs, key)))
    found = spark.createDataFrame([], f"{item_key} {item_kind}, rank int, {key} {kind}, score long")
    for block in question_blocks(asked, block_words):
        bags = materialize(spark, word_bags(docs, block.words, key, text), "word-bags")
        count, total = bags.agg(F.count("*"), F.sum("n")).first()
        if not count:
            break
        df = np.zeros(len(block.words), np.int64)
        held = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        df[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.floor([1000 * math.log((2 * count + 2) / (2 * n + 1)) for n in df.tolist()]).astype(np.int64)

        m = F.lit(10) + F.expr(f"(90 * n * {count}L) div {total}L")
        bags = bags.where(F.size("terms") > 0).select("doc", m.alias("m"), "terms", "tfs")
        bags = bags.withColumn("digest", F.xxhash64("m", "terms", "tfs"))
        same = ["digest", "m", "terms", "tfs"]
        classes = materialize(spark, bags.groupBy(same).agg(F.min("doc").cast("long").alias("first"))
                              .withColumn("class", F.monotonically_increasing_id()), "bag-classes")
        by_score = Window.partitionBy("question").orderBy(F.desc("score"), "first")
        winners = materialize(spark, best_classes(classes, block, weights, k)
                              .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k), "best-classes")
        winning = materialize(spark, classes.join(winners.select("class").distinct(), "class", "left_semi"), "best-bags")

        # The first k members are enough; copies beyond them are dropped before the shuffle.
        by_key = Window.partitionBy(same).orderBy("doc")
        members = (bags.join(winning.select("digest").distinct(), "digest", "left_semi")
                   .withColumn("member", F.row_number().over(by_key)).where(F.col("member") <= k)
                   .join(winning, same).select("class", "doc"))
        names = spark.createDataFrame(list(enumerate(block.keys)), f"question long, {item_key} {item_kind}")
        by_rank = Window.partitionBy("question").orderBy(F.desc("score"), "doc")
        found = found.unionByName(winners.join(members, "class").withColumn("rank", F.row_number().over(by_rank))
                                  .where(F.col("rank") <= k).join(names, "question")
                                  .select(item_key, "rank", F.col("doc").alias(key), "score"))
    return found


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
