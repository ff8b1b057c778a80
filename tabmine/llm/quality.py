"""Text quality from positive and unlabelled documents.

Good documents are known from labels; everything else is unlabelled web text
that holds good and bad.  A small network over measures of form (letters, symbols,
repetition) minimises the non-negative unbiased risk: the loss on unlabelled text
taken as bad, less what the good share of it causes, which the estimated class
prior weighs and which may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmine.llm.hashed_words import hashed_words
from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table

#: Rows of either kind that a fit uses at most.
FIT_ROWS = 20_000
#: Documents with at least this score are kept.
THRESHOLD = 0.7

#: Byte classes whose shares describe a text; bytes of characters beyond ASCII are letters.
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\v\f", ".,;:'\"?-()", "!", "|", "#$%&*@^~", "<>[]{}/\\=+_`")
_CLASS = np.zeros(256, np.uint8)
for _i, _chars in enumerate(_CLASSES, 1):
    _CLASS[list(_chars.encode())] = _i
FEATURES = len(_CLASSES) + 7


def form_measures(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; null counts as empty."""
    raw = column.cast(pa.large_string()).fill_null("")
    out = np.zeros((len(raw), FEATURES), np.float32)
    if not len(raw):
        return out
    _, where, data = raw.buffers()
    offsets = np.frombuffer(where, np.int64)[raw.offset:raw.offset + len(raw) + 1]
    classes = _CLASS[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.zeros(0, np.uint8)
    for words in hashed_words(raw):
        for i in range(words.last - words.first):
            row = out[words.first + i]
            begin, end = offsets[words.first + i:words.first + i + 2]
            h = words.hashes[words.bounds[i]:words.bounds[i + 1]]
            if not len(h):
                row[-1] = 1
                continue
            n = end - begin
            row[:len(_CLASSES)] = np.bincount(classes[begin:end], minlength=len(_CLASSES) + 1)[1:] / n
            _, counts = np.unique(h, return_counts=True)
            row[-7:] = (np.log1p(len(h)) / 10, n / len(h) / 20, len(counts) / len(h), counts.max() / len(h),
                        np.mean(h[1:] == h[:-1]) if len(h) > 1 else 0, np.mean(h[2:] == h[:-2]) if len(h) > 2 else 0, 0)
    return out


class QualityModel(NamedTuple):
    """Network weights behind standardised measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Chance that a text is good, 0 to 1."""
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum((measures - self.mean) / self.scale @ w1 + b1, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30)))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24,
                            epochs: int = 60, rate: float = 3e-3, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk with logistic loss; without any row, all texts score the prior."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([good, unlabelled]) if len(good) + len(unlabelled) else np.zeros((1, FEATURES), np.float32)
    mean, scale = both.mean(0), both.std(0) + 1e-3
    prior = float(np.clip(prior, 0.01, 0.99))
    w = [rng.normal(0, both.shape[1] ** -0.5, (both.shape[1], hidden)), np.zeros(hidden),
         rng.normal(0, hidden ** -0.5, hidden), np.array(np.log(prior / (1 - prior)))]
    if not len(good) or not len(unlabelled):
        w[2] = np.zeros(hidden)
        return QualityModel(mean, scale, tuple(w))
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in w]
    size, step = 512, 0
    for _ in range(epochs):
        for _ in range(max(1, len(unlabelled) // size)):
            p, u = good[rng.integers(0, len(good), size)], unlabelled[rng.integers(0, len(unlabelled), size)]
            x = np.concatenate([p, u])
            h = np.maximum(x @ w[0] + w[1], 0)
            z = h @ w[2] + w[3]
            chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            as_bad = np.logaddexp(0, z)
            bad_risk = as_bad[size:].mean() - prior * as_bad[:size].mean()
            if bad_risk >= 0:
                slope = np.concatenate([prior * (chance[:size] - 1) - prior * chance[:size], chance[size:]]) / size
            else:  # the model fits the sample too closely: undo that part only
                slope = np.concatenate([prior * chance[:size], -chance[size:]]) / size
            back = np.outer(slope, w[2]) * (h > 0)
            grads = [x.T @ back + 1e-4 * w[0], back.sum(0), h.T @ slope + 1e-4 * w[2], slope.sum()]
            step += 1
            for k, g in enumerate(grads):
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                w[k] = w[k] - rate * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, tuple(w))


def _measured(docs: DataFrame, text: str) -> np.ndarray:
    """Measures of a bounded number of rows, brought to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([m.tobytes() for m in form_measures(batch.column(0))],
                                                       pa.binary())], names=["measures"])

    rows = docs.select(text).mapInArrow(run, "measures binary").collect()
    return np.frombuffer(b"".join(bytes(r[0]) for r in rows), np.float32).reshape(-1, FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, key: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit on up to ``rows`` good and ``rows`` other documents, chosen by a hash of their key.

    The class prior is the share of 1 among the labels.  Documents whose label is 0 or
    missing are the unlabelled side along with good ones: all of ``docs`` can be drawn.
    """
    ordered = F.xxhash64(F.col(key), F.lit(41))
    known = labels.where(F.col(label).isNotNull())
    prior = known.agg(F.avg(label)).first()[0]
    good = known.where(F.col(label) == 1).select(key).distinct().orderBy(ordered, key).limit(rows)
    drawn = docs.select(key).distinct().orderBy(ordered, key).limit(rows)
    # Written first, so that the planner knows how few ids there are and need not shuffle the texts.
    good, drawn = (materialize(docs.sparkSession, side.coalesce(1), "fit-ids") for side in (good, drawn))
    return fit_positive_unlabelled(_measured(docs.join(good, key, "left_semi"), text),
                                   _measured(docs.join(drawn, key, "left_semi"), text),
                                   0.5 if prior is None else prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's chance of being good; empty and null texts get one, too.  ``score`` must be a new name."""
    at = docs.columns.index(text)
    names = [*docs.columns, score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                found = model.score(form_measures(batch.column(at))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents, by checksum of the id, is held out of the fit."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
