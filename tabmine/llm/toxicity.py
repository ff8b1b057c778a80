"""Toxicity of texts from a bidirectional recurrent network over overlapping windows of words.

Each word enters by itself (how much more often it occurs in toxic documents)
and by its characters (the same for its three-letter groups, so that unseen
forms of known words count).  A document scores as its most toxic window.

Labels mark whole documents, and toxic words are rare in them.  The fit therefore
takes from each toxic document the window with the most evidence, and from clean
ones both such windows and ordinary ones.  Evidence for a document always comes
from other documents of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmine.llm.gated_network import Weights, logits, train
from tabmine.llm.hashed_words import LETTERS_AND_DIGITS, HashedWords, hashed_words, mix
from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table

WINDOW = 32
STRIDE = 16
HIDDEN = 8
#: A fit uses at most so many toxic and twice as many clean documents, none longer than FIT_BYTES.
FIT_ROWS = 2_000
FIT_BYTES = 60_000
THRESHOLD = 0.5

_GROUPS = 1 << 15
_BATCH = 1024
INPUTS = 5


class Evidence(NamedTuple):
    """Log odds of toxicity by word (sorted hashes) and by three-letter group."""

    words: np.ndarray
    odds: np.ndarray
    groups: np.ndarray


def _group_codes(text: np.ndarray) -> np.ndarray:
    """A code for each byte with its two neighbours."""
    wide = np.concatenate([[32], text, [32]]).astype(np.uint32)
    return (wide[:-2] * 31 * 31 + wide[1:-1] * 31 + wide[2:]) * np.uint32(2654435761) >> np.uint32(17)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    return np.clip(np.log((toxic + 0.3) / (n_toxic + 1) * (n_clean + 1) / (clean + 0.3)), -3, 6).astype(np.float32)


def gather_evidence(docs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, least: int = 4) -> Evidence:
    """Count documents by their distinct word hashes and group codes; words in fewer than ``least`` stay unknown."""
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    words = np.concatenate([np.zeros(0, np.uint64), *[w for w, _ in docs]])
    marks = np.repeat(toxic, [len(w) for w, _ in docs])
    known, where = np.unique(words, return_inverse=True)
    per_toxic, total = np.bincount(where[marks], minlength=len(known)), np.bincount(where, minlength=len(known))
    groups = np.zeros((2, _GROUPS))
    for (_, codes), t in zip(docs, toxic):
        groups[int(t), codes] += 1
    often = total >= least
    return Evidence(known[often], _log_odds(per_toxic, total - per_toxic, n1, n0)[often], _log_odds(groups[1], groups[0], n1, n0))


def word_inputs(words: HashedWords, evidence: Evidence) -> np.ndarray:
    """``INPUTS`` numbers for every word of a slice."""
    out = np.zeros((len(words.hashes), INPUTS), np.float32)
    if not len(out):
        return out
    if len(evidence.words):
        at = np.minimum(np.searchsorted(evidence.words, words.hashes), len(evidence.words) - 1)
        known = evidence.words[at] == words.hashes
        out[:, 0], out[:, 1] = evidence.odds[at] * known, known
    groups = np.where(words.text == 32, np.float32(0), evidence.groups[_group_codes(words.text)])
    size = (words.ends - words.starts).astype(np.float32)
    out[:, 2] = np.add.reduceat(groups, words.starts) / size
    out[:, 3] = np.maximum.reduceat(groups, words.starts)
    out[:, 4] = size / 10
    return out


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and document end of every window, and each document's number of windows (0 without words)."""
    n = np.diff(bounds)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(bounds[:-1], count) + within * STRIDE, np.repeat(bounds[1:], count), count


def _steps(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = starts + np.arange(WINDOW)[:, None]
    filled = at < ends
    return inputs[np.where(filled, at, 0)] * filled[:, :, None], filled.astype(np.float32)


class ToxicityModel(NamedTuple):
    """Evidence, network weights, and slope and offset that turn a document's top logit into a chance."""

    evidence: Evidence
    weights: Weights
    slope: float
    offset: float

    def top_logits(self, words: HashedWords, evidence: Evidence | None = None) -> np.ndarray:
        """The highest logit among each document's windows; minus infinity without words."""
        inputs = word_inputs(words, evidence or self.evidence)
        starts, ends, count = _windows(words.bounds)
        out = np.full(len(count), -np.inf)
        if len(starts):
            found = np.concatenate([logits(*_steps(inputs, starts[i:i + _BATCH], ends[i:i + _BATCH]), self.weights)
                                    for i in range(0, len(starts), _BATCH)])
            some = count > 0
            out[some] = np.maximum.reduceat(found, (np.cumsum(count) - count)[some])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic; texts without words get 0."""
        tops = [self.top_logits(w) for w in hashed_words(column, LETTERS_AND_DIGITS)]
        z = self.slope * np.concatenate([np.zeros(0), *tops]) + self.offset
        return np.where(np.isfinite(z), 1 / (1 + np.exp(-np.clip(z, -30, 30))), 0.0)


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's method, lightly held to slope 1."""
    w = np.array([1.0, 0.0])
    x = np.stack([z, np.ones_like(z)], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * (w - [1, 0])
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        w[0] = np.clip(w[0], 0.05, 10)
    return float(w[0]), float(w[1])


def fit_texts(texts: list[str], toxic: list[bool], folds: int = 4, seed: int = 5) -> ToxicityModel:
    """Fit on whole texts.  Near copies (same smallest hashes of word pairs) count once."""
    slices = [w for t in texts for w in hashed_words(pa.array([t]), LETTERS_AND_DIGITS)]
    sets = [(np.unique(w.hashes), np.unique(_group_codes(w.text))) for w in slices]
    seen: dict[bytes, int] = {}
    for i, words in enumerate(slices):
        h = words.hashes
        if len(h):
            seen.setdefault(np.unique(mix(h[1:] * np.uint64(3) + h[:-1]) if len(h) > 1 else h)[:2].tobytes(), i)
    kept = sorted(seen.values())
    slices, sets, y = [slices[i] for i in kept], [sets[i] for i in kept], np.array([toxic[i] for i in kept], bool)
    everything = gather_evidence(sets, y)
    if not y.any() or y.all():
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel(everything, train(np.zeros((1, 0, INPUTS), np.float32), np.zeros((1, 0), np.float32), y[:0], HIDDEN),
                             0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rng = np.random.default_rng(seed)
    fold = rng.integers(0, folds, len(y))
    others = [gather_evidence([s for s, f in zip(sets, fold) if f != k], y[fold != k]) for k in range(folds)]
    xs, fs, ys = [], [], []
    for words, k, t in zip(slices, fold, y):
        inputs = word_inputs(words, others[k])
        starts, ends, _ = _windows(words.bounds)
        x, filled = _steps(inputs, starts, ends)
        top = np.argmax(np.maximum(x[:, :, 0] - 1, 0).sum(0))
        chosen = [top] if t else [top, *rng.integers(0, len(starts), 2)]
        xs.append(x[:, chosen])
        fs.append(filled[:, chosen])
        ys += [t] * len(chosen)
    weights = train(np.concatenate(xs, 1), np.concatenate(fs, 1), np.array(ys, np.float32), HIDDEN)
    raw = ToxicityModel(everything, weights, 1.0, 0.0)
    tops = np.array([raw.top_logits(w, others[k])[0] for w, k in zip(slices, fold)])
    return ToxicityModel(everything, weights, *_calibrate(tops, y))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Fit on up to ``rows`` toxic and ``2 * rows`` clean labelled documents, chosen by a hash of their key."""
    order = F.xxhash64(F.col(key), F.lit(17))
    sides = [labels.where(F.col(label) == side).select(key, F.col(label).alias("__toxic")).dropDuplicates([key])
             .orderBy(order, key).limit(n) for side, n in ((1, rows), (0, 2 * rows))]
    chosen = materialize(docs.sparkSession, sides[0].unionByName(sides[1]).coalesce(1), "fit-ids")  # its size is then known
    sample = (docs.where(F.octet_length(text) <= FIT_BYTES).select(key, F.col(text).alias("__text"))
              .join(chosen, key).select("__text", "__toxic", key).toPandas().sort_values([key, "__text"]))
    return fit_texts(sample["__text"].tolist(), [bool(t) for t in sample["__toxic"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each text's chance of being toxic, from all its windows.

    All columns stay; ``score`` must be a new name.  Null and empty texts score 0.
    """
    at = docs.columns.index(text)
    names = [*docs.columns, score]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.score(batch.column(at)))], names=names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, by checksum of the id, is held out of the fit."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
