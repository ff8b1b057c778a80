"""Word-pair language model with modified Kneser-Ney smoothing, counted over the whole corpus.

Tokens are hashes of words, plus one end per text, which is also what stands before a
first word.  Tasks count pairs and deal them, as packed arrays, to parts by the first word's hash.
Each part merges its counts and writes sorted hash arrays; a second exchange
counts after how many different words each word occurs.  Scoring tasks map these
files into memory, so the model takes no space in them however large it is.

The files lie under the shared checkpoint folder, which every worker must be able to open
as a path (a mounted volume).  They are written under a temporary name and
then renamed, so a task that runs again leaves the same files.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmine.llm.hashed_words import HashedWords, hashed_words, mix
from tabmine.session import work_path
from tabmine.sources.tables import load_table

#: Text bytes per part of the model, and tokens that a counting task holds at once.
PART_BYTES = 8 << 20
_HELD = 2_000_000
_END = np.uint64(0x5DEECE66D1CE4E5B)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _tokens(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a slice, an end after each text, and the index of each text's first token."""
    return np.insert(words.hashes, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds))


def _part(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), np.uint64)


def _pair_keys(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """One hash per pair that keeps the leading bits of the first word, and so its part."""
    keys = mix(first * _A + second * _B)
    return keys >> np.uint64(bits) | _part(first, bits) << np.uint64(64 - bits) if bits else keys


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, where each first stood, and its summed count."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], order[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _write(path: str, array: np.ndarray) -> None:
    own = f"{path}.{uuid.uuid4().hex}"
    array.tofile(own)
    os.replace(own, path)


def _by_count(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _discounts(n: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more lose, from how many counts are 1 to 4."""
    if n.min() <= 0:
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, [0.05, 0.1, 0.15], [0.95, 1.9, 2.85])])


class LanguageModel(NamedTuple):
    """Where the arrays are, and the corpus-wide numbers behind the smoothing."""

    folder: str
    bits: int
    tokens: int
    distinct: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int
    word_mass: float


_PACKED = "part int, first binary, second binary, counts binary, stats array<long>"


def fit_language_model(docs: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> LanguageModel:
    """Count all texts of ``docs``; null counts as empty, and repeated rows count each time."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / part_bytes))))
    folder = f"{work_path(spark, 'language-model')}/arrays"
    if ":" in folder.removeprefix("file:").split("/")[0]:
        raise ValueError(f"the language model needs a checkpoint folder that workers can open as a path, not {folder}")
    folder = "/" + folder.removeprefix("file:").lstrip("/")
    packed = pa.schema([("part", pa.int32()), ("first", pa.binary()), ("second", pa.binary()), ("counts", pa.binary()),
                        ("stats", pa.list_(pa.int64()))])

    def deal(parts: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
        """Cut columns that are sorted by part."""
        at = np.searchsorted(parts, np.arange((1 << bits) + 1, dtype=np.uint64))
        for p in np.flatnonzero(np.diff(at)):
            yield int(p), *(c[at[p]:at[p + 1]].tobytes() for c in columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            first, second = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            held.clear()
            keys, at, n = _summed(_pair_keys(first, second, bits), np.ones(len(first), np.uint32))
            rows = [(*row, None) for row in deal(_part(keys, bits), first[at], second[at], n.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), packed.types)], schema=packed)

        for batch in batches:
            for words in hashed_words(batch.column(0)):
                tokens, _ = _tokens(words)
                held.append((np.concatenate([[_END], tokens[:-1]]), tokens))
                if sum(len(h[0]) for h in held) >= _HELD:
                    yield flush()
        if held:
            yield flush()

    def column(table: pa.Table, name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in table.column(name) if x.is_valid), kind)

    def merge_pairs(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        first, second = column(table, "first", np.uint64), column(table, "second", np.uint64)
        keys, at, n = _summed(_pair_keys(first, second, bits), column(table, "counts", np.uint32).astype(np.int64))
        first, second = first[at], second[at]
        words, where = np.unique(first, return_inverse=True)
        follow = [np.bincount(where, minlength=len(words), weights=w) for w in (n, n == 1, n == 2, n >= 3)]
        os.makedirs(folder, exist_ok=True)
        for name, array in (("pairs", keys), ("pair-counts", n.astype(np.uint32)), ("words", words),
                            ("follow", np.stack(follow, 1).astype(np.int64))):
            _write(f"{folder}/{name}-{part}", array)
        targets, before = np.unique(second, return_counts=True)
        rows = [(p, None, w, c, None) for p, w, c in deal(_part(targets, bits), targets, before.astype(np.uint32))]
        rows.append((part, None, None, None, [*_by_count(n).tolist(), len(n), int(n.sum()), len(words)]))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), packed.types)], schema=packed)

    def merge_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        words, _, before = _summed(column(table, "second", np.uint64), column(table, "counts", np.uint32).astype(np.int64))
        _write(f"{folder}/before-{part}", before.astype(np.int64))  # in the order of words-<part>
        stats = np.array([x.as_py() for x in table.column("stats") if x.is_valid] or [[0] * 7]).sum(0)
        more = [np.minimum(before, 3) == k for k in (1, 2, 3)]
        return pa.table({"stats": pa.array([[*stats.tolist(), *_by_count(before).tolist(), *(int(m.sum()) for m in more)]],
                                           pa.list_(pa.int64()))})

    counted = docs.select(text).mapInArrow(count, _PACKED)
    merged = counted.groupBy("part").applyInArrow(merge_pairs, _PACKED)
    stats = merged.groupBy("part").applyInArrow(merge_words, "stats array<long>").collect()
    total = np.array([r[0] for r in stats] or [[0] * 14]).sum(0)
    discounts = _discounts(total[7:11])
    return LanguageModel(folder, bits, int(total[5]), int(total[6]), _discounts(total[:4]), discounts, int(total[4]),
                         float(discounts[1:] @ total[11:14]))


#: Types of the arrays in the model's files.
_KINDS = {"pairs": np.uint64, "pair-counts": np.uint32, "words": np.uint64, "follow": np.int64, "before": np.int64}


@lru_cache(maxsize=8)
def _part_files(folder: str) -> dict[tuple[str, int], np.ndarray | None]:
    """The arrays of a model that this process has mapped so far."""
    return {}


def _mapped(model: LanguageModel, name: str, part: int) -> np.ndarray | None:
    """One array of the model; a part without words has none.

    Every slice of text asks for nearly all parts, so each file is opened once and stays mapped, without an open file behind it.
    """
    known = _part_files(model.folder)
    if (name, part) not in known:
        path = f"{model.folder}/{name}-{part}"
        array = None
        if os.path.exists(path):
            with pa.memory_map(path) as file:
                array = np.frombuffer(file.read_buffer(), _KINDS[name])
        known[name, part] = array.reshape(-1, 4) if array is not None and name == "follow" else array
    return known[name, part]


def _look_up(model: LanguageModel, keys: np.ndarray, index: str, values: tuple[str, ...]) -> list[np.ndarray]:
    """Values of sorted keys from the arrays of their parts; 0 for unknown keys."""
    edges = np.searchsorted(_part(keys, model.bits), np.arange((1 << model.bits) + 1, dtype=np.uint64))
    out: list[np.ndarray | None] = [None] * len(values)
    for p in np.flatnonzero(np.diff(edges)).tolist():
        known = _mapped(model, index, p)
        if known is None:
            continue
        asked = keys[edges[p]:edges[p + 1]]
        at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
        there = known[at] == asked
        for i, name in enumerate(values):
            found = _mapped(model, name, p)[at[there]]
            if out[i] is None:
                out[i] = np.zeros((len(keys), *found.shape[1:]))
            out[i][edges[p]:edges[p + 1]][there] = found
    return [np.zeros((len(keys), 4) if v == "follow" else len(keys)) if o is None else o for o, v in zip(out, values)]


def score_slice(model: LanguageModel, words: HashedWords) -> list[np.ndarray]:
    """Per text: tokens, known tokens, log10 probability under add-0.1 word counts, and under the model."""
    tokens, begins = _tokens(words)
    distinct, where = np.unique(tokens, return_inverse=True)
    follow, before = _look_up(model, distinct, "words", ("follow", "before"))
    count = follow[:, 0]
    plain = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.distinct + 1)))
    lost = model.word_discounts[np.minimum(before, 3).astype(np.int64)]
    pairs = max(model.pairs, 1)
    rest = model.word_mass / pairs if model.pairs else 1.0
    word = (before - lost) / pairs + rest / (model.distinct + 1)
    back_off = np.where(count > 0, follow[:, 1:] @ model.pair_discounts[1:] / np.maximum(count, 1), 1.0)
    end = np.searchsorted(distinct, _END)
    previous = np.concatenate([[end], where[:-1]])
    keys = _pair_keys(distinct[previous], tokens, model.bits)
    order = np.argsort(keys)
    n = np.empty(len(keys))
    n[order], = _look_up(model, keys[order], "pairs", ("pair-counts",))
    seen = (n - model.pair_discounts[np.minimum(n, 3).astype(np.int64)]) / np.maximum(count[previous], 1)
    chance = np.log10(seen + back_off[previous] * word[where])
    begins = begins[:-1]
    return [np.diff(np.append(begins, len(tokens))), np.add.reduceat((count > 0)[where].astype(np.int64), begins),
            np.add.reduceat(plain[where], begins), np.add.reduceat(chance, begins)]


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace the text by ``n_tokens, n_known, base_score, score``; perplexity is ``10 ** (-score / n_tokens)``.

    ``base_score`` is what single words would give without smoothing over pairs.  Other
    columns stay and must not have these names.  Null and empty texts consist of their end.
    """
    kept = [f for f in docs.schema.fields if f.name != text]
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
             T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(len(kept))):
                own = [c[words.first:words.last] for c in batch.columns[:len(kept)]]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, score_slice(model, words))],
                                                 names=[f.name for f in [*kept, *added]])

    return docs.select(*[f.name for f in kept], text).mapInArrow(run, T.StructType([*kept, *added]))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of nine tenths of them; a tenth, by checksum of the id, is held out."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
