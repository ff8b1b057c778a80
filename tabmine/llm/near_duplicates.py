"""Groups of near-duplicate documents by one-permutation hashing.

A document is the set of its distinct word shingles.  One hash per shingle fills a
signature: its top bits choose a bin, each bin keeps its smallest hash, and an empty
bin borrows from the first filled one in a fixed random order (optimal densification).
Bands of bins are bucket keys.

Equal sets are merged before anything is paired.  Within a bucket, documents are
compared with a few centres only, so the number of pairs is proportional to the rows of
the bucket.  The first centre is the document that shares most buckets with others: the text
that the rest was copied from.  Buckets that still hold several components
get centres picked by hash, which are compared across components, until a round finds no
further link.  The documents of buckets that are open even then are joined exactly: two sets
can only be similar if they share one of their rarest shingles.  Every pair is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.llm.components import components
from tabmine.llm.hashed_words import WHITE_SPACE, HashedWords, hashed_words, mix
from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table

SHINGLE = 5
#: Least similarity in percent: size of the intersection over that of the union.
PERCENT = 80
_BIN_BITS = 9
_BINS = 1 << _BIN_BITS
#: Bins per band.  At a similarity of 0.8, all 64 bands miss a pair about once in 100,000 times; texts
#: that share less than half of their shingles seldom meet.
_BAND = 8
#: Centres per bucket and round that are picked by hash.
_PICKED = 3

_ODD = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
#: Column b: all bins in the order in which an empty bin b asks them, so that one filled bin is enough.
_BORROW = np.random.default_rng(12).permuted(np.tile(np.arange(_BINS)[:, None], _BINS), axis=0)


def shingle_sets(words: HashedWords, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document; fewer words than ``shingle`` make one shingle."""
    h, found = words.hashes, []
    count = max(len(h) - shingle + 1, 0)
    runs = mix(sum((h[i:i + count] * _ODD[i % 64] * np.uint64(2 * (i // 64) + 1) for i in range(shingle)),
                   np.zeros(count, np.uint64)))
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= shingle:
            found.append(np.unique(runs[a:b - shingle + 1]))
        elif b > a:
            found.append(mix((h[a:b] * _ODD[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``_BINS`` hashes per set; sets must not be empty."""
    out = np.zeros((len(sets), _BINS), np.uint64)
    filled = np.zeros((len(sets), _BINS), bool)
    for i, s in enumerate(sets):
        bins = (s >> np.uint64(64 - _BIN_BITS)).astype(np.int64)
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        out[i, bins[first]] = s[first]
        filled[i, bins[first]] = True
    own, row, column = filled.copy(), *np.nonzero(~filled)
    attempt = 0
    while len(row):
        donor = _BORROW[attempt][column]
        found = own[row, donor]
        out[row[found], column[found]] = out[row[found], donor[found]]
        row, column, attempt = row[~found], column[~found], attempt + 1
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    bands = signature.reshape(len(signature), -1, _BAND)
    return mix((bands * _ODD[:_BAND]).sum(2) + np.arange(bands.shape[1], dtype=np.uint64))


def _sketched(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``id, n, same (digest of the set), bands``; the last two are null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), WHITE_SPACE):
                sets = shingle_sets(words, shingle)
                some = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(some)).view(np.int64) if some else ())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[words.first:words.last], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    names=["id", "n", "same", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, n long, same binary, bands array<long>")


def _shingled(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``id, shingles``: the full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), WHITE_SPACE):
                sets = [s.view(np.int64) for s in shingle_sets(words, shingle)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[words.first:words.last],
                                                  pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, shingles array<long>")


def _star_pairs(rows: DataFrame, percent: int, turn: int) -> DataFrame:
    """``a, b`` of each bucket's members with its centres, where the set sizes allow the similarity.

    ``rows`` are ``bucket, id, n, shared, component``.
    """
    member = F.struct("id", "n", "component")
    ranks = ([F.xxhash64("id", "bucket", F.lit(turn * _PICKED + i)) for i in range(_PICKED)] if turn
             else [F.struct("shared", F.xxhash64("id"))])
    centres = rows.groupBy("bucket").agg(F.array_distinct(F.array(*[F.max_by(member, r) for r in ranks])).alias("centres"))
    # Unfit centres go before they make rows: in a bucket of one component, that is all of them.
    fit = F.filter("centres", lambda c: (c["component"] != F.col("component"))
                   & (F.least("n", c["n"]) * 100 >= F.greatest("n", c["n"]) * percent))
    pairs = rows.join(centres, "bucket").select("id", F.explode(fit).alias("c"))
    return pairs.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct()


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of different components: all pairs of ``sets`` that can be similar enough, and few others.

    ``sets`` are ``id, component, shingles``.  Shingles are ordered from rare to frequent, and ``rest``
    counts those of a document from one shingle on.  The first one that two documents share has
    their whole intersection behind it, so both rests must be as large as a sufficient
    intersection.  For the smaller set of a pair that leaves only its very rarest shingles.
    """
    spread = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = spread.groupBy("shingle").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("id").orderBy("holders", "shingle")
    ranked = spread.join(known, "shingle").withColumn("rest", F.col("n") + 1 - F.row_number().over(order))
    ranked = materialize(sets.sparkSession, ranked.where((F.col("holders") > 1) & (F.col("rest") * 100 >= F.col("n") * percent))
                         .drop("holders"), "rare-shingles")
    small = ranked.where(F.col("rest") * (100 + percent) >= F.col("n") * 2 * percent).alias("s")
    pairs = small.join(ranked.alias("l"), (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.n") <= F.col("l.n"))
                       & (F.col("s.component") != F.col("l.component"))
                       & (F.least("s.rest", "l.rest") * (100 + percent) >= (F.col("s.n") + F.col("l.n")) * percent))
    return pairs.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()


def _sets_of(ids: DataFrame, docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``id, shingles`` of the documents in ``ids``, stored."""
    wanted = materialize(docs.sparkSession, ids.select(F.col("id").alias(key)).distinct(), "wanted-ids")
    sets = _shingled(docs.select(key, text).join(wanted, key, "left_semi"), key, text, shingle)
    return materialize(docs.sparkSession, sets, "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough on their full sets."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b"))
    common = F.size(F.array_intersect("one", "other"))
    return both.where(common * 100 >= (F.size("one") + F.size("other") - common) * percent).select("a", "b")


def _several(rows: DataFrame) -> DataFrame:
    """The buckets that hold several components."""
    ends = rows.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return ends.where("x <> y").select("bucket")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs without white space, in small letters.  Documents are linked
    when their sets are similar by at least ``percent``; ``component_id`` is the smallest
    key reachable over links, and ``kept`` marks the document that has it.  Texts without
    words have no shingles and are linked with nothing.  Keys must be unique and not
    null; exact repeats of a whole row are harmless and share their component.
    """
    spark = docs.sparkSession
    sketches = materialize(spark, _sketched(docs, key, text, shingle), "sketches")
    firsts = sketches.where("same is not null").groupBy("same").agg(F.min("id").alias("first"))
    firsts = materialize(spark, firsts, "distinct-sets")
    rows = (sketches.join(firsts, F.col("id") == F.col("first"), "left_semi").dropDuplicates(["id"])
            .select("id", "n", F.explode("bands").alias("bucket")))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rows = materialize(spark, rows.join(shared, "bucket"), "buckets")
    popular = rows.groupBy("id").agg(F.sum("members").alias("shared"))
    rows = rows.select("bucket", "id", "n").join(popular, "id").withColumn("component", F.col("id"))
    links, labels, turn, more = None, None, 0, True
    while more or turn < 2:
        pairs = materialize(spark, _star_pairs(rows, percent, turn), "pairs")
        sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, key, text, shingle)
        found = materialize(spark, _confirmed(pairs, sets, percent), "confirmed-pairs")
        more, turn = found.limit(1).count() > 0, turn + 1
        if more:
            links = found if links is None else links.unionByName(found)
            labels = components(links)
            rows = rows.drop("component").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
            if turn == 1:  # later rounds close few buckets, and closed ones give no pairs
                rows = rows.join(_several(rows), "bucket", "left_semi")
            rows = materialize(spark, rows, "open-buckets")
    left = rows.join(_several(rows), "bucket", "left_semi").select("id", "component").distinct()
    left = materialize(spark, left, "open-documents")
    sets = _sets_of(left, docs, key, text, shingle).dropDuplicates(["id"])
    pairs = materialize(spark, _rare_pairs(sets.join(left, "id"), percent), "pairs")
    found = materialize(spark, _confirmed(pairs, sets, percent), "confirmed-pairs")
    if found.limit(1).count():
        labels = components(found if links is None else links.unionByName(found))
    if labels is not None:
        firsts = firsts.join(labels, F.col("first") == F.col("id"), "left").select(
            "same", F.coalesce("component", "first").alias("first"))
    component = F.coalesce("first", "id")
    return sketches.join(firsts, "same", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles at a similarity of 0.85."""
    return near_duplicates(load_table(spark, data_dir, "documents"), shingle=3, percent=85)
