"""Pack tokenized documents into training sequences with little padding.

Documents are laid end to end in the order in which their partition holds them,
and a dynamic program chooses where sequences end: at ends of documents for free,
at ends of sentences for a small penalty, anywhere else (only in sentences
that are long by themselves) for a larger one.  It minimises padding plus penalties.
A sequence is padded to the full length, so the best start for an end is the
smallest ``cost + position`` among the last ``length`` tokens, kept in a monotone
queue; half a length that is a power of two needs no padding either and is tried
separately.

Each partition is packed as a stream: a task holds about one slice of texts, and
the last sequence of a slice stays open for the next one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.hashed_words import text_slices
from tabmine.sources.tables import load_table

LENGTH = 1024
SENTENCE_CUT = 2
INNER_CUT = 6
#: Tokens between the cuts offered inside a long sentence.
INNER_STEP = 32
#: Id that follows every document.
END_OF_DOCUMENT = 0

_WHITE_RUN = re.compile(r"\s\s")
#: How byte-level BPE splits text, white space apart, and the letters that stand for bytes in its vocabulary.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}
#: A blank amid other white space; the tokenizer must see such a run whole.
_BLANK_IN_RUN = re.compile(r"\s (?:\s|$)")


class FastTokenizer:
    """Ids of a byte-level BPE tokenizer file, through ``tiktoken`` with the file's vocabulary.

    That gives the ids of ``tokenizers`` several times faster.  Its looking ahead in
    runs of white space is slow, so texts without such runs are split without it.
    Texts that hold an added token, such as an end-of-text mark, go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.tokenizer = tokenizer
        self.holds_added = re.compile("|".join(map(re.escape, special)) or r"(?!)").search
        self.size = tokenizer.get_vocab_size()
        self.vocabulary = {bytes(_BYTE_OF[c] for c in token): i
                           for token, i in tokenizer.get_vocab().items() if token not in special}

        def encoding(name: str, pattern: str):
            return tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=self.vocabulary, special_tokens={})

        self.encode_any = encoding("any", f"{_WORDS}|\\s+(?!\\S)|\\s+").encode_ordinary
        self.encode_plain = encoding("plain", f"{_WORDS}|\\s+").encode_ordinary

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its text ends like a sentence or a line."""
        found = np.zeros(self.size, bool)
        found[[i for token, i in self.vocabulary.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if self.holds_added(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        encode = self.encode_any if _WHITE_RUN.search(text) else self.encode_plain
        return array("I", encode(text)).tobytes()


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> FastTokenizer:
    """One tokenizer for all tasks of a worker."""
    return FastTokenizer(path)


def best_ends(positions: list[int], penalties: list[int], length: int = LENGTH) -> list[int]:
    """Where sequences end: the cheapest choice from ``positions``, which rise by at most ``length``.

    The first sequence begins at 0 and the last position is always an end.
    """
    half = length // 2 if length & (length - 1) == 0 else 0
    cost, came = {0: 0}, {}
    queue = deque([(0, 0)])  # (cost + position, position), both rising
    for at, penalty in zip(positions, penalties):
        while queue[0][1] < at - length:
            queue.popleft()
        best, start = queue[0]
        best += length - at
        if half and cost.get(at - half, best) < best:
            best, start = cost[at - half], at - half
        best += penalty
        cost[at], came[at] = best, start
        rank = best + at
        while queue and queue[-1][0] >= rank:
            queue.pop()
        queue.append((rank, at))
    ends, at = [], positions[-1]
    while at:
        ends.append(at)
        at = came[at]
    return ends[::-1]


class _OpenSequence:
    """Ids that no finished sequence holds yet, with the documents they belong to."""

    def __init__(self, sentence_ends: np.ndarray, length: int):
        self.sentence_ends, self.length, self.sequence = sentence_ends, length, 0
        self.ids = np.zeros(0, np.uint32)
        self.begins = np.zeros(0, np.int64)  # of documents, in ids
        self.skipped = np.zeros(0, np.int64)  # ids of the document that earlier sequences hold
        self.totals = np.zeros(0, np.int64)
        self.keys: list = []

    def add(self, keys: list, encoded: list[bytes]) -> None:
        end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()
        sizes = np.array([len(e) // 4 + 1 for e in encoded], np.int64)
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(x for e in encoded for x in (e, end)), np.uint32)])
        self.skipped = np.concatenate([self.skipped, np.zeros(len(keys), np.int64)])
        self.totals = np.concatenate([self.totals, sizes])
        self.keys += keys

    def _ends(self) -> np.ndarray:
        n = len(self.ids)
        penalty = np.full(n + 1, -1, np.int32)
        penalty[np.flatnonzero(self.sentence_ends[self.ids]) + 1] = SENTENCE_CUT
        penalty[self.begins] = 0
        penalty[n] = 0
        at = np.flatnonzero(penalty >= 0)
        for i in np.flatnonzero(np.diff(at, prepend=0) > 2 * INNER_STEP):
            inner = np.arange((at[i - 1] if i else 0) + INNER_STEP, at[i], INNER_STEP)
            penalty[inner] = INNER_CUT
        at = np.flatnonzero(penalty >= 0)
        at = at[at > 0]
        return np.array(best_ends(at.tolist(), penalty[at].tolist(), self.length), np.int64)

    def pieces(self, finish: bool) -> dict[str, list]:
        """The pieces of finished sequences, or of all; the rest stays open."""
        ends = self._ends() if len(self.ids) else np.zeros(0, np.int64)
        if not finish:
            ends = ends[:-1]
        stop = int(ends[-1]) if len(ends) else 0
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
        at = np.unique(np.concatenate([begins, self.begins[self.begins < stop]]))
        to = np.append(at[1:], stop)[:len(at)]
        doc = np.searchsorted(self.begins, at, "right") - 1
        sequence = np.searchsorted(begins, at, "right") - 1
        out = {"key": [self.keys[d] for d in doc], "start": at - self.begins[doc] + self.skipped[doc],
               "length": to - at, "ids": [self.ids[a:b].tobytes() for a, b in zip(at, to)],
               "doc_tokens": self.totals[doc], "sequence_id": self.sequence + sequence,
               "offset": at - begins[sequence] if len(ends) else at}
        self.sequence += len(ends)
        first = max(int(np.searchsorted(self.begins, stop, "right")) - 1, 0)
        if stop == len(self.ids):
            first = len(self.keys)
        self.keys = self.keys[first:]
        self.skipped = self.skipped[first:] + np.maximum(stop - self.begins[first:], 0)
        self.totals, self.begins = self.totals[first:], np.maximum(self.begins[first:] - stop, 0)
        self.ids = self.ids[stop:]
        return out


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the ids of all documents into pieces and lay these into sequences of at most ``length`` ids.

    One row per piece: the key; ``start`` and ``length`` of the piece among its
    document's ids; ``ids`` (little-endian unsigned 32-bit numbers); ``doc_tokens``;
    ``sequence_id`` and the piece's ``offset`` there.  Every document ends with the
    id 0; null and empty texts consist of it alone.  Repeated keys give each
    row its own pieces, and other columns are ignored.  ``tokenizer`` is a
    byte-level BPE file that every executor can open.
    """
    kind = docs.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        stream = _OpenSequence(encoder.sentence_ends(), length)
        stream.sequence = TaskContext.get().partitionId() << 33
        names = None

        def emit(finish: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(v, type=t) for v, t in zip(stream.pieces(finish).values(), names.types)], schema=names)

        for batch in batches:
            names = names or pa.schema(
                [(key, batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                 ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            keys = batch.column(0).to_pylist()
            texts = batch.column(1).fill_null("")
            for first, last, _, _ in text_slices(texts):
                stream.add(keys[first:last], [encoder.encode(t) for t in texts[first:last].to_pylist()])
                yield emit(False)
        if names and len(stream.ids):
            yield emit(True)

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
             "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed with the byte-level vocabulary in ``TOKENIZER_DIR``, ids given by their checksum."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(load_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
