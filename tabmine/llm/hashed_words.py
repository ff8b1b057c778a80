"""Words of Arrow text columns as 64-bit hashes, computed over whole byte buffers at once.

A column is walked in slices of whole documents of about ``SLICE_BYTES``, so the
working arrays stay small whatever the batch size; only a single document
longer than that makes a larger slice.  ASCII capitals count as small letters.
The hash of a word is a polynomial over random letter codes modulo 2^64, taken
from one running sum over the slice, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LETTERS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Byte tables: small letters for A-Z, a blank for every byte that ends a word.
WHITE_SPACE = np.arange(256, dtype=np.uint8)
WHITE_SPACE[65:91] += 32
WHITE_SPACE[9:14] = 32
LETTERS_AND_DIGITS = WHITE_SPACE.copy()
LETTERS_AND_DIGITS[[c for c in range(128) if not chr(c).isalnum()]] = 32


class HashedWords(NamedTuple):
    """Words of the documents ``first`` to ``last`` (exclusive) of a column.

    Document ``first + i`` holds the words ``bounds[i]`` to ``bounds[i + 1]``;
    ``starts`` and ``ends`` are byte positions in ``text``, where document
    ``first + i`` begins at ``offsets[i]``.
    """

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    offsets: np.ndarray


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of slices of whole documents; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, text[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(column: pa.Array, table: np.ndarray = WHITE_SPACE) -> Iterator[HashedWords]:
    """The words of every document, slice by slice."""
    for first, last, text, offsets in text_slices(column):
        text = table[text]
        n = len(text)
        inside = text != 32
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < n)]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTERS[text] * _power(_BASE, n), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])
        yield HashedWords(first, last, hashes, np.searchsorted(starts, offsets), starts, ends, text, offsets)
