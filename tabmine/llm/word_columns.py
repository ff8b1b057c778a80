"""Words of text columns as Spark SQL expressions.

A word is a run of ASCII letters, digits and characters beyond ASCII.  Words
keep their case, because lowering only A-Z in whole texts is slow in SQL:
search with ``lower`` (it finds a superset) and confirm the few places found
with :func:`small_letters`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_list(text: Column) -> Column:
    """All words of a text in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def small_letters(text: Column) -> Column:
    """Lower A-Z and nothing else."""
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def words_at(words: Column, start: Column, length) -> Column:
    """``length`` words from the 0-based ``start``, small, joined by blanks; null where they don't all exist."""
    length = F.lit(length)
    inside = (start >= 0) & (start + length <= F.size(words))
    return F.when(inside, small_letters(F.array_join(F.slice(words, start + 1, length), " ")))
