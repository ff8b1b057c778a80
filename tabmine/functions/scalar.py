"""Scalar Column helpers: strict text parsing, splitting, name building, rounding, errors.

Everything here returns a Column built from Spark SQL expressions, so it runs
inside generated code next to the scan with no Python in the data path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a number: optional sign, digits with an optional decimal
# point (or a leading point), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Text accepted as a whole number.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# The white space that separates free-text tokens: space, tab, line feed, carriage return.
WHITESPACE_RUN = "[ \t\n\r]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """The cell without surrounding spaces; empty text becomes null."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def parse_double(col: Column | str) -> Column:
    """Decimal or exponent text (after trimming) as a double, anything else null."""
    t = trimmed(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(col: Column | str, dtype: str = "int") -> Column:
    """Whole-number text (after trimming) as ``dtype``; fractions, words and overflow give null."""
    t = trimmed(col)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast(dtype))


def parse_flag(col: Column | str, true: str = "1", false: str = "0") -> Column:
    """Two-valued text as a boolean; other text null."""
    t = trimmed(col)
    return F.when(t == true, F.lit(True)).when(t == false, F.lit(False))


def parse_compact_date(col: Column | str) -> Column:
    """The first eight characters ``YYYYMMDD`` of the trimmed cell as a date."""
    t = trimmed(col)
    return F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd")


PARSERS = {
    "double": parse_double,
    "int": lambda c: parse_whole(c, "int"),
    "long": lambda c: parse_whole(c, "bigint"),
    "flag": parse_flag,
    "date8": parse_compact_date,
    "text": trimmed,
}


def parse_cell(col: Column | str, kind: str) -> Column:
    """Parse one raw text cell by kind: double, int, long, flag, date8 or text."""
    return PARSERS[kind](col)


def cell_failed(col: Column | str, kind: str) -> Column:
    """True when the cell holds non-blank text that does not parse as ``kind``."""
    return trimmed(col).isNotNull() & parse_cell(col, kind).isNull()


def join_strings(cols: Sequence[Column | str], sep: str = " ") -> Column:
    """Parts joined by ``sep``; null when any part is null (no part is skipped)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c))
    return F.concat(*parts)


def split_whitespace(col: Column | str) -> Column:
    """Split on runs of white space; empty edge tokens are kept, as Spark's ``split`` does."""
    return F.split(_c(col), r"\s+")


def split_literal(col: Column | str, sep: str) -> Column:
    """Split on one literal separator, keeping every empty piece."""
    return F.split(_c(col), re.escape(sep), -1)


def lower_tokens(col: Column | str) -> Column:
    """Lower-case, split on runs of white space, drop empty tokens."""
    return F.filter(F.split(F.lower(_c(col)), WHITESPACE_RUN, -1), lambda t: t != "")


def item_count(col: Column | str) -> Column:
    return F.size(_c(col))


def round_to(col: Column | str, digits: int = 2) -> Column:
    """Half-up rounding."""
    return F.round(_c(col), digits)


def percent_error(actual: Column | str, predicted: Column | str) -> Column:
    """Signed ``100 * (actual - predicted) / actual``; null when ``actual`` is 0."""
    a, p = _c(actual), _c(predicted)
    return F.lit(100.0) * F.try_divide(a - p, a)
