"""Find credentials in source code, configuration and prose.

Known shapes (values behind a telling name, access key ids, long hexadecimal
strings) are matched directly.  Beyond them the text is read as assignments:
name-literal pairs of common languages and configuration formats.  Constants are
propagated, so ``KEY = "..."`` is a password when ``password = KEY`` stands anywhere in
the text, and strings joined with ``+`` count as one.  A value without quotes is a literal
too if it fills its line and is no name or expression.  A literal scores by the most
sensitive name it reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmine.sources.tables import load_table


class Secret(NamedTuple):
    """A find: ``start`` to ``end`` (code points) is the match, from ``value`` on it is the credential itself."""

    kind: str
    start: int
    end: int
    value: int
    name: str
    score: float


KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_HINT = re.compile(r"[:=]")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: How much a word in a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.7, "auth": 0.7, "authorization": 0.8, "bearer": 0.9,
    "signing": 0.6, "encryption": 0.6, "access": 0.5, "key": 0.5, "salt": 0.5, "pass": 0.7,
}
#: Values that stand for a credential to be filled in.
_PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|change.?me.*|your.*|example.*|none|null|true|false|undefined|[<$%{].*)$")
SCORE = 0.5

_NAME = r"[A-Za-z_$][\w$]*+(?:[.-][A-Za-z_$][\w$]*+)*+"
#: Names are tried from their first character only, so a long chain of names is read once.
_NAME_START = r"(?<![\w$])(?<![A-Za-z_$][.-])(?<![\w$.-]\d[.-])"
_TERM = rf"""(?:"[^"\n]*"|'[^'\n]*'|{_NAME})"""
#: A declared type, as in ``name: str | None = "..."``.
_TYPE = r"(?::[ \t]*[A-Za-z&*][\w.$&*<>\[\]|?, \t]{0,60}(?==))?"
_PAIR = re.compile(rf"""{_NAME_START}({_NAME})["'\]]{{0,2}}[ \t]*{_TYPE}(?::=|=>|=(?!=)|:(?!:))[ \t]*({_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""",
                   re.ASCII)
_TERMS = re.compile(_TERM, re.ASCII)
#: What stands before a value without quotes, and what may follow it up to the line's end, as in configuration files.
_SETTING = re.compile(rf"""{_NAME_START}({_NAME})[ \t]*(?:=(?![=>])|:(?=[ \t]))[ \t]*(?=[^\s"'`=])""", re.ASCII)
_UNBROKEN = re.compile(r"\S+", re.ASCII)
_LINE_REST = re.compile(r"[ \t\r]*(?:[ \t]#.*)?$", re.ASCII | re.MULTILINE)
#: What such a value is in source code: names without digits, calls, items and types; also plain links.
_EXPRESSION = re.compile(r"[&*!]*(?:[A-Za-z_$]+(?:(?:\.|->|::|\?\.)[A-Za-z_$]+)*|[\w$.:>?-]+[(\[{<].*[)\]}>({\[]|\w+://[^@]*)", re.ASCII)
_DEFINED = re.compile(r"(?<![\w$])([A-Za-z_$][\w$]*+)[ \t]*[:=]", re.ASCII)
_FIRST_NAME = re.compile(r"[A-Za-z_$][\w$]*", re.ASCII)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Names whose values may be phrases.
_PHRASES = frozenset(("password", "passwd", "pwd", "passphrase", "pass"))


def name_sensitivity(name: str) -> float:
    """0 to 1: several telling words in a name add up."""
    rest = math.prod(1 - SENSITIVE.get(w.lower(), 0.0) for w in set(_NAME_WORDS.findall(name)))
    return 1 - rest


def randomness(value: str) -> float:
    """0 to 1: entropy of the characters, for values that could be a credential at all."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.match(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    classes = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    return min(1.0, entropy / 3.5) * (1.0 if classes > 1 else 0.4)


def plain_settings(text: str) -> Iterator[tuple[str, int, int]]:
    """Name, start and end of values without quotes that fill the rest of their line, one a line at most."""
    at = end = 0
    closes = False
    for m in _SETTING.finditer(text):
        start = m.end()
        if start < at:
            continue
        if start >= end:
            end = _UNBROKEN.match(text, start).end()
            closes = _LINE_REST.match(text, end) is not None
        if closes and end - start >= 8:
            last = end - (text[end - 1] in ";," and end - start > 8)
            yield m[1], start, last
            at = end


def reached_names(names: set[str], sources: dict[str, set[str]]) -> dict[str, tuple[float, str]]:
    """Each name's highest sensitivity among itself and the names made of it, and which one that is."""
    own = {name: name_sensitivity(name) for name in names}
    reached: dict[str, tuple[float, str]] = {}
    for target in sorted(own, key=lambda n: (-own[n], n)):
        waiting = [target]
        while waiting:
            name = waiting.pop()
            if name not in reached:
                reached[name] = own[target], target
                waiting += sources.get(name, set()) & own.keys()
    return reached


def assigned_literals(text: str, certain: frozenset[int] = frozenset()) -> list[Secret]:
    """Literals that reach a sensitive name, with their scores.

    Those that begin at a place in ``certain`` are credentials however they look; with blanks in them, only
    behind names for passwords.
    """
    literals: dict[str, list[tuple[int, int, str]]] = defaultdict(list)  # by the name that holds them
    sources: dict[str, set[str]] = defaultdict(set)
    for pair in _PAIR.finditer(text):
        name, joined = pair[1], []
        for term in _TERMS.finditer(text, pair.start(2), pair.end(2)):
            if term[0][0] in "\"'":
                joined.append((term.start() + 1, term.end() - 1))
            else:
                sources[name].add(term[0])
        value = "".join(text[a:b] for a, b in joined)
        literals[name] += [(a, b, value) for a, b in joined if b > a]
    plain = list(plain_settings(text))
    defined = set(_DEFINED.findall(text)) if plain else ()
    for name, a, b in plain:
        value = text[a:b]
        first = _FIRST_NAME.match(value)
        if not (first and first[0] in defined or _EXPRESSION.fullmatch(value)):
            literals[name].append((a, b, value))
    reached = reached_names({*literals, *sources}, sources)
    found = []
    for name, values in literals.items():
        weight, target = reached[name]
        phrases = not _PHRASES.isdisjoint(w.lower() for w in _NAME_WORDS.findall(target))
        for a, b, value in values:
            score = 1.0 if a in certain and (phrases or " " not in value) else weight * randomness(value)
            if score >= SCORE:
                found.append(Secret("literal", a, b, a, target, round(score, 3)))
    return found


def find_secrets(text: str) -> list[Secret]:
    """All finds by start, then in the order of ``KINDS``; literals wholly inside assignments are left out."""
    found = []
    if _ASSIGN_HINT.search(text):
        found += [Secret("assign", m.start(), m.end(), m.start(2), m[1], 1.0)
                  for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        starts, ends = [k.start for k in found], [0, *(k.end for k in found)]
        found += [s for s in assigned_literals(text, frozenset(k.value for k in found))
                  if s.end > ends[bisect_right(starts, s.start)]]
    if "AKIA" in text:
        found += [Secret("access", m.start(), m.end(), m.start(), "", 1.0) for m in _ACCESS.finditer(text)
                  if len(m[0]) >= 20]
    found += [Secret("hex", m.start(), m.end(), m.start(), "", 0.8) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, secrets: list[Secret], mask: str = "[secret]") -> str:
    """The text with every credential replaced by ``mask``; overlapping ones count as one."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in secrets):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SECRET = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("value", T.LongType()), T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())]))


def scan_secrets(docs: DataFrame, text: str = "text", found: str = "secrets", clean: str = "redacted") -> DataFrame:
    """Add the finds of every text and the redacted text.

    All columns stay; ``found`` and ``clean`` must be new names.  Rows are
    scanned one by one, so repeated rows give equal results.  A null text has no
    secrets and stays null.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(found, _SECRET), T.StructField(clean, T.StringType())])
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("value", pa.int64()), ("name", pa.string()), ("score", pa.float64())]))
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                texts = batch.column(at).to_pylist()
                secrets = [find_secrets(t or "") for t in texts]
                cleaned = [redact(t, s) if s else t for t, s in zip(texts, secrets)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([[x._asdict() for x in s] for s in secrets], kind),
                     pa.array(cleaned, pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document; places read ``kind:start:end``, comma-joined."""
    docs = scan_secrets(load_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "redacted")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                       count("hex").alias("n_hex"), F.sha2(places(base), 256).alias("base_sha256"),
                       places(F.col("secrets")).alias("spans"))
