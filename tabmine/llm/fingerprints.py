"""Merkle-tree fingerprints of documents: equal roots mean equal texts, differing branches locate edits.

The leaves are runs of up to ``RUN`` bytes within a paragraph (a line with its
line end); runs never cross paragraphs, so an edit moves only the runs behind it in
its own paragraph.  Sections are stretches of leaves that end where a leaf's hash
says so, hence an edit changes only the sections it touches.  A branch hashes its
leaves, the root hashes the branches.

A fingerprint is text, ``root:branch,leaf,leaf:branch,leaf``, with hexadecimal
hashes.  Two of them are compared from the root down: sections with equal branches are
equal, and only the leaves of the others are looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

RUN = 64
#: One leaf in so many, by its hash, ends a section.
SECTION = 16
_ROOT, _BRANCH, _LEAF = 16, 8, 4


def _runs(data: bytes) -> list[bytes]:
    return [line[i:i + RUN] for line in data.splitlines(keepends=True) for i in range(0, len(line), RUN)]


def fingerprint(text: str) -> str:
    """The text's tree; an empty text has a root only."""
    sections: list[list[bytes]] = [[]]
    for run in _runs(text.encode()):
        leaf = blake2b(run, digest_size=_LEAF).digest()
        sections[-1].append(leaf)
        if leaf[0] % SECTION == 0:
            sections.append([])
    sections = [s for s in sections if s]
    branches = [blake2b(b"".join(s), digest_size=_BRANCH).digest() for s in sections]
    # Leaves are short, so the root also covers the text itself: different texts never share it by chance.
    root = blake2b(b"".join(branches) + text.encode(), digest_size=_ROOT).hexdigest()
    return ":".join([root, *(",".join([b.hex(), s[0].hex(), *(x.hex() for x in s[1:])])
                             for b, s in zip(branches, sections))])


def _sections(tree: str) -> tuple[str, list[str]]:
    root, *sections = tree.split(":")
    return root, sections


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, 0 to 1."""
    (root, mine), (other_root, theirs) = _sections(one), _sections(other)
    if root == other_root:
        return 1.0
    total = sum(s.count(",") for s in mine) + sum(s.count(",") for s in theirs)
    same = Counter(mine) & Counter(theirs)
    common = sum(s.count(",") * n for s, n in same.items())
    rest = [Counter(x for s in (Counter(side) - same).elements() for x in s.split(",")[1:]) for side in (mine, theirs)]
    common += sum((rest[0] & rest[1]).values())
    # Trees with all leaves in common still differ in their order.
    return min(2 * common / total, 1 - 1 / (total + 1)) if total else 0.0


def edited_ranges(text: str, fingerprint_before: str) -> list[tuple[int, int]]:
    """Byte ranges of ``text`` (UTF-8) whose leaves the earlier fingerprint doesn't have."""
    before = Counter(x for s in _sections(fingerprint_before)[1] for x in s.split(",")[1:])
    found: list[tuple[int, int]] = []
    at = 0
    for run in _runs(text.encode()):
        leaf = blake2b(run, digest_size=_LEAF).hexdigest()
        if before[leaf]:
            before[leaf] -= 1
        elif found and found[-1][1] == at:
            found[-1] = (found[-1][0], at + len(run))
        else:
            found.append((at, at + len(run)))
        at += len(run)
    return found


def fingerprint_versions(docs: DataFrame, text: str = "text", versions: Sequence[str] = ()) -> DataFrame:
    """Fingerprint a text column and compare it with other versions of the text in the same row.

    The text columns give way to ``fingerprint`` and, for each column in
    ``versions``, ``<column>_fingerprint`` and ``<column>_likeness``; all other columns stay.
    Columns of these names must not exist yet.  A null text counts as an empty one.
    """
    texts = [text, *versions]
    kept = [f for f in docs.schema.fields if f.name not in texts]
    added = [T.StructField("fingerprint", T.StringType())]
    for v in versions:
        added += [T.StructField(f"{v}_fingerprint", T.StringType()), T.StructField(f"{v}_likeness", T.DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                first, *others = [[fingerprint(x or "") for x in batch.column(len(kept) + i).to_pylist()]
                                  for i in range(len(texts))]
                new = [pa.array(first, pa.string())]
                for other in others:
                    new += [pa.array(other, pa.string()), pa.array(map(likeness, first, other), pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *new],
                                                 names=[f.name for f in [*kept, *added]])

    return docs.select(*[f.name for f in kept], *texts).mapInArrow(run, T.StructType([*kept, *added]))
