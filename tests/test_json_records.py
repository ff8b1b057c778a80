"""Which lines count as one JSON object with the declared fields."""

from __future__ import annotations

import pytest

from tabmine.plans import posts
from tabmine.sources.records import RejectedRecords, decode_json

FIELDS = {"id": "integer", "x": "number"}
VALID = {
    '{"id": 1, "x": 1.5}': (1, 1.5),
    ' {"x": 2, "id": 2} ': (2, 2.0),
    '{"id": null, "x": -1e3, "other": {"a": [1]}}': (None, -1000.0),
    '{"id": 3, "x": 0.25, "seen": 1, "seen": 2}': (3, 0.25),
}
REJECTED = ['{"id": 1, "x": 1} trailing', '{"id": 1, "x": 1}{"id": 2, "x": 1}', '{"id": 1, "x": 1}, {"id": 2, "x": 1}', '{"id": 1, "x": 1}],[1',
            '{"id": 1, "x": 1}, "y": 2', '{"id": 1, "x": "1.5"}', '{"id": 1.5, "x": 1}', '{"x": 1}', "[1]", "7", "", "{", None]


@pytest.mark.parametrize("binary", [False, True])
def test_only_single_objects_are_valid(spark, binary):
    lines = spark.createDataFrame([(t,) for t in [*VALID, *REJECTED]], "value string")
    if binary:
        lines = lines.selectExpr("cast(value as binary) as value")
    rows = decode_json(lines, "value", FIELDS, binary=binary).collect()
    text = [r.raw_value.decode() if binary and r.raw_value is not None else r.raw_value for r in rows]
    assert {t: (r.id, r.x) for t, r in zip(text, rows) if r.reject_reason is None} == VALID
    assert sum(r.reject_reason is not None for r in rows) == len(REJECTED)


def test_strict_decoding_fails_on_a_rejected_line(spark, sf0001, scratch):
    with pytest.raises(RejectedRecords):
        posts.post_records_decode(spark, sf0001, strict=True)
    line = '{"id": 1, "user": "u", "text": "t", "place": null, "country": "c"}'
    spark.createDataFrame([(line,)], "value string").write.parquet(f"{scratch}/posts.parquet")
    assert posts.post_records_decode(spark, scratch, strict=True).count() == 1
