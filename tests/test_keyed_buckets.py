"""Merges into bucketed tables and lookups touch only the buckets of their keys."""

from __future__ import annotations

from tabmine.sources import keyed


def test_merge_and_lookup_touch_few_buckets(spark, scratch):
    path = f"{scratch}/table"
    rows = spark.range(500).selectExpr("id", "concat('old ', id) AS name")
    keyed.merge_into(path, rows, ["id"], buckets=16)
    before = keyed.bucket_paths(spark, path)
    assert len(before) == 16

    batch = spark.createDataFrame([(7, "new 7"), (10**12, "added"), (7, "new 7"), (None, "no key")], "id long, name string")
    keyed.merge_into(path, batch, ["id"], buckets=16)
    after = keyed.bucket_paths(spark, path)
    assert 1 <= sum(after[b] != before[b] for b in after) <= 3
    want = {i: f"old {i}" for i in range(500)} | {7: "new 7", 10**12: "added", None: "no key"}
    found = keyed.read_table(spark, path).collect()
    assert len(found) == len(want) and {r.id: r.name for r in found} == want

    one = keyed.lookup(spark, path, "id", [7, 7], buckets=16)
    assert list(map(tuple, one.collect())) == [(7, "new 7")]
    assert {f.split("/bucket=")[1].split("/")[0] for f in one.inputFiles()} == {str(b) for b in after if after[b] in one.inputFiles()[0]}
    assert keyed.lookup(spark, path, "id", [-5], buckets=16).collect() == []


def test_incomplete_versions_do_not_count(spark, scratch):
    path = f"{scratch}/table"
    keyed.merge_into(path, spark.range(5), ["id"])
    spark.range(100, 105).selectExpr("id", "0 AS bucket").write.partitionBy("bucket").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=000001")
    keyed.merge_into(path, spark.range(3, 8), ["id"])
    assert sorted(r.id for r in keyed.read_table(spark, path).collect()) == list(range(8))


def test_empty_batches(spark, scratch):
    path = f"{scratch}/table"
    keyed.merge_into(path, spark.range(0), ["id"])
    assert keyed.read_table(spark, path).collect() == []
    keyed.merge_into(path, spark.range(2), ["id"])
    assert keyed.read_table(spark, path).count() == 2
