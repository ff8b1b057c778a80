"""Relational operators on small hand-made tables and on the benchmark tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmine.operators import relational as R


@pytest.fixture()
def people(spark):
    # Made-up people.
    return spark.createDataFrame(
        [(1, "Ann", "Lee", "12.5", 30), (2, "Bo", None, "7", 41), (3, "Cy", "Ng", "x", None), (4, "Di", "Lee", "", 30)],
        "id long, first string, last string, amt string, age int")


def test_projection_family(people):
    assert R.project(people, ["last", "id"]).columns == ["last", "id"]
    assert R.project_slice(people, 1, 3).columns == ["first", "last"]
    assert R.rename(people, {"first": "given"}).columns[1] == "given"
    assert R.rename_all(people, list("abcde")).columns == list("abcde")
    typed = R.typed_select(people, {"id": "int", "amt": "double"}).collect()
    assert [r.amt for r in typed] == [12.5, 7.0, None, None]
    assert R.cast_all(people.select("amt"), "double").where("amt is null").count() == 2
    assert R.derive(people, {"twice": F.col("age") * 2}).where("twice = 60").count() == 2


def test_filter_family(people):
    assert R.filter_equal(people, "last", "Lee").count() == 2
    assert [r.id for r in R.filter_above(people, "amt", 7).collect()] == [1]
    assert R.filter_all(people, F.col("age") == 30, F.col("last") == "Lee").count() == 2
    assert R.filter_differs(people, "first", "last").count() == 3
    assert R.filter_contains(people, "first", "n").count() == 1
    assert R.filter_prefix(people, "first", "C", 2).count() == 1
    assert [r.id for r in R.filter_modulo(people, "id", 2, 0).collect()] == [2, 4]
    nan = people.sparkSession.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert R.drop_nan(nan, "v").count() == 1
    codes = people.select(R.encode_categories("last", {"Lee": 1, "Ng": 2}, 0).alias("c")).collect()
    assert [r.c for r in codes] == [1, 0, 2, 1]


def test_join_family(spark, people):
    dim = spark.createDataFrame([(1, "x"), (2, "y"), (9, "z")], "key long, tag string")
    assert sorted(r.tag for r in R.attach_labels(people, dim, "id", "key", ["tag"]).collect()) == ["x", "y"]
    joined = R.join_where(people, dim, people["id"] == dim["key"])
    assert joined.count() == 2
    joined.createOrReplaceTempView("joined_people")
    plan = spark.sql("EXPLAIN SELECT * FROM joined_people").first()[0]
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert R.rows_for_keys(people, dim.withColumnRenamed("key", "id").select("id"), "id").count() == 2
    twice = spark.createDataFrame([(1,), (1,)], "id long")
    assert R.rows_for_keys(people, twice, "id").count() == 1
    assert R.join_dimension(people, dim.withColumnRenamed("key", "id"), "id").columns.count("id") == 1


def test_aggregation_family(spark, people):
    assert R.count_rows(people).first().rows == 4
    assert R.count_non_null(people, "last").first()[0] == 3
    by = {r.last: r.rows for r in R.count_by(people, ["last"]).collect()}
    assert by == {"Lee": 2, None: 1, "Ng": 1}
    sums = {r.age: r.sum_id for r in R.sum_by_key(people, "age", "id").collect()}
    assert sums == {30: 5, 41: 2, None: 3}
    ranked = R.ranked_average(people, "last", "age", "avg_age").collect()
    assert [r.last for r in ranked] == [None, "Lee", "Ng"] and ranked[2].avg_age is None
    assert R.average_by(people, ["last"], "age", 1, "a").where("last = 'Lee'").first().a == 30.0
    piv = R.pivot_average(people, "last", "age", "id", [30, 41, 50]).collect()
    assert {r.last: (r["30"], r["41"], r["50"]) for r in piv}["Lee"] == (2.5, None, None)
    lists = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b")], "k long, v string")
    assert R.collect_items(lists, "k", "v").first().items == ["a", "b", "b"]
    assert R.collect_distinct_items(lists, "k", "v").first().items == ["a", "b"]


def test_ordering_family(people):
    assert [r.id for r in R.sort_by(people, "id", ascending=False).collect()] == [4, 3, 2, 1]
    assert [r.id for r in R.sort_by_keys(people, [F.col("age").desc_nulls_last(), "id"]).collect()] == [2, 1, 4, 3]
    assert R.first_rows(people, 2).count() == 2
    top = R.top_k(people, [F.col("age").desc_nulls_last(), F.col("id").asc()], 2).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 2), (2, 1)]


def test_union_and_cache(spark, people):
    doubled = R.union_all(people, people)
    assert doubled.count() == 8
    swapped = people.select(*reversed(people.columns))
    assert R.union_all(people, swapped, by_name=True).where("id = 1").count() == 2
    with R.cached(people) as kept:
        assert kept.is_cached and kept.count() == 4
    assert not people.is_cached


def test_command_line_runs_a_job(spark, sf0001, scratch, capsys):
    from tabmine.__main__ import main, resolve

    assert resolve("vehicles.vehicle_full_names").__name__ == "vehicle_full_names"
    assert main(["vehicles.vehicle_full_names", sf0001, "--show", "3", "--write", f"{scratch}/names"]) == 0
    assert "full_name" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/names").count() == spark.read.parquet(f"{sf0001}/vehicles.parquet").count()


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    from tabmine.session import ensure_checkpoint_dir, work_path

    root = ensure_checkpoint_dir(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_command_line_rejects_unqualified_job_names():
    from tabmine.__main__ import resolve

    with pytest.raises(SystemExit):
        resolve("order_baskets")
