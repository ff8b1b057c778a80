"""Physical-plan properties the jobs rely on at scale: pruning, pushdown, join choice, no Cartesian products."""

from __future__ import annotations

import pytest

from tabmine.plans import films, grocery, houses, occupancy, posts, vehicles


def _plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]


JOBS = [
    ("order_item_lists", grocery.order_item_lists),
    ("train_line_names", grocery.train_line_names),
    ("reorders_per_product", grocery.reorders_per_product),
    ("house_price_by_zipcode", houses.house_price_by_zipcode),
    ("sensor_rank_correlation_matrix", occupancy.sensor_rank_correlation_matrix),
    ("post_word_counts", posts.post_word_counts),
    ("films_with_ratings", films.films_with_ratings),
    ("vehicle_mpg_by_class_year", vehicles.vehicle_mpg_by_class_year),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_cartesian_or_python_in_plan(spark, sf001, name, job):
    plan = _plan(spark, job(spark, sf001), f"plan_{name}")
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(spark, vehicles.vehicle_mpg_by_class_year(spark, sf001), "plan_mpg")
    assert "StringContains(VClass,Cars)" in plan
    assert "ReadSchema: struct<year:string,VClass:string,comb08:string>" in plan
    plan = _plan(spark, houses.house_price_by_zipcode(spark, sf001), "plan_zip")
    assert "ReadSchema: struct<price:string,zipcode:string>" in plan


def test_catalogue_join_is_broadcast(spark, sf001):
    plan = _plan(spark, grocery.train_line_names(spark, sf001), "plan_names")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_word_counts_combine_before_shuffle(spark, sf001):
    plan = _plan(spark, posts.post_word_counts(spark, sf001), "plan_words")
    assert "partial_count" in plan
