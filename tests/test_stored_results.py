"""Stored results follow their input and can be released."""

from __future__ import annotations

import os

from tabmine.plans import houses
from tabmine.plans.store import materialize, release_stored
from tabmine.sources.tables import load_table


def test_added_rows_show_in_the_next_call(spark, sf0001, scratch):
    sales = load_table(spark, sf0001, "house_sales")
    sales.write.parquet(f"{scratch}/house_sales.parquet")
    once = houses.house_size_labels(spark, scratch).count()
    assert houses.typed_sales_tables(spark, scratch) is houses.typed_sales_tables(spark, scratch)
    sales.write.mode("append").parquet(f"{scratch}/house_sales.parquet")
    assert houses.house_size_labels(spark, scratch).count() == 2 * once


def test_release_deletes_what_was_stored(spark, scratch):
    own = f"{scratch}/own"
    spark.range(3).write.parquet(own)
    path = materialize(spark, spark.range(3), "kept").inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    assert release_stored(spark) > 0
    assert not os.path.exists(path) and spark.read.parquet(own).count() == 3
    assert release_stored(spark) == 0
