"""Property checks on small generated tables: merges, ranks and splits hold for any input."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabmine.operators import features as E
from tabmine.operators import stats as C
from tabmine.plans import films

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ratings_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 4), st.one_of(st.none(), st.sampled_from([1.0, 2.0, 5.0])),
              st.integers(0, 3)),
    min_size=1, max_size=25)


def _frame(spark, rows):
    base = datetime.datetime(2001, 1, 1)
    data = [(u, m, r, base + datetime.timedelta(days=d)) for u, m, r, d in rows]
    return spark.createDataFrame(data, "user_id long, movie_id long, rating double, rated_at timestamp_ntz")


@SETTINGS
@given(rows=ratings_rows, cut=st.integers(0, 25))
def test_rating_merge_ignores_batch_boundaries(spark, rows, cut):
    whole = sorted(map(tuple, films.latest_ratings(None, _frame(spark, rows)).collect()), key=repr)
    first, second = rows[:cut], rows[cut:]
    stored = films.latest_ratings(None, _frame(spark, first)) if first else None
    merged = films.latest_ratings(stored, _frame(spark, second)) if second else stored
    assert sorted(map(tuple, merged.collect()), key=repr) == whole
    winners = {}
    for u, m, r, d in rows:
        key = (d, -1 if r is None else r)
        if (u, m) not in winners or key > winners[(u, m)][0]:
            winners[(u, m)] = (key, r)
    assert {(row[0], row[1]): row[2] for row in whole} == {k: v[1] for k, v in winners.items()}


@SETTINGS
@given(values=st.lists(st.sampled_from([0.0, 1.5, 2.0, 2.0, 7.25, -3.0, 100.0]), min_size=1, max_size=40),
       ranges=st.integers(1, 6))
def test_ranks_equal_average_ranks(spark, values, ranges):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: r.rank for r in C.value_ranks(df, "v", ranges=ranges).collect()}
    want = dict(zip(values, pd.Series(values).rank(method="average")))
    assert got == pytest.approx(want)


@SETTINGS
@given(keys=st.lists(st.integers(-1000, 1000), min_size=1, max_size=60, unique=True), seed=st.integers(0, 99))
def test_split_depends_only_on_key_and_seed(spark, keys, seed):
    df = spark.createDataFrame([(k, k * 2) for k in keys], "k long, other long")
    a = {r.k for r in E.split_rows(df, 0.5, seed, key=["k"]).where("is_train").collect()}
    b = {r.k for r in E.split_rows(df.repartition(3).select("other", "k"), 0.5, seed, key=["k"])
         .where("is_train").collect()}
    assert a == b


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["yes", "no"])),
                     min_size=4, max_size=40))
def test_chi_square_matches_contingency_formula(spark, rows):
    df = spark.createDataFrame(rows, "f string, label string")
    got = C.chi_square(df, ["f"], "label").collect()
    kept = [(f, y) for f, y in rows if f is not None]
    if not kept:
        assert got == [] or got[0].dof <= 0
        return
    table = pd.crosstab(pd.Series([f for f, _ in kept]), pd.Series([y for _, y in kept])).to_numpy(dtype=float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    stat = float(((table - expected) ** 2 / expected).sum())
    assert got[0].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
    assert got[0].dof == (table.shape[0] - 1) * (table.shape[1] - 1)


@SETTINGS
@given(pairs=st.lists(st.tuples(st.floats(-50, 50, allow_nan=False), st.floats(-50, 50, allow_nan=False)),
                      min_size=0, max_size=30))
def test_pearson_matches_pandas_or_is_null(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, y double")
    got = C.pearson(df, "x", "y").first()
    frame = pd.DataFrame(pairs, columns=["x", "y"])
    if len(frame) < 2 or frame["x"].std() == 0 or frame["y"].std() == 0:
        assert got["corr"] is None
    else:
        assert got["corr"] == pytest.approx(frame["x"].corr(frame["y"]), rel=1e-6, abs=1e-9)
    assert got["n"] == len(frame)
