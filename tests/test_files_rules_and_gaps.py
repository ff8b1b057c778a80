"""Delimited files, wide baskets, rule counts, number gaps and cluster comparison against plain versions."""

from __future__ import annotations

import datetime
from collections import Counter

import numpy as np
import pytest

from tabmine.operators.baskets import count_itemsets, rule_confidence
from tabmine.operators.evaluation import compare_clusterings
from tabmine.operators.sequences import missing_ranges
from tabmine.plans import films, grocery, houses, numbers, pickups
from tabmine.sources.tables import load_table
from tests.oracle import assert_same


def _same_rows(a, b):
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


@pytest.mark.parametrize("block_sets", [100_000, 3])
def test_itemset_counts(spark, block_sets):
    rng = np.random.default_rng(1)
    names = ["a", "B", "é", "a b", "c"]
    baskets = [sorted(n for n in names if rng.random() < .5) for _ in range(200)] + [[], None]
    sets = [["a"], ["B", "a"], ["B", "a", "c"], ["a", "é"], ["unknown"], ["a", "unknown"], ["c"]]
    found = count_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(3),
                           spark.createDataFrame([(s,) for s in sets], "items array<string>"), block_sets=block_sets)
    assert sorted(map(tuple, found.collect())) == sorted((s, sum(set(s) <= set(b or []) for b in baskets)) for s in sets)


def test_rule_stability_equals_plain_version(spark, sf001):
    rules = grocery.shared_analysis(spark, sf001, ("order_lines_prior",), 0.01, 0.125).rules.collect()
    found = grocery.basket_rule_stability(spark, sf001).collect()
    recent = [set(r.items) for r in grocery.B.build_baskets(load_table(spark, sf001, "order_lines_train"), load_table(spark, sf001, "products")).collect()]
    want = []
    for r in rules:
        held = [b for b in recent if set(r.antecedent) <= b]
        want.append((r.antecedent, r.consequent, r.confidence, len(held), sum(r.consequent in b for b in held) / len(held) if held else None))
    assert want and sorted(map(tuple, found)) == sorted(want)


def test_confidence_without_baskets(spark):
    rules = spark.createDataFrame([(["x"], "y", 0.5)], "antecedent array<string>, consequent string, confidence double")
    found = rule_confidence(rules, spark.createDataFrame([(["y"],)], "items array<string>"))
    assert list(map(tuple, found.collect())) == [(["x"], "y", 0.5, 0, None)]


def test_given_baskets(spark, sf001):
    rules = grocery.shared_analysis(spark, sf001, grocery.ALL_LINES, 0.01, 0.125).rules.collect()
    names = max((r.antecedent for r in rules), key=len)
    given = [(1, names), (2, [*reversed(names), None, names[0], "no such product"]), (3, []), (4, ["no such product"]), (5, None)]
    found = {r.basket_id: r for r in grocery.given_basket_suggestions(
        spark, sf001, spark.createDataFrame(given, "basket_id long, items array<string>")).collect()}
    want = sorted({r.consequent for r in rules if set(r.antecedent) <= set(names)} - set(names))
    assert want and found[1].suggestions == found[2].suggestions == want
    assert found[2].items == given[1][1] and [found[i].suggestions for i in (3, 4, 5)] == [[], [], []]


def test_missing_ranges(spark):
    rng = np.random.default_rng(8)
    held = sorted({int(x) for x in rng.integers(-200_000, 200_000, 3_000)} | {-2**40, 2**33, 2**33 + 2, 2**62, 65_535, 65_536})
    rows = spark.createDataFrame([(n,) for n in held + held[:9] + [None]], "n long")
    want = [(a + 1, b - 1) for a, b in zip(held, held[1:]) if b > a + 1]
    assert sorted(map(tuple, missing_ranges(rows, "n").collect())) == want
    assert missing_ranges(rows.limit(0), "n").collect() == []


def test_number_gaps_equal_sql(spark, odd_dir):
    assert_same(numbers.number_gaps(spark, odd_dir), odd_dir, numbers.NUMBER_GAPS_SQL)


def test_clusterings_equal_formula(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(m, 0.3, (15, 2)) for m in ((40, -73), (41, -74), (42, -70))] + [[[60, 0]]])
    x = np.concatenate([x, x[:4]])
    clusterings = {2: [[40.5, -73.5], [42, -70]], 4: [[40, -73], [41, -74], [42, -70], [60, 0]], 3: [[40, -73], [0, 0], [1, 1]]}
    points = Counter(map(tuple, x.tolist()))
    table = spark.createDataFrame([(*p, float(n)) for p, n in points.items()], "lat double, lon double, w double").repartition(3)
    found = {r.k: r for r in compare_clusterings(table, ["lat", "lon"], clusterings, "w").collect()}
    far = ((x[:, None] - x) ** 2).sum(axis=2)
    for k, centres in clusterings.items():
        to = ((x[:, None] - np.array(centres)) ** 2).sum(axis=2)
        own = to.argmin(axis=1)
        assert found[k].cost == pytest.approx(to.min(axis=1).sum())
        if len(set(own)) < 2:
            assert found[k].silhouette is None
            continue
        s = []
        for i in range(len(x)):
            a = far[i][own == own[i]].sum() / max(1, (own == own[i]).sum() - 1)
            b = min(far[i][own == c].mean() for c in set(own) if c != own[i])
            s.append((b - a) / max(a, b) if (own == own[i]).sum() > 1 else 0)
        assert found[k].silhouette == pytest.approx(np.mean(s), abs=1e-9)


def test_pickup_cluster_count(spark, sf0001):
    found = {r.k: r for r in pickups.pickup_cluster_count(spark, sf0001, counts=(2, 5)).collect()}
    assert [len(found[k].centres) for k in (2, 5)] == [2, 5] and found[5].cost < found[2].cost
    assert all(r.centres == sorted(r.centres) and -1 <= r.silhouette <= 1 for r in found.values())


def test_house_price_residuals(spark, sf001):
    found = houses.house_price_residuals(spark, sf001)
    assert found.columns == ["id", "price", "prediction", "residual"]
    summary = {r.name: r.value for r in houses.house_price_elastic_net(spark, sf001).collect()}
    rows = found.collect()
    residual = np.array([r.residual for r in rows])
    assert len(rows) == summary["n_train"] and all(r.residual == r.price - r.prediction for r in rows)
    assert np.sqrt((residual ** 2).mean()) == pytest.approx(summary["train_rmse"])
    assert abs(residual.mean()) < 1e-6 * np.mean([r.price for r in rows])
    objective = [r.objective for r in houses.house_price_objective(spark, sf001).orderBy("iteration").collect()]
    assert len(objective) > 1 and objective[-1] <= objective[0]
