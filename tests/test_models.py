"""Models and metrics: hand-checked cases and the laws each fitted job must satisfy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmine.operators import evaluation as V
from tabmine.operators import features as E
from tabmine.operators import models as M
from tabmine.operators import stats as C
from tabmine.plans import accidents, appliances, houses, insurance, occupancy, pickups, placements
from tabmine.sources.tables import load_table


def test_least_squares_hand_case(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    model = M.fit_linear(df, ["x"], "y")
    s = M.regression_summary(model)
    assert s["coefficients"][0] == pytest.approx(0.6)
    assert s["intercept"] == pytest.approx(2.2)
    assert s["r2"] == pytest.approx(0.6)
    assert V.adjusted_r2_value(s["r2"], 5, 1) == pytest.approx(0.466667, abs=1e-6)
    assert s["rmse"] == pytest.approx(0.692820, abs=1e-6)
    corr = C.pearson(df, "x", "y").first()
    assert corr["corr"] == pytest.approx(0.774597, abs=1e-6)
    assert C.spearman(df, "x", "y").first()["rho"] == pytest.approx(0.737865, abs=1e-6)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.corr for r in C.pearson_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "a")] is None and rows[("a", "b")] is None and rows[("b", "b")] == 1.0
    assert C.spearman(df, "a", "b").first()["rho"] is None


def test_chi_square_hand_case(spark):
    rows = [("x", "p")] * 3 + [("x", "q")] + [("y", "p")] + [("y", "q")] * 3
    df = spark.createDataFrame(rows, "f string, label string")
    r = C.chi_square(df, ["f"], "label").first()
    assert (r.statistic, r.dof) == (pytest.approx(2.0), 1)
    assert r.p_value == pytest.approx(0.157299, abs=1e-6)


def test_chi_square_tail_matches_known_values():
    assert C.chi_square_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert C.chi_square_upper_tail(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert C.chi_square_upper_tail(0.0, 3) == 1.0


def test_placement_chi_square_matches_contingency(spark, sf001):
    got = {r.feature: r for r in placements.placement_chi_square(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/placements.parquet").where("status is not null").toPandas()
    for f in placements.CATEGORICAL_ATTRIBUTES:
        sub = raw[raw[f].notna()]
        table = sub.groupby([f, "status"]).size().unstack(fill_value=0).to_numpy(dtype=float)
        expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = float(((table - expected) ** 2 / expected).sum())
        assert got[f].statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
        assert got[f].dof == (table.shape[0] - 1) * (table.shape[1] - 1)
        assert 0.0 <= got[f].p_value <= 1.0


def test_label_index_order(spark):
    df = spark.createDataFrame([(v,) for v in "zzzcb"], "s string")
    assert E.index_labels(df, "s").labels == ["z", "b", "c"]


def test_kmeans_hand_case(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    model = M.fit_kmeans(pts, ["x", "y"], k=2, seed=1)
    centres = sorted(M.cluster_centers(model))
    assert centres == [pytest.approx([0.0, 1.0]), pytest.approx([10.0, 1.0])]
    assert model.stages[-1].summary.trainingCost == pytest.approx(4.0)
    assert V.silhouette(M.score(model, pts)) == pytest.approx(0.960784, abs=1e-6)


def test_keyed_split_is_layout_independent(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = E.split_rows(df, 0.3, 5, key=["k"]).where("is_train").select("k")
    b = E.split_rows(df.repartition(13), 0.3, 5, key=["k"]).where("is_train").select("k")
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    share = a.count() / 20000
    assert abs(share - 0.3) < 0.02


def test_occupancy_tree_laws(spark, sf001):
    scored = occupancy.occupancy_tree_job(spark, sf001).collect()
    assert scored and {r.prediction for r in scored} <= {0, 1}
    run = occupancy.occupancy_tree(spark, sf001)
    train_labels = [r.Occupancy for r in run.train.select("Occupancy").collect()]
    majority = max(set(train_labels), key=train_labels.count)
    acc = sum(r.prediction == r.Occupancy for r in scored) / len(scored)
    assert acc >= sum(r.Occupancy == majority for r in scored) / len(scored)
    again = occupancy.tree_predictions(spark, sf001).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, scored))
    report = occupancy.tree_report(spark, sf001)
    assert report["depth"] <= 5 and report["skipped_null_features"] >= 0
    assert report["predicted_0"].count() + report["predicted_1"].count() == len(scored)


def test_occupancy_confusion_laws(spark, sf001):
    cells = {(r.actual, r.predicted): r for r in occupancy.occupancy_confusion_counts(spark, sf001).collect()}
    assert set(cells) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    total = occupancy.occupancy_tree_job(spark, sf001).count()
    assert sum(r.rows for r in cells.values()) == total
    assert sum(r.share for r in cells.values()) == pytest.approx(1.0)


def test_occupancy_logistic_laws(spark, sf001):
    run = occupancy.occupancy_logistic(spark, sf001)
    lr = run.logistic.stages[-1]
    scored = occupancy.occupancy_logistic_job(spark, sf001)
    feats = run.test.select("reading_id", *occupancy.SENSORS)
    rows = scored.join(feats, "reading_id").collect()
    assert rows
    w = np.array(lr.coefficients)
    for r in rows[:200]:
        x = np.array([r[s] for s in occupancy.SENSORS])
        p = 1.0 / (1.0 + math.exp(-(lr.intercept + float(w @ x))))
        assert r.probability == pytest.approx(p, rel=1e-6, abs=1e-9)
        assert r.prediction == int(r.probability > 0.5)
        assert 0.0 <= r.probability <= 1.0


def test_occupancy_vectors_skip_nulls(spark, odd_dir):
    got = occupancy.occupancy_feature_vectors(spark, odd_dir).count()
    raw = spark.read.parquet(f"{odd_dir}/room_readings.parquet")
    assert got + occupancy.skipped_readings(spark, odd_dir) == raw.count()


def test_placement_tree_laws(spark, sf001):
    pm = placements.placement_model(spark, sf001)
    seen = {r.status for r in pm.train.select("status").distinct().collect()}
    scored = placements.placement_tree_job(spark, sf001).collect()
    assert scored and {r.predicted_status for r in scored} <= seen
    report = placements.placement_report(spark, sf001)
    assert report["accuracy"] + report["test_error"] == pytest.approx(1.0)
    assert sum(s.count() for s in report["cells"].values()) == len(scored)


def test_placement_categories_match_distinct_values(spark, odd_dir):
    got = {(r.feature, r.value): r.code for r in placements.placement_feature_categories(spark, odd_dir).collect()}
    rows = placements.encoded_placements(spark, odd_dir).withColumn("workex", F.col("workex").cast("double")).toPandas()
    want = {}
    for f in placements.FEATURES:
        values = sorted(rows[f].astype(float).unique())
        if len(values) <= 20:
            want.update({(f, v): i for i, v in enumerate(values)})
    assert got == want


def test_frequent_value_sketch_covers_exact(spark, odd_dir):
    exact = {(r.column, r.value) for r in placements.frequent_values_exact(spark, odd_dir).collect()}
    sketch = {(r.column, r.value) for r in placements.frequent_values_sketch(spark, odd_dir).collect()}
    assert exact and exact <= sketch


def test_pickup_cluster_laws(spark, sf001):
    pc = pickups.pickup_model(spark, sf001)
    centres = np.array(M.cluster_centers(pc.model))
    assert len(centres) == 8
    train = np.array([(r.lat, r.lon) for r in pc.train.select("lat", "lon").collect()])
    nearest = ((train[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    iterations = pc.model.stages[-1].summary.numIter
    if iterations < 20:
        for c in range(len(centres)):
            members = train[nearest == c]
            if len(members):
                assert np.abs(members.mean(0) - centres[c]).max() <= 1e-4 + 1e-9
    test = pickups.assigned_test_points(spark, sf001).select("lat", "lon", "cluster").collect()
    pts = np.array([(r.lat, r.lon) for r in test])
    want = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1).argmin(1)
    assert [r.cluster for r in test] == list(want)
    sizes = {r.cluster: r.pickups for r in pickups.pickup_cluster_sizes(spark, sf001).collect()}
    assert sum(sizes.values()) == len(test)


def test_pickup_silhouette_matches_formula(spark, sf0001):
    rows = pickups.assigned_test_points(spark, sf0001).select("lat", "lon", "cluster").collect()
    pts = np.array([(r.lat, r.lon) for r in rows])
    lab = np.array([r.cluster for r in rows])
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        same = lab == lab[i]
        if same.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    got = pickups.pickup_silhouette(spark, sf0001).first().silhouette
    assert got == pytest.approx(float(np.mean(s)), rel=1e-6)


def test_house_linear_fit_matches_least_squares(spark, sf001):
    got = {r.term: r.coefficient for r in houses.house_price_linear_fit(spark, sf001).collect()}
    rows = houses.price_rows(spark, sf001).select("price", *houses.PRICE_FEATURES).toPandas().astype(float)
    x = np.column_stack([np.ones(len(rows))] + [rows[f] for f in houses.PRICE_FEATURES])
    beta, *_ = np.linalg.lstsq(x, rows["price"].to_numpy(), rcond=None)
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6)
    for f, b in zip(houses.PRICE_FEATURES, beta[1:]):
        assert got[f] == pytest.approx(b, rel=1e-6)
    resid = rows["price"].to_numpy() - x @ np.array([got["intercept"]] + [got[f] for f in houses.PRICE_FEATURES])
    assert abs(resid.sum()) / len(rows) < 1e-4 * rows["price"].abs().mean()
    assert got["n"] == len(rows)


def test_elastic_net_laws(spark, sf001):
    got = {r.name: r.value for r in houses.house_price_elastic_net(spark, sf001).collect()}
    n = got["n_train"]
    assert got["train_r2_adjusted"] == pytest.approx(1 - (1 - got["train_r2"]) * (n - 1) / (n - 5))
    assert got["iterations"] <= 10
    errors = houses.house_price_test_errors(spark, sf001)
    assert errors.count() == got["n_test"]
    pm = houses.price_model(spark, sf001)
    lr = pm.model.stages[-1]
    joined = errors.join(pm.test.select("id", "price", *houses.PRICE_FEATURES), ["id", "price"]).limit(50).collect()
    for r in joined:
        pred = lr.intercept + sum(c * r[f] for c, f in zip(lr.coefficients, houses.PRICE_FEATURES))
        assert r.prediction == pytest.approx(pred, rel=1e-9)
        if r.price:
            assert r.pct_error == pytest.approx(100 * (r.price - r.prediction) / r.price)
    train_ids = {(r.id, r.price) for r in pm.train.select("id", "price").collect()}
    assert not train_ids & {(r.id, r.price) for r in errors.select("id", "price").collect()}


def test_feature_vectors_are_arrays(spark, sf0001):
    df = occupancy.occupancy_feature_vectors(spark, sf0001)
    assert dict(df.dtypes)["features"] == "array<double>"


def test_value_ranks_across_many_ranges(spark):
    import random
    rnd = random.Random(3)
    # A hot value holding a third of the rows, ties elsewhere, and a long tail.
    values = [5.0] * 300 + [rnd.choice([1.0, 2.0, 3.0]) for _ in range(200)] + [rnd.random() * 100 for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for ranges in (1, 3, 16, 512):
        got = {r.v: r.rank for r in C.value_ranks(df, "v", ranges=ranges).collect()}
        order = sorted(values)
        want = {}
        for v in set(values):
            first = order.index(v) + 1
            last = len(order) - order[::-1].index(v)
            want[v] = (first + last) / 2
        assert got == pytest.approx(want)


def test_fitted_models_are_saved_for_later_sessions(spark, sf001):
    from pyspark.ml import PipelineModel

    pm = houses.price_model(spark, sf001)
    loaded = PipelineModel.load(pm.saved_at)
    assert list(loaded.stages[-1].coefficients) == pytest.approx(list(pm.model.stages[-1].coefficients))


def test_chi_square_of_counted_cells(spark):
    half = 5 * 10**11
    cells = [("big", "x", "p", half // 2 + 1750), ("big", "x", "q", half // 2 - 1750),
             ("big", "y", "p", half // 2 - 1750), ("big", "y", "q", half // 2 + 1750),
             ("one", "x", "p", 3), ("one", "x", "q", 4)]
    observed = spark.createDataFrame(cells, "feature string, value string, __y string, o long")
    got = {r.feature: r for r in C.independence(spark, observed, ["big", "one", "none"]).collect()}
    assert got["big"].statistic == pytest.approx(4 * 1750**2 / (half / 2), rel=1e-9)
    assert (got["one"].dof, got["one"].p_value) == (0, 1.0) and got["none"].p_value == 1.0


def test_energy_accident_and_insurance_jobs_use_every_row(spark, sf001):
    readings = load_table(spark, sf001, "appliance_readings").dropna()
    held_out = appliances.appliance_energy_predictions(spark, sf001)
    assert 0.2 < held_out.count() / readings.count() < 0.3
    assert held_out.join(readings, ["reading_id", "Appliances"], "left_anti").count() == 0
    trips = load_table(spark, sf001, "accidents").dropna().count()
    assert 0.15 < sum(r.accidents for r in accidents.accident_clusters(spark, sf001).collect()) / trips < 0.25
    holders = load_table(spark, sf001, "insurance_holders")
    typed = insurance.insurance_holders(spark, sf001)
    assert typed.where("smoker is null").count() == holders.where("smoker is null").count()
    assert insurance.fit_charges(typed).stages[-1].summary.numInstances == holders.dropna().count()
