"""Periods, keywords, topic traffic, item sequences and model selection against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmine.operators.baskets import build_sequences, frequent_sequences
from tabmine.operators.sequences import state_periods
from tabmine.operators.text import group_keywords
from tabmine.plans import films, occupancy
from tabmine.sources.tables import load_table
from tabmine.streaming import traffic
from tests.oracle import assert_same


def test_periods_match_sql(spark, odd_dir, sf0001):
    for folder in (odd_dir, sf0001):
        assert_same(occupancy.occupied_periods(spark, folder), folder, occupancy.OCCUPIED_PERIODS_SQL)


def test_periods_across_days_and_months(spark):
    rng = np.random.default_rng(5)
    rows = []
    for key in ("a", None, "c"):
        at = datetime(2023, 12, 28)
        for _ in range(400):
            at += timedelta(hours=int(rng.integers(1, 90)))
            rows.append((key, at, bool(rng.random() < (0.9 if key == "a" else 0.5)), int(rng.integers(1, 4))))
    want, last = [], None
    for key, at, on, n in rows:
        if on and last == (key, True):
            want[-1] = (*want[-1][:2], at, want[-1][3] + n)
        elif on:
            want.append((key, at, at, n))
        last = key, on
    table = spark.createDataFrame(rows, "room string, at timestamp_ntz, used boolean, n int").repartition(5)
    assert Counter(map(tuple, state_periods(table, "room", "at", "used", "n").collect())) == Counter(want)
    assert state_periods(table.where("false"), "room", "at", "used", "n").count() == 0


def test_keywords_of_groups(spark):
    texts = [("x", "Sun sun SEA the the"), ("x", "sea  the rain"), ("y", "rain the Rain snow"), ("y", "the\tfog sun"), (None, "snow"),
             ("X", "the sea"), ("y", None), ("z", "")]
    counts = defaultdict(Counter)
    for group, text in texts:
        if group and text:
            counts[group].update(text.lower().split())
    whole = sum(counts.values(), Counter())
    want = {}
    for group, words in counts.items():
        c = sum(words.values())
        d, ranked = sum(whole.values()) - c, []
        for word, a in words.items():
            b = whole[word] - a
            if a * d > b * c:
                e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
                ranked.append((-round(2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), 6), word, a))
        want |= {(group, i): (w, a, pytest.approx(-k, abs=2e-6)) for i, (k, w, a) in enumerate(sorted(ranked)[:2], 1)}
    table = spark.createDataFrame(texts, "country string, text string")
    got = {(r.country, r["rank"]): (r.word, r.occurrences, r.keyness) for r in group_keywords(table, "text", "country", 2).collect()}
    assert got == want
    assert group_keywords(table.where("country = 'x'"), "text", "country").count() == 0
    assert group_keywords(table.where("false"), "text", "country").count() == 0


def test_late_messages_correct_their_hour(spark, scratch):
    def arrive(name, *messages):
        rows = [("t", p, i, datetime.fromisoformat(at), None, v) for i, (p, at, v) in enumerate(messages)]
        spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp_ntz, key binary, value binary"
                              ).write.mode("errorifexists").parquet(f"{scratch}/in/{name}")
        traffic.count_traffic(spark, "parquet", {"recursiveFileLookup": "true"}, f"{scratch}/work", path=f"{scratch}/in")
        return {(r.partition, r.hour.isoformat()): (r.messages, r.rejected) for r in traffic.current_traffic(spark, f"{scratch}/work").collect()}

    # Made-up messages; one isn't JSON.
    one = arrive("one", (0, "2021-10-31 01:59:59.999999", b'{"number": 1}'), (1, "2021-10-31 02:00:00", b"oops"))
    assert one == {(0, "2021-10-31T01:00:00"): (1, 0), (1, "2021-10-31T02:00:00"): (1, 1)}
    two = arrive("two", (0, "2021-10-31 03:10:00", b'{"number": 2}'), (0, "2021-10-31 01:00:00", None))
    assert two == one | {(0, "2021-10-31T01:00:00"): (2, 1), (0, "2021-10-31T03:00:00"): (1, 0)}


def test_sequences_match_all_orders(spark):
    rng = np.random.default_rng(2)
    names = {1: "a", 2: "b", 3: "c", 4: "d", 5: "a", 6: None}
    lines = [(o, int(p), int(i)) for o in range(120) for i, p in enumerate(np.sort(rng.integers(1, 8, 6)) if o % 2 else rng.integers(1, 8, 6))]
    lines += [(o, 4, 0) for o in range(0, 120, 7)] + [(500, 6, 1)]
    carts = defaultdict(dict)
    for order, product, place in lines:
        if product in names:
            cart = carts[order]
            if names[product]:
                cart[names[product]] = min(place, cart.get(names[product], place))
    want = {}
    for size in (2, 3, 4):
        for s in permutations("abcd", size):
            held = [c for c in carts.values() if c.keys() >= set(s)]
            freq = sum(all(c[x] < c[y] for x, y in zip(s, s[1:])) for c in held)
            if freq * 10 >= len(carts):
                want[s] = (freq, pytest.approx(freq / len(carts)), pytest.approx(freq / len(held)))
    products = spark.createDataFrame(list(names.items()), "product_id long, product_name string")
    steps = build_sequences(spark.createDataFrame(lines, "order_id long, product_id long, add_to_cart_order int"), products)
    assert steps.count() == len(carts) and len(want) > 5
    got = {tuple(r.sequence): (r.freq, r.support, r.order_share) for r in frequent_sequences(steps, 0.1).collect()}
    assert got == want
    assert frequent_sequences(steps.where("false"), 0.1).count() == 0


def test_model_selection(spark, sf0001):
    found = films.select_rating_model(spark, sf0001, settings=((2, 0.01), (2, 0.5)))
    rows = found.comparison.collect()
    best = min(rows, key=lambda r: r.rmse)
    assert [r.chosen for r in rows] == [r == best for r in rows] and found.model.rank == 2
    assert all(r.rmse == pytest.approx(np.mean(r.fold_rmse)) and len(r.fold_rmse) == 3 for r in rows)
    spread = load_table(spark, sf0001, "film_ratings").agg(F.stddev_pop("rating")).first()[0]
    assert best.rmse < 2 * spread
