"""Basket building, itemset mining and rules, checked against DuckDB and brute force."""

from __future__ import annotations

import itertools

import pytest

from tabmine.operators import baskets as B
from tabmine.plans import grocery as G
from tests.oracle import assert_same, duck


def _brute_itemsets(baskets: list[frozenset], min_support: float) -> dict[frozenset, int]:
    """Exact depth-first enumeration of all frequent itemsets over basket-id sets."""
    need = min_support * len(baskets)
    tids: dict[str, set[int]] = {}
    for i, b in enumerate(baskets):
        for item in b:
            tids.setdefault(item, set()).add(i)
    out: dict[frozenset, int] = {}

    def grow(prefix: tuple, tail: list[tuple[str, set[int]]]) -> None:
        for k, (item, ids) in enumerate(tail):
            s = prefix + (item,)
            out[frozenset(s)] = len(ids)
            nxt = [(o, ids & other) for o, other in tail[k + 1:]]
            grow(s, [(o, t) for o, t in nxt if len(t) >= need])

    grow((), sorted((i, t) for i, t in tids.items() if len(t) >= need))
    return out


def _python_baskets(data_dir: str, tables: tuple[str, ...]) -> list[frozenset]:
    union = " UNION ALL ".join(f"SELECT order_id, product_id FROM {t}" for t in tables)
    got = duck(data_dir, f"""
        SELECT l.order_id, list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL)
        FROM ({union}) l JOIN products p ON l.product_id = p.product_id GROUP BY l.order_id""")
    return [frozenset(items or []) for _, items in got]


def test_order_baskets_match_sql(spark, sf001):
    assert_same(G.order_baskets(spark, sf001), sf001, G.ORDER_BASKETS_SQL)


def test_odd_baskets_match_sql(spark, odd_dir):
    assert_same(G.order_baskets(spark, odd_dir), odd_dir, G.ORDER_BASKETS_SQL)


def test_reorders_match_sql(spark, odd_dir):
    assert_same(G.reorders_per_product(spark, odd_dir), odd_dir, G.REORDERS_PER_PRODUCT_SQL)


def test_item_lists_match_sql(spark, odd_dir):
    assert_same(G.order_item_lists(spark, odd_dir), odd_dir, G.ORDER_ITEM_LISTS_SQL)


def test_train_line_names_match_sql(spark, odd_dir):
    assert_same(G.train_line_names(spark, odd_dir), odd_dir, G.TRAIN_LINE_NAMES_SQL)


def test_baskets_with_item_match_sql(spark, sf001):
    assert_same(G.baskets_with_item(spark, sf001), sf001, G.BASKETS_WITH_TOTE_BAG_SQL)


def test_top_itemsets_match_sql(spark, sf001):
    assert_same(G.grocery_top_itemsets(spark, sf001), sf001, G.GROCERY_TOP_ITEMSETS_SQL)


def test_rules_match_brute_force(spark, sf0001):
    baskets = _python_baskets(sf0001, G.ALL_LINES)
    n = len(baskets)
    sets = _brute_itemsets(baskets, 0.01)
    rules = []
    for s, f in sets.items():
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            conf = f / sets[a]
            if conf >= 0.125:
                rules.append((sorted(a), c, conf, conf / (sets[frozenset([c])] / n), f / n, f))
    rules.sort(key=lambda r: (-r[2], -r[5], r[0], r[1]))
    got = G.grocery_basket_rules(spark, sf0001).orderBy("rank").collect()
    want = rules[:10]
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    for g, w in zip(got, want):
        assert (g.antecedent, g.consequent) == (w[0], w[1])
        assert g.confidence == pytest.approx(w[2]) and g.lift == pytest.approx(w[3])
        assert g.support == pytest.approx(w[4])
    run = G.shared_analysis(spark, sf0001, G.ALL_LINES, 0.01, 0.125)
    assert run.rules.count() == len(rules)
    assert run.itemsets.count() == len(sets)


def test_recent_triples_and_rules_match_brute_force(spark, sf001):
    baskets = _python_baskets(sf001, G.RECENT_LINES)
    sets = _brute_itemsets(baskets, 0.001)
    triples = sorted(((sorted(s), f) for s, f in sets.items() if len(s) >= 3),
                     key=lambda t: (-t[1], len(t[0]), t[0]))[:5]
    got = G.train_basket_triples(spark, sf001).orderBy("rank").collect()
    assert [(r.items, r.frequency) for r in got] == triples
    rules = []
    for s, f in sets.items():
        for c in s if len(s) >= 2 else ():
            conf = f / sets[s - {c}]
            if conf >= 0.2:
                rules.append((sorted(s - {c}), c, conf, f))
    rules.sort(key=lambda r: (-r[2], -r[3], r[0], r[1]))
    got = G.train_basket_rules(spark, sf001).orderBy("rank").collect()
    assert [(r.antecedent, r.consequent) for r in got] == [(r[0], r[1]) for r in rules[:5]]


def test_completion_matches_brute_force(spark, sf0001):
    run = G.shared_analysis(spark, sf0001, G.ALL_LINES, 0.01, 0.125)
    rules = [(frozenset(r.antecedent), r.consequent) for r in run.rules.collect()]
    recent = duck(sf0001, """
        SELECT l.order_id, list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL)
        FROM order_lines_train l JOIN products p ON l.product_id = p.product_id GROUP BY l.order_id""")
    want = {}
    for oid, items in recent:
        held = frozenset(items or [])
        want[oid] = sorted({c for a, c in rules if a <= held} - held)
    got = {r.order_id: r.suggestions for r in G.basket_completion(spark, sf0001).collect()}
    assert got == want


def test_lift_rules_match_brute_force(spark, sf001):
    baskets = _python_baskets(sf001, G.RECENT_LINES)
    n = len(baskets)
    # A lower support than the job's keeps this check from passing on an empty result.
    for support, conf, lift in [(0.1, 1.0, 3.0), (0.02, 0.5, 1.5)]:
        sets = _brute_itemsets(baskets, support)
        want = set()
        for s, f in sets.items():
            if len(s) < 2:
                continue
            for r in range(1, len(s)):
                for a in itertools.combinations(sorted(s), r):
                    a = frozenset(a)
                    c = s - a
                    cf = f / sets[a]
                    lf = cf / (sets[c] / n)
                    if cf >= conf and lf >= lift:
                        want.add((tuple(sorted(a)), tuple(sorted(c))))
        got = G.apriori_lift_rules(spark, sf001, min_support=support, min_confidence=conf, min_lift=lift)
        assert {(tuple(r.antecedent), tuple(r.consequent)) for r in got.collect()} == want
        if support < 0.1:
            assert want


def test_hand_checked_itemsets_rules_and_completion(spark):
    rows = [(i, list(s)) for i, s in enumerate(["abc", "ab", "ac", "bc", "abc", "d"])]
    baskets = spark.createDataFrame(rows, "order_id long, items array<string>")
    sets = {tuple(r.items): r.freq for r in B.mine_itemsets(baskets, 0.3).collect()}
    assert sets == {("a",): 4, ("b",): 4, ("c",): 4, ("a", "b"): 3, ("a", "c"): 3, ("b", "c"): 3,
                    ("a", "b", "c"): 2}
    itemsets = B.mine_itemsets(baskets, 0.3)
    rules = B.single_consequent_rules(itemsets, 6, 0.7).collect()
    assert len(rules) == 6
    for r in rules:
        assert len(r.antecedent) == 1
        assert (r.confidence, r.lift, r.support) == pytest.approx((0.75, 1.125, 0.5))
    probe = spark.createDataFrame([(1, ["a"]), (2, ["z"]), (3, None), (4, ["a", "b", "c"])],
                                  "order_id long, items array<string>")
    rule_df = B.single_consequent_rules(itemsets, 6, 0.7)
    got = {r.order_id: r.suggestions for r in B.complete_baskets(rule_df, probe).collect()}
    assert got == {1: ["b", "c"], 2: [], 3: [], 4: []}


def test_rules_of_a_set_with_25_items(spark):
    items = [f"i{j:02}" for j in range(25)]
    # Only the sets that matter: the whole, those with one item less, and single items.
    rows = [(items, 5)] + [([x for x in items if x != y], 5) for y in items] + [([x], 10) for x in items]
    sets = spark.createDataFrame(rows, "items array<string>, freq long")
    got = B.multi_item_rules(sets, 20, 1.0, 1.0, min_size=25).collect()
    assert sorted(r.consequent[0] for r in got) == items
    assert all(len(r.antecedent) == 24 and r.lift == 2.0 for r in got)


def test_repeated_lines_and_null_names_in_baskets(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, 0), (1, 10, 1, 0), (1, 11, 2, 1), (2, 12, 1, None), (2, None, 2, 0), (3, 99, 1, 0)],
        "order_id long, product_id long, add_to_cart_order int, reordered int")
    catalog = spark.createDataFrame([(10, "b"), (11, "a"), (12, None)], "product_id long, product_name string")
    got = {r.order_id: (r.items, r.n_items) for r in B.build_baskets(lines, catalog).collect()}
    assert got == {1: (["a", "b"], 2), 2: ([], 0)}
    lists = {r.order_id: (r.items, r.n_lines) for r in B.ordered_item_lists(lines, catalog).collect()}
    assert lists == {1: (["b", "b", "a"], 3), 2: ([], 1)}


def test_mining_keeps_every_subset_at_a_count_of_one(spark):
    baskets = spark.createDataFrame([(1, list("abcd")), (2, ["a"])], "order_id long, items array<string>")
    assert B.mine_itemsets(baskets, 0.1).count() == 15


def test_empty_inputs_give_empty_results(spark):
    empty = spark.createDataFrame([], "order_id long, items array<string>")
    sets = B.mine_itemsets(empty, 0.1)
    assert sets.count() == 0
    rules = B.single_consequent_rules(sets, 0, 0.5)
    assert rules.count() == 0 and B.top_rules(rules, 5).count() == 0
    probe = spark.createDataFrame([(1, ["a"]), (2, [])], "order_id long, items array<string>")
    got = {r.order_id: r.suggestions for r in B.complete_baskets(rules, probe).collect()}
    assert got == {1: [], 2: []}


def test_analysis_report_counts(spark, odd_dir):
    got = {r.metric: r.value for r in G.basket_analysis_report(spark, odd_dir).collect()}
    want = dict(duck(odd_dir, G.BASKET_ANALYSIS_LINES_SQL))
    assert got["lines"] == want["lines"] and got["lines_without_product"] == want["lines_without_product"]
    assert got["baskets"] == G.order_baskets(spark, odd_dir).count()


def test_pair_lift_hand_case(spark):
    rows = [(1, ["a", "b"]), (2, ["a", "b", "c"]), (3, ["a"]), (4, [])]
    got = B.pair_lift(spark.createDataFrame(rows, "order_id long, items array<string>"), 0.5).collect()
    assert [(r.product_a, r.product_b, r.freq, r.support) for r in got] == [("a", "b", 2, 0.5)]
    assert got[0].lift == pytest.approx(0.5 / (0.75 * 0.5))
