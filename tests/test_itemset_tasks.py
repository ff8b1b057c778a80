"""How baskets are dealt to the tasks of the itemset search."""

from __future__ import annotations

from tabmine.operators import baskets as B


def test_search_gets_only_frequent_items_in_bounded_parts(spark, monkeypatch):
    rows = [(["a", "b", f"rare{i}"],) for i in range(60)] + [(["a"],)] * 30 + [([],)] * 10 + [(None,)]
    seen = []
    fit = B.FPGrowth.fit
    monkeypatch.setattr(B.FPGrowth, "fit", lambda self, df: seen.append(df) or fit(self, df))
    monkeypatch.setattr(B, "BASKETS_PER_TASK", 5)
    found = B.mine_itemsets(spark.createDataFrame(rows, "items array<string>").coalesce(1), 0.5)
    assert sorted((r.items, r.freq) for r in found.collect()) == [(["a"], 90), (["a", "b"], 60), (["b"], 60)]
    assert seen[0].rdd.getNumPartitions() == 20
    assert sorted(len(r.items) for r in seen[0].collect()) == [0] * 10 + [1] * 30 + [2] * 60
