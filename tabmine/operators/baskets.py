"""Basket building, frequent itemsets, association rules and basket completion.

Itemsets are mined once with Spark's parallel FP-Growth and stored; every rule
table is then derived from the stored itemsets with joins, so a model is never
refitted to get a second view of it.  Support counts follow one convention
throughout: with ``N`` baskets (empty ones included, null ones not), an itemset
``S`` is frequent when ``freq(S) >= min_support * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabmine.plans.store import materialize

#: Marks of one item in one basket that a task holds at a time.
_CELLS = 1 << 24
#: Baskets that a task of the itemset search holds.
BASKETS_PER_TASK = 500_000


def build_baskets(lines: DataFrame, catalog: DataFrame, basket: str = "order_id",
                  key: str = "product_id", item: str = "product_name") -> DataFrame:
    """One row per basket: the sorted distinct non-null item names of its lines.

    Lines join the catalogue on ``key`` (inner), so null and unknown keys drop
    out.  A basket whose joined items are all null gets an empty array.
    The join lets the planner pick a broadcast of the catalogue when its size
    is under the broadcast threshold, and a shuffle join otherwise.
    """
    joined = lines.select(basket, key).join(catalog.select(key, item), on=key, how="inner")
    return (
        joined.groupBy(basket)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
        .withColumn("n_items", F.size("items"))
    )


def ordered_item_lists(lines: DataFrame, catalog: DataFrame, basket: str = "order_id",
                       key: str = "product_id", item: str = "product_name",
                       position: str = "add_to_cart_order") -> DataFrame:
    """One row per basket: item names in cart order, repeats kept, null names left out."""
    joined = lines.select(basket, key, position).join(catalog.select(key, item), on=key, how="inner")
    entries = F.collect_list(F.struct(F.col(position).alias("pos"), F.col(item).alias("name")))
    ordered = F.array_sort(entries)
    return joined.groupBy(basket).agg(
        F.filter(F.transform(ordered, lambda e: e["name"]), lambda x: x.isNotNull()).alias("items"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def mine_itemsets(baskets: DataFrame, min_support: float, items: str = "items",
                  num_partitions: int | None = None) -> DataFrame:
    """All frequent itemsets as ``(items sorted ascending, freq)``.

    Uses Spark's parallel FP-Growth: frequent single items are counted with a
    map-side combined shuffle, then each basket is cut into conditional
    transactions that are grouped per item partition, so no basket and no hot
    item is ever gathered into one task.  Baskets must hold distinct items.

    FP-Growth keeps all baskets and reads them several times, so they are first cut down to their frequent items and dealt to
    tasks of at most about ``BASKETS_PER_TASK``, however few files they are stored in.
    """
    filled = baskets.select(items).where(F.col(items).isNotNull())
    n = filled.count()
    least = math.ceil(min_support * n)
    singles = filled.select(F.explode(items).alias("item")).groupBy("item").count().where(F.col("count") >= least)
    frequent = [r[0] for r in singles.select("item").collect()]
    if not num_partitions:
        # Spread the conditional FP-trees over the shuffle width, not the
        # (possibly tiny) number of input files.
        num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    kept = filled.select(F.filter(items, lambda x: x.isin(frequent)).alias(items))
    kept = kept.repartition(max(num_partitions, -(-n // BASKETS_PER_TASK)))
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=1.0).setNumPartitions(num_partitions)
    return fp.fit(kept).freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long"))


def basket_count(baskets: DataFrame, items: str = "items") -> int:
    """``N`` for support: baskets with a non-null item array, empty ones included."""
    return baskets.where(F.col(items).isNotNull()).count()


def single_consequent_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules ``A -> c`` with one consequent item, from a stored frequent-itemset table.

    Every ``S`` with two or more items yields ``|S|`` candidates ``S - {c} -> c``;
    the antecedent's and the consequent's frequencies come from equi-joins on
    the itemset table (every subset of a frequent set is frequent).
    """
    sets = itemsets.select("items", "freq")
    candidates = (
        sets.where(F.size("items") >= 2)
        .select(F.col("items").alias("whole"), F.col("freq").alias("freq_whole"),
                F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("whole", F.col("consequent")))
    )
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_cons"))
    rules = candidates.join(ante, "antecedent").join(singles, "consequent")
    confidence = F.col("freq_whole") / F.col("freq_ante")
    n = F.lit(float(n_baskets))
    return (
        rules.withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(min_confidence))
        .select(
            "antecedent", "consequent", "confidence",
            (F.col("confidence") / (F.col("freq_cons") / n)).alias("lift"),
            (F.col("freq_whole") / n).alias("support"),
            F.col("freq_whole").alias("freq"),
        )
    )


def multi_item_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float,
                     min_lift: float, min_size: int = 2) -> DataFrame:
    """Rules ``A -> C`` where both sides may hold several items (Agrawal and Srikant).

    Consequents of an itemset grow one item at a time.  Moving an item from the
    antecedent to the consequent never raises the confidence, so a consequent is tried
    only as an extension of one that met the threshold, and an itemset costs as
    many candidates as it has confident rules, not all its subsets.  Thresholds are inclusive.
    """
    sets = materialize(itemsets.sparkSession, itemsets.select("items", "freq"), "rule-itemsets")
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    confidence = F.col("freq_whole") / F.col("freq_ante")

    def confident(candidates: DataFrame) -> DataFrame:
        split = candidates.withColumn("antecedent", F.array_except("whole", "consequent"))
        return materialize(itemsets.sparkSession, split.join(ante, "antecedent").where(
            confidence >= F.lit(min_confidence)), "rule-candidates")

    whole = sets.where(F.size("items") >= max(min_size, 2)).select(
        F.col("items").alias("whole"), F.col("freq").alias("freq_whole"))
    level = confident(whole.withColumn("consequent", F.explode(F.transform("whole", lambda x: F.array(x)))))
    levels = [level]
    while level.limit(1).count():
        # Each larger consequent is reached once, by adding an item behind its last one.
        more = F.filter("antecedent", lambda x: x > F.element_at("consequent", -1))
        longer = level.where(F.size("antecedent") > 1).select(
            "whole", "freq_whole", "consequent", F.explode(more).alias("item"))
        level = confident(longer.select("whole", "freq_whole", F.array_append("consequent", F.col("item")).alias("consequent")))
        levels.append(level)
    cons = sets.select(F.col("items").alias("consequent"), F.col("freq").alias("freq_cons"))
    rules = reduce(DataFrame.unionByName, levels).join(cons, "consequent")
    n = F.lit(float(n_baskets))
    lift = confidence / (F.col("freq_cons") / n)
    return (rules.select("antecedent", "consequent", (F.col("freq_whole") / n).alias("support"),
                         confidence.alias("confidence"), lift.alias("lift"))
            .where(F.col("lift") >= F.lit(min_lift)))


def pair_lift(baskets: DataFrame, min_support: float, basket: str = "order_id", items: str = "items") -> DataFrame:
    """Every frequent pair of items with its lift: ``product_a, product_b, freq, support, lift``.

    Only items that are frequent by themselves are paired, within their basket.
    """
    n = basket_count(baskets, items)
    singles = (baskets.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
               .where(F.col("freq") >= F.lit(min_support * n)))
    singles = materialize(baskets.sparkSession, singles, "frequent-items")
    kept = (baskets.select(basket, F.explode(items).alias("item"))
            .join(singles, "item").groupBy(basket).agg(F.sort_array(F.collect_list("item")).alias("kept")))
    pairs = (kept.select("kept", F.posexplode("kept").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("kept", F.col("at") + 2, F.size("kept"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("freq"))
             .where(F.col("freq") >= F.lit(min_support * n)))
    sides = [singles.select(F.col("item").alias(f"product_{s}"), F.col("freq").alias(f"freq_{s}")) for s in "ab"]
    support = F.col("freq") / F.lit(float(n))
    lift = support / (F.col("freq_a") / F.lit(float(n)) * (F.col("freq_b") / F.lit(float(n))))
    return (pairs.join(sides[0], "product_a").join(sides[1], "product_b")
            .select("product_a", "product_b", "freq", support.alias("support"), lift.alias("lift")))


def top_itemsets(itemsets: DataFrame, k: int, min_size: int = 1, freq_name: str = "freq") -> DataFrame:
    """The ``k`` most frequent itemsets with at least ``min_size`` items, ranked 1..k.

    Ties go to fewer items, then to the items compared element-wise.
    ``orderBy().limit()`` plans as a per-partition top-k merge, not a full sort.
    """
    order = [F.col("freq").desc(), F.size("items").asc(), F.col("items").asc()]
    top = itemsets.where(F.size("items") >= min_size).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "items", F.col("freq").alias(freq_name),
    )


def top_rules(rules: DataFrame, k: int, columns: list[str] | None = None) -> DataFrame:
    """The ``k`` most confident rules, ties by higher support, then antecedent, then consequent."""
    order = [F.col("confidence").desc(), F.col("freq").desc(),
             F.col("antecedent").asc(), F.col("consequent").asc()]
    top = rules.orderBy(*order).limit(k)
    cols = columns or ["antecedent", "consequent", "confidence", "lift", "support"]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def count_itemsets(baskets: DataFrame, sets: DataFrame, items: str = "items", block_sets: int = 100_000) -> DataFrame:
    """How many baskets hold each of the given itemsets whole: ``items, baskets``.

    ``sets`` has distinct, sorted, non-empty arrays ``items``.  They are walked as a prefix tree: every node marks the baskets that
    hold its path, and its children look only among these, so shared beginnings are matched once.  Each task sums its own
    counts.  Beyond ``block_sets`` itemsets, the baskets are read once per block.
    """
    spark = baskets.sparkSession
    blocks = max(1, -(-sets.count() // block_sets))
    found = None
    for block in range(blocks):
        part = sets.where(F.pmod(F.xxhash64("items"), F.lit(blocks)) == block).select("items").toArrow()["items"].to_pylist()
        part = sorted(part)
        named = spark.createDataFrame(list(enumerate(part)), "place int, items array<string>")
        counts = baskets.select(F.col(items).alias("items")).mapInArrow(_tree_counter(part), "place int, n long")
        counted = named.join(counts.groupBy("place").agg(F.sum("n").alias("n")), "place", "left")
        counted = counted.select("items", F.coalesce("n", F.lit(0)).alias("baskets"))
        found = counted if found is None else found.unionByName(counted)
    return found


def _tree_counter(sets: list[list[str]]):
    """A task's work in :func:`count_itemsets`; ``sets`` in order, so that each follows the path it shares with the last one."""
    names = sorted({item for items in sets for item in items})
    number = {name: i for i, name in enumerate(names)}
    paths = [[number[item] for item in items] for items in sets]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(paths), np.int64)
        step = max(1, _CELLS // max(1, len(names)))
        known = pa.array(names, pa.string())
        for batch in batches:
            for part in (batch["items"].slice(low, step) for low in range(0, batch.num_rows, step)):
                row = np.repeat(np.arange(len(part)), pc.fill_null(part.value_lengths(), 0).to_numpy(zero_copy_only=False))
                item = pc.fill_null(pc.index_in(part.flatten(), known), -1).to_numpy(zero_copy_only=False)
                holds = np.zeros((len(names), len(part)), bool)
                holds[item[item >= 0], row[item >= 0]] = True
                path: list[int] = []
                marks = [np.ones(len(part), bool)]
                for place, items in enumerate(paths):
                    same = next((i for i, (a, b) in enumerate(zip(path, items)) if a != b), min(len(path), len(items)))
                    del marks[same + 1:]
                    for each in items[same:]:
                        marks.append(marks[-1] & holds[each])
                    path = items
                    total[place] += np.count_nonzero(marks[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(paths)), pa.int32()), pa.array(total)], ["place", "n"])

    return count


def rule_confidence(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Each rule with ``recent_baskets``, those of ``baskets`` that hold its antecedent, and the share of these that hold the consequent.

    ``rules`` has ``antecedent`` (sorted), ``consequent`` and ``confidence``; all of them stay, and the share is null without baskets.
    """
    whole = F.array_sort(F.array_append("antecedent", F.col("consequent")))
    rules = materialize(baskets.sparkSession, rules.select("antecedent", "consequent", "confidence", whole.alias("whole")), "checked-rules")
    sets = rules.select(F.explode(F.array("antecedent", "whole")).alias("items")).distinct()
    counts = materialize(baskets.sparkSession, count_itemsets(baskets, sets), "itemset-counts")
    held, kept = (counts.select(F.col("items").alias(side), F.col("baskets").alias(f"{side}_n")) for side in ("antecedent", "whole"))
    return rules.join(held, "antecedent").join(kept, "whole").select(
        "antecedent", "consequent", "confidence", F.col("antecedent_n").alias("recent_baskets"),
        F.when(F.col("antecedent_n") > 0, F.col("whole_n") / F.col("antecedent_n")).alias("recent_confidence"))


def complete_baskets(rules: DataFrame, baskets: DataFrame, basket: str = "order_id",
                     items: str = "items",
                     item_freq: DataFrame | None = None) -> DataFrame:
    """For every basket, the consequents of all rules whose antecedent it holds, minus its items.

    Rules are matched by a join instead of being collected into the driver.
    Each rule is keyed on the rarest item of its antecedent (by ``item_freq``,
    ``(item, freq)``; counted from ``baskets`` when not given), so a basket
    meets a rule only through that item and an item held by half of all
    baskets keys only the rules made of such items.  The candidate is then
    confirmed by checking the whole antecedent against the basket's items in
    place.  The planner chooses the join by the size of the rule side.  Baskets that fire no rule get an
    empty array.
    """
    if item_freq is None:
        item_freq = baskets.select(F.explode(items).alias("item")).groupBy("item").agg(
            F.count(F.lit(1)).alias("freq"))
    entries = rules.select("antecedent", "consequent", F.explode("antecedent").alias("item"))
    weighted = entries.join(item_freq.select("item", "freq"), "item", "left")
    keyed = weighted.groupBy("antecedent", "consequent").agg(
        F.min_by("item", F.struct(F.coalesce("freq", F.lit(0)), F.col("item"))).alias("key_item"))
    # Only the ids of baskets that hold a key item are joined; their arrays are attached afterwards.
    held = baskets.select(basket, F.explode(items).alias("key_item")).join(keyed, "key_item")
    fired = (
        held.join(baskets.select(basket, items), basket)
        .where(F.forall("antecedent", lambda x: F.array_contains(F.col(items), x)))
        .groupBy(basket)
        .agg(F.collect_set("consequent").alias("fired"))
    )
    return (
        baskets.select(basket, items)
        .join(fired, basket, "left")
        .select(
            basket,
            F.sort_array(F.array_except(F.coalesce("fired", F.array().cast("array<string>")),
                                        F.coalesce(F.col(items), F.array().cast("array<string>"))))
            .alias("suggestions"),
        )
    )


def baskets_containing(baskets: DataFrame, item: str, items: str = "items") -> DataFrame:
    """Baskets whose item array holds ``item`` exactly; the arrays pass through."""
    return baskets.where(F.array_contains(items, F.lit(item)))


def build_sequences(lines: DataFrame, catalog: DataFrame, basket: str = "order_id", key: str = "product_id",
                    item: str = "product_name", position: str = "add_to_cart_order") -> DataFrame:
    """Per basket, its item names by their first position: ``steps``, an array of the names that share a position each.

    Baskets are those of :func:`build_baskets`, empty ones included.
    """
    named = lines.select(basket, key, position).join(catalog.select(key, item), key).repartition(basket)
    places = named.groupBy(basket, item).agg(F.min(position).alias("__place"))
    steps = places.groupBy(basket, "__place").agg(F.collect_list(item).alias("names"))
    ordered = F.array_sort(F.collect_list(F.when(F.size("names") > 0, F.struct("__place", "names"))))
    return steps.groupBy(basket).agg(F.transform(ordered, lambda s: s["names"]).alias("steps"))


def frequent_sequences(sequences: DataFrame, min_support: float) -> DataFrame:
    """All orders of two or more items that enough baskets follow: ``sequence, freq, support, order_share``.

    A basket follows a sequence if it holds its items at rising positions, with others between them or not.
    ``order_share`` is the share of these baskets among those that hold the items in any order.  Spark's PrefixSpan extends
    frequent beginnings over all baskets and goes on within a task only where few baskets are left.
    """
    spark = sequences.sparkSession
    filled = sequences.where(F.size("steps") > 0).select("steps")
    n, n_filled = sequences.count(), filled.count()
    least = max(1, -int(-Fraction(str(min_support)) * n // 1))
    if least > n_filled:
        return spark.createDataFrame([], "sequence array<string>, freq long, support double, order_share double")
    # Half a basket below the least count, so that rounding can't move it.
    miner = PrefixSpan(minSupport=(least - 0.5) / n_filled, maxPatternLength=1_000, sequenceCol="steps")
    found = miner.findFrequentSequentialPatterns(filled).where(
        (F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1))
    found = materialize(spark, found.select(F.flatten("sequence").alias("sequence"), F.col("freq").cast("long")), "sequences")
    held = count_itemsets(filled.select(F.flatten("steps").alias("items")),
                          found.select(F.sort_array("sequence").alias("items")).distinct())
    return found.join(held, F.sort_array("sequence") == F.col("items")).select(
        "sequence", "freq", (F.col("freq") / n).alias("support"), (F.col("freq") / F.col("baskets")).alias("order_share"))
