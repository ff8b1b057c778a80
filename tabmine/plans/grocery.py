"""Grocery basket jobs: baskets, frequent itemsets, association rules, completion.

The main job, :func:`basket_analysis`, reads both order-line tables and the
product catalogue with declared schemas, appends the line tables (repeats
kept), joins them to the catalogue, writes one basket per order, mines all
frequent itemsets once and writes them together with all one-consequent
rules.  Every report below is a cheap query over those stored tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.scalar import split_whitespace
from tabmine.operators import baskets as B
from tabmine.operators.relational import union_all
from tabmine.sources.files import read_lines, write_wide_baskets
from tabmine.plans.store import materialize, shared
from tabmine.sources.tables import load_table

ALL_LINES = ("order_lines_prior", "order_lines_train")
EARLIER_LINES = ("order_lines_prior",)
RECENT_LINES = ("order_lines_train",)


def load_lines(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ALL_LINES) -> DataFrame:
    """Order lines of the given tables appended by position, repeated lines kept."""
    return union_all(*[load_table(spark, data_dir, t) for t in tables])


@dataclass
class BasketAnalysis:
    """Stored outputs of one mining run."""

    baskets: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    n_baskets: int
    unmatched_lines: DataFrame
    min_support: float
    min_confidence: float

    @property
    def lines_without_product(self) -> int:
        """Lines whose product id is null or missing from the catalogue (one anti-join pass, on demand)."""
        return self.unmatched_lines.count()

    def top_itemsets(self, k: int = 10, min_size: int = 1, freq_name: str = "freq") -> DataFrame:
        return B.top_itemsets(self.itemsets, k, min_size, freq_name)

    def top_rules(self, k: int = 10, columns: list[str] | None = None) -> DataFrame:
        return B.top_rules(self.rules, k, columns)


def basket_analysis(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ALL_LINES,
                    min_support: float = 0.01, min_confidence: float = 0.125) -> BasketAnalysis:
    """Build baskets from ``tables``, mine itemsets at ``min_support``, derive rules.

    Baskets, itemsets and rules are each written once and read back, so the
    FP-Growth run is not repeated by later reports.
    """
    lines = load_lines(spark, data_dir, tables)
    products = load_table(spark, data_dir, "products")
    unmatched = lines.join(products.select("product_id"), "product_id", "left_anti")
    baskets = materialize(spark, B.build_baskets(lines, products), "baskets")
    n = B.basket_count(baskets)
    itemsets = materialize(spark, B.mine_itemsets(baskets, min_support), "itemsets")
    rules = materialize(spark, B.single_consequent_rules(itemsets, n, min_confidence), "rules")
    return BasketAnalysis(baskets, itemsets, rules, n, unmatched, min_support, min_confidence)


def shared_analysis(spark: SparkSession, data_dir: str, tables: tuple[str, ...],
                    min_support: float, min_confidence: float) -> BasketAnalysis:
    """The stored mining run for these tables and thresholds, computed once per session."""
    key = ("baskets", data_dir, tables, min_support, min_confidence)
    return shared(spark, key, lambda: basket_analysis(spark, data_dir, tables, min_support, min_confidence))


# ---------------------------------------------------------------- jobs

def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored basket of distinct product names per order of both line tables."""
    lines = load_lines(spark, data_dir)
    products = load_table(spark, data_dir, "products")
    return materialize(spark, B.build_baskets(lines, products), "order_baskets")


def cart_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sequences in which at least ``min_support`` of all carts are filled, and how firm their order is."""
    carts = B.build_sequences(load_lines(spark, data_dir), load_table(spark, data_dir, "products"))
    return B.frequent_sequences(materialize(spark, carts, "cart_steps"), min_support)


def grocery_basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                         min_confidence: float = 0.125, k: int = 10) -> DataFrame:
    """The ``k`` most confident one-consequent rules over all grocery orders."""
    run = shared_analysis(spark, data_dir, ALL_LINES, min_support, min_confidence)
    return run.top_rules(k)


def grocery_top_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                         k: int = 10) -> DataFrame:
    """The ``k`` most frequent product-name itemsets over all grocery orders."""
    run = shared_analysis(spark, data_dir, ALL_LINES, min_support, 0.125)
    return run.top_itemsets(k)


def train_basket_triples(spark: SparkSession, data_dir: str, min_support: float = 0.001,
                         k: int = 5) -> DataFrame:
    """The ``k`` most frequent itemsets of three or more names among the recent orders."""
    run = shared_analysis(spark, data_dir, RECENT_LINES, min_support, 0.2)
    return run.top_itemsets(k, min_size=3, freq_name="frequency")


def train_basket_rules(spark: SparkSession, data_dir: str, min_support: float = 0.001,
                       min_confidence: float = 0.2, k: int = 5) -> DataFrame:
    """The ``k`` most confident rules among the recent orders."""
    run = shared_analysis(spark, data_dir, RECENT_LINES, min_support, min_confidence)
    return run.top_rules(k, ["antecedent", "consequent", "confidence"])


def product_pair_lift(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Every product pair in at least 1% of all orders, with its lift."""
    return B.pair_lift(order_baskets(spark, data_dir), min_support)


def basket_completion(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      min_confidence: float = 0.125) -> DataFrame:
    """Suggestions for each recent order from the rules mined over all orders."""
    run = shared_analysis(spark, data_dir, ALL_LINES, min_support, min_confidence)
    recent = materialize(spark, B.build_baskets(load_lines(spark, data_dir, RECENT_LINES),
                                                load_table(spark, data_dir, "products")), "recent_baskets")
    singles = run.itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    return B.complete_baskets(run.rules, recent, item_freq=singles)


def given_basket_suggestions(spark: SparkSession, data_dir: str, baskets: DataFrame, min_support: float = 0.01,
                             min_confidence: float = 0.125) -> DataFrame:
    """Further products for the caller's baskets, from the rules mined over all orders.

    ``baskets`` has ``basket_id`` and ``items``, any list of product names; null, repeated and unknown names change nothing.
    """
    run = shared_analysis(spark, data_dir, ALL_LINES, min_support, min_confidence)
    singles = run.itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    given = materialize(spark, baskets.select("basket_id", "items"), "given_baskets")
    return given.join(B.complete_baskets(run.rules, given, "basket_id", item_freq=singles), "basket_id")


def basket_rule_stability(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          min_confidence: float = 0.125) -> DataFrame:
    """Every rule mined from earlier orders, with its confidence there and among the most recent orders."""
    run = shared_analysis(spark, data_dir, EARLIER_LINES, min_support, min_confidence)
    recent = B.build_baskets(load_lines(spark, data_dir, RECENT_LINES), load_table(spark, data_dir, "products"))
    return B.rule_confidence(run.rules, recent)


def apriori_lift_rules(spark: SparkSession, data_dir: str, min_support: float = 0.1,
                       min_confidence: float = 1.0, min_lift: float = 3.0, min_size: int = 2) -> DataFrame:
    """Multi-item rules over the recent baskets meeting support, confidence and lift."""
    lines = load_lines(spark, data_dir, RECENT_LINES)
    baskets = materialize(spark, B.build_baskets(lines, load_table(spark, data_dir, "products")), "recent_baskets")
    n = B.basket_count(baskets)
    itemsets = materialize(spark, B.mine_itemsets(baskets, min_support), "recent_itemsets")
    return B.multi_item_rules(itemsets, n, min_confidence, min_lift, min_size)


def reorders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and reorders per product over all order lines; null product ids form one group."""
    lines = load_lines(spark, data_dir)
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("reordered"), F.lit(0)).cast("long").alias("reorders"),
    )


def order_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's product names in cart order, repeats kept."""
    return B.ordered_item_lists(load_lines(spark, data_dir), load_table(spark, data_dir, "products"))


def train_line_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent order lines with their product names, via an equality join on product id."""
    lines = load_table(spark, data_dir, "order_lines_train")
    products = load_table(spark, data_dir, "products")
    joined = lines.join(products, lines["product_id"] == products["product_id"])
    return joined.select(lines["order_id"], lines["product_id"], products["product_name"])


def baskets_with_item(spark: SparkSession, data_dir: str, item: str = "Reusable Tote Bag") -> DataFrame:
    """Baskets of both line tables that hold ``item``.

    The orders with the item are found first, so only their lines are grouped.
    """
    lines, products = load_lines(spark, data_dir), load_table(spark, data_dir, "products")
    wanted = products.where(F.col("product_name") == item).select("product_id")
    orders = lines.join(wanted, "product_id", "left_semi").select("order_id")
    return B.build_baskets(lines.join(orders, "order_id", "left_semi"), products)


# ------------------------------------------------------------- oracles
# DuckDB statements over views named after the tables; they state the same
# results independently of the Spark plans above.

ORDER_BASKETS_SQL = """
WITH lines AS (
  SELECT order_id, product_id FROM order_lines_prior
  UNION ALL SELECT order_id, product_id FROM order_lines_train)
SELECT l.order_id,
       coalesce(list_sort(list_distinct(list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL))), []) AS items,
       CAST(len(coalesce(list_distinct(list(p.product_name) FILTER (WHERE p.product_name IS NOT NULL)), [])) AS INTEGER) AS n_items
FROM lines l JOIN products p ON l.product_id = p.product_id
GROUP BY l.order_id
"""

BASKETS_WITH_TOTE_BAG_SQL = f"""
SELECT * FROM ({ORDER_BASKETS_SQL}) b WHERE list_contains(b.items, 'Reusable Tote Bag')
"""

REORDERS_PER_PRODUCT_SQL = """
WITH lines AS (
  SELECT product_id, reordered FROM order_lines_prior
  UNION ALL SELECT product_id, reordered FROM order_lines_train)
SELECT product_id, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders
FROM lines GROUP BY product_id
"""

ORDER_ITEM_LISTS_SQL = """
WITH lines AS (
  SELECT order_id, product_id, add_to_cart_order FROM order_lines_prior
  UNION ALL SELECT order_id, product_id, add_to_cart_order FROM order_lines_train)
SELECT l.order_id,
       coalesce(list(p.product_name ORDER BY l.add_to_cart_order, p.product_name)
                FILTER (WHERE p.product_name IS NOT NULL), []) AS items,
       CAST(count(*) AS BIGINT) AS n_lines
FROM lines l JOIN products p ON l.product_id = p.product_id
GROUP BY l.order_id
"""

TRAIN_LINE_NAMES_SQL = """
SELECT l.order_id, l.product_id, p.product_name
FROM order_lines_train l JOIN products p ON l.product_id = p.product_id
"""

# Top itemsets of all orders.  The ten best itemsets are closed under taking
# subsets (a subset is at least as frequent and smaller), so a set of four or
# more items, with fourteen better-ranked subsets, can never be among them;
# singles, pairs and triples therefore state the answer exactly.
GROCERY_TOP_ITEMSETS_SQL = """
WITH lines AS (
  SELECT order_id, product_id FROM order_lines_prior
  UNION ALL SELECT order_id, product_id FROM order_lines_train),
bi AS (
  SELECT DISTINCT l.order_id, p.product_name AS item
  FROM lines l JOIN products p ON l.product_id = p.product_id),
nb AS (SELECT count(DISTINCT l.order_id) AS n FROM lines l JOIN products p ON l.product_id = p.product_id),
b AS (SELECT * FROM bi WHERE item IS NOT NULL),
s1 AS (SELECT [item] AS items, count(*) AS freq FROM b GROUP BY item),
f1 AS (SELECT items[1] AS item FROM s1, nb WHERE freq >= 0.01 * n),
bf AS (SELECT b.* FROM b JOIN f1 USING (item)),
s2 AS (SELECT [x.item, y.item] AS items, count(*) AS freq
       FROM bf x JOIN bf y ON x.order_id = y.order_id AND x.item < y.item GROUP BY x.item, y.item),
s3 AS (SELECT [x.item, y.item, z.item] AS items, count(*) AS freq
       FROM bf x JOIN bf y ON x.order_id = y.order_id AND x.item < y.item
                 JOIN bf z ON x.order_id = z.order_id AND y.item < z.item
       GROUP BY x.item, y.item, z.item),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, len(items), items) AS INTEGER) AS rank,
       items, CAST(freq AS BIGINT) AS freq
FROM alls, nb WHERE freq >= 0.01 * n
ORDER BY freq DESC, len(items), items LIMIT 10
"""


# ------------------------------------------------------ text and wide files

@dataclass
class TextBasketMining:
    itemsets: DataFrame
    rules: DataFrame
    suggestions: DataFrame


def text_basket_mining(spark: SparkSession, path: str, min_support: float = 0.2,
                       min_confidence: float = 0.7) -> TextBasketMining:
    """Mine baskets stored as text lines, tokens separated by white space.

    Empty tokens are dropped and repeats count once.  Rules at
    ``min_confidence`` are derived from the stored itemsets and applied back
    to every line (``line`` is the line's position in the file).
    """
    tokens = F.filter(split_whitespace("value"), lambda t: t != "")
    # Line ids are fixed once the baskets are stored.
    baskets = materialize(spark, read_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line"), F.array_sort(F.array_distinct(tokens)).alias("items")),
        "text_baskets")
    n = B.basket_count(baskets)
    itemsets = materialize(spark, B.mine_itemsets(baskets, min_support), "text_itemsets")
    rules = B.single_consequent_rules(itemsets, n, min_confidence)
    return TextBasketMining(itemsets, rules, B.complete_baskets(rules, baskets, basket="line"))


def wide_basket_file(lines: DataFrame, catalog: DataFrame, path: str) -> None:
    """Write one wide row per order: its id, then each joined line's product name in cart order."""
    named = lines.select("order_id", "product_id", "add_to_cart_order").join(
        catalog.select("product_id", "product_name", F.lit(True).alias("__found")), "product_id", "left")
    found = named.withColumn("__found", F.coalesce("__found", F.lit(False)))
    write_wide_baskets(found, path, "order_id", "product_name", "add_to_cart_order", present="__found")


# ------------------------------------------------------------ reports

def grocery_rule_table(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                       min_confidence: float = 0.125) -> DataFrame:
    """Every stored one-consequent rule over all orders, not only the most confident ones."""
    return shared_analysis(spark, data_dir, ALL_LINES, min_support, min_confidence).rules


def basket_analysis_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                           min_confidence: float = 0.125) -> DataFrame:
    """The counts of one mining run: lines, lines without a product, baskets, itemsets and rules."""
    run = shared_analysis(spark, data_dir, ALL_LINES, min_support, min_confidence)
    lines = load_lines(spark, data_dir).count()
    values = [("lines", lines), ("lines_without_product", run.lines_without_product),
              ("baskets", run.n_baskets), ("itemsets", run.itemsets.count()), ("rules", run.rules.count())]
    return spark.createDataFrame(values, "metric string, value long")


BASKET_ANALYSIS_LINES_SQL = """
WITH l AS (SELECT product_id FROM order_lines_prior UNION ALL SELECT product_id FROM order_lines_train)
SELECT 'lines' AS metric, CAST(count(*) AS BIGINT) AS value FROM l
UNION ALL SELECT 'lines_without_product', CAST(count(*) AS BIGINT) FROM l
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, reordered lines and reorder share per department and aisle over both line tables.

    Lines join the catalogue (unknown and null product ids drop out); a null
    ``reordered`` counts as a line but not as a reorder and not in the share.
    """
    lines = load_lines(spark, data_dir).select("product_id", "reordered")
    products = load_table(spark, data_dir, "products").select("product_id", "department_id", "aisle_id")
    joined = lines.join(products, "product_id")
    return joined.groupBy("department_id", "aisle_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("reordered"), F.lit(0)).cast("long").alias("reorders"),
        F.avg(F.col("reordered").cast("double")).alias("reorder_share"))


REORDER_RATE_BY_DEPARTMENT_SQL = """
WITH l AS (SELECT product_id, reordered FROM order_lines_prior UNION ALL SELECT product_id, reordered FROM order_lines_train)
SELECT p.department_id, p.aisle_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.reordered), 0) AS BIGINT) AS reorders, avg(CAST(l.reordered AS DOUBLE)) AS reorder_share
FROM l JOIN products p ON l.product_id = p.product_id GROUP BY p.department_id, p.aisle_id
"""


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per basket size (distinct product names), over the stored baskets of both line tables."""
    baskets = B.build_baskets(load_lines(spark, data_dir), load_table(spark, data_dir, "products"))
    return baskets.groupBy("n_items").agg(F.count(F.lit(1)).alias("orders"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT n_items, CAST(count(*) AS BIGINT) AS orders FROM ({ORDER_BASKETS_SQL}) GROUP BY n_items
"""
