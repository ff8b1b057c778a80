"""Find benchmark passages in documents by a prefix-filtered set join.

An item is cut into windows of consecutive words.  A document contains a window
only if it holds all of its words, so it is enough to join on a prefix of one
word: the window's rarest, by counts over all documents.  The position of that word
in the window then fixes where the window would begin, which must lie inside the document.  The
window's second-rarest word must stand at its distance, and then all words there are compared.

Everything is a DataFrame expression.  Windows are joined in blocks of bounded size, each within one scan of the
documents, so no text is ever shuffled or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.llm.word_columns import small_letters, word_list, words_at
from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table

WINDOW = 13
#: A document counts as contaminated when at least one word in so many is hit.
HIT_ONE_IN = 20
#: Windows that are sent to every task at a time: a few megabytes.
BLOCK_WINDOWS = 20_000


def item_windows(items: DataFrame, window: int = WINDOW, key: str = "item_id", text: str = "text") -> DataFrame:
    """Every ``window`` consecutive words of each item, or all words of a shorter one: ``item, words``.

    Items without words give no row.
    """
    n = F.size("all")
    starts = F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1)))
    return (items.select(F.col(key).cast("string").alias("item"), word_list(small_letters(F.col(text))).alias("all"))
            .where(n > 0)
            .select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, window))).alias("words"))
            .distinct())


def rarest_words(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """The windows with their two rarest words: ``item, words, rare, at, next, next_at`` (first positions, from 0).

    A window of one word has it twice.
    """
    spark = docs.sparkSession
    vocabulary = materialize(spark, windows.select(F.explode("words").alias("word"))
                             .select(F.lower("word").alias("word")).distinct().coalesce(1), "benchmark-words")
    counts = (docs.select(F.explode(word_list(F.col(text))).alias("word")).select(F.lower("word").alias("word"))
              .join(vocabulary, "word").groupBy("word").count())
    each = windows.select("item", "words", F.posexplode("words").alias("at", "rare"))
    each = each.join(counts, F.lower("rare") == F.col("word"), "left")
    order = F.struct(F.coalesce("count", F.lit(0)).alias("n"), (-F.length("rare")).alias("short"), "at", "rare")
    first, second = F.col("order")[0], F.coalesce(F.get("order", F.lit(1)), F.col("order")[0])
    return (each.groupBy("item", "words").agg(F.array_sort(F.collect_list(order)).alias("order"))
            .select("item", "words", first["rare"].alias("rare"), first["at"].alias("at"),
                    second["rare"].alias("next"), second["at"].alias("next_at")))


def find_windows(docs: DataFrame, prefixed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places where a window stands word by word: ``key, start, end, item`` (words from 0, end exclusive)."""
    spark = docs.sparkSession
    prefixed = materialize(spark, prefixed.select(
        "item", F.lower("rare").alias("rare"), "at", F.lower("next").alias("next"), "next_at",
        F.size("words").alias("length"), F.array_join("words", " ").alias("phrase")), "benchmark-windows")
    blocks = max(1, -(-prefixed.count() // BLOCK_WINDOWS))
    # The join is broadcast and all its conditions compile, so a document's words are passed on by reference.
    words = docs.select(key, word_list(F.col(text)).alias("all")).select(key, "all", F.posexplode("all").alias("pos", "word"))
    start = F.col("pos") - F.col("at")
    found = None
    for block in range(blocks):
        part = F.broadcast(prefixed.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block))
        hits = words.join(part, (F.lower("word") == F.col("rare")) & (start >= 0)
                          & (F.lower(F.get("all", start + F.col("next_at"))) == F.col("next"))
                          & (words_at(F.col("all"), start, F.col("length")) == F.col("phrase")))
        hits = hits.select(key, start.alias("start"), (start + F.col("length")).alias("end"), "item")
        found = hits if found is None else found.unionByName(hits)
    return found


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, hit_one_in: int = HIT_ONE_IN,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """How much of each document repeats benchmark items.

    One row per document: ``n_words``; ``n_hit``, the words inside any
    occurrence of a window; ``n_items`` and ``items``, the items with such
    windows (ids as text, sorted, comma-joined); ``contaminated``, whether at least
    one word in ``hit_one_in`` is hit.  Null and empty texts have no words and are clean.  Keys
    must be unique and not null; rows with a null item id count as hits but aren't
    listed.  Other columns are ignored.
    """
    docs = docs.select(key, text)
    found = find_windows(docs, rarest_words(docs, item_windows(items, window, text=text), text), key, text)
    found = materialize(docs.sparkSession, found, "benchmark-hits")
    spans = found.groupBy(key, "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hit = spans.select(key, F.greatest(new, F.lit(0)).alias("new")).groupBy(key).agg(F.sum("new").alias("n_hit"))
    named = found.groupBy(key).agg(F.array_sort(F.collect_set("item")).alias("found"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.select(key, F.size(word_list(F.col(text))).cast("long").alias("n_words"))
            .join(hit.join(named, key), key, "left")
            .select(key, "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce(F.array_join("found", ","), F.lit("")).alias("items"),
                    ((n_hit > 0) & (n_hit * hit_one_in >= F.col("n_words"))).alias("contaminated")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark items, the items given as a digest."""
    found = decontaminate(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"), "contaminated")
