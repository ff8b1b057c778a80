"""Quality rules with a robust outlier test: reject documents that are unlike the bulk of their language and source.

Each document becomes a vector of transformed statistics.  Per language and source, the centre and covariance come from
the three quarters of all documents that make the covariance's determinant smallest, so junk can't
widen the limits that it is judged by.  A document is rejected when its Mahalanobis distance from the
centre is too large.

That subset is approached step by step: take the documents nearest to the last estimate, then estimate anew.  A step is
one aggregation.  Documents are counted in narrow ranges of distance, together with the sums that mean and covariance
need, and the nearest ranges are added up.  So no task sorts or holds the documents of a source, however large.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.plans.store import materialize
from tabmine.sources.tables import load_table

MIN_WORDS = 50
#: Most words in repeated windows of three, in percent.
MAX_REPEATED = 50

#: Share of documents that the estimates rest on, and the factor that makes their covariance fit all of a
#: normal distribution in four dimensions: 0.75 / 0.505, the part of the variance within the nearest 75 %.
SHARE = 0.75
_CONSISTENT = 1.485
#: Squared distance that one in a million documents of a normal distribution in four dimensions exceeds.
MAX_DISTANCE = 33.4
#: Sources with fewer documents are pooled per language, and then over all languages.
MIN_GROUP = 200
STEPS = 6

#: Transformed statistics, with the least spread that counts.  It keeps statistics that are zero in most texts from
#: rejecting every text that has any.
SPREADS = {"word_length": 0.05, "symbols": 0.07, "repeated_lines": 0.15, "repeated_words": 0.15}
_AXES = list(SPREADS)
_PAIRS = [(a, b) for i, a in enumerate(_AXES) for b in _AXES[:i + 1]]


def _repeated(placed: Column) -> Column:
    """Words inside windows that occur twice or more; ``placed`` has the hash ``g`` and place ``i`` of all windows in order."""
    twice = F.filter(F.transform(placed, lambda p, i: F.when(
        (p["g"] == F.get(placed, i - 1)["g"]) | (p["g"] == F.get(placed, i + 1)["g"]), p["i"])), lambda i: i.isNotNull())
    return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``__lines`` (lines with a word) to the documents."""
    kept = [c for c in docs.columns if c != text]
    whole = F.coalesce(text, F.lit(""))
    docs = docs.select(*kept, whole.alias("__text"), F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("__words"),
                       F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("__all_lines"))
    words = F.col("__words")
    grams = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    # Each list is a column of its own: an expression inside another one's lambda would run once per element.
    docs = docs.withColumn("__grams", grams)
    some = F.size(F.array_distinct("__grams")) < F.size("__grams")
    placed = F.transform("__grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    docs = docs.withColumn("__placed", F.when(some, F.sort_array(placed)))
    return docs.select(
        *kept, F.size("__words").cast("long").alias("n_words"), F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count("__text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("__all_lines") - F.size(F.array_distinct("__all_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("__placed").isNull(), 0).otherwise(_repeated(F.col("__placed"))).cast("long").alias("n_repeat_words"),
        F.size("__all_lines").alias("__lines"))


def _groups(docs: DataFrame) -> DataFrame:
    """Name every document's group: its language and source, or what small ones are pooled into."""
    n = docs.groupBy("__source", "__language").count()
    small = F.col("count") < MIN_GROUP
    pooled = F.sum(F.when(small, F.col("count"))).over(Window.partitionBy("__language"))
    group = F.when(~small, F.col("__source")).when(pooled >= MIN_GROUP, F.col("__language")).otherwise("all")
    return docs.join(n.select("__source", group.alias("group")), "__source").drop("__source", "__language")


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace covariances ``axis*axis`` by their triangular root ``root:axis*axis`` and add the log determinant."""
    for a, b in _PAIRS:
        before = [F.col(f"root:{a}*{c}") * F.col(f"root:{b}*{c}") for c in _AXES[:_AXES.index(b)]]
        rest = F.col(f"{a}*{b}") - sum(before, F.lit(0.0))
        estimates = estimates.withColumn(f"root:{a}*{b}", F.sqrt(rest) if a == b else rest / F.col(f"root:{b}*{b}"))
    size = sum((F.log(f"root:{a}*{a}") for a in _AXES), F.lit(0.0))
    return estimates.withColumn("size", size).drop(*[f"{a}*{b}" for a, b in _PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance of a document's vector from its group's estimate."""
    solved: list[Column] = []
    for a in _AXES:
        rest = F.col(a) - F.col(f"mean:{a}")
        for b, value in zip(_AXES, solved):
            rest = rest - F.col(f"root:{a}*{b}") * value
        solved.append(rest / F.col(f"root:{a}*{a}"))
    return sum((value * value for value in solved), F.lit(0.0))


def _estimates(sums: DataFrame, by: list[str]) -> DataFrame:
    """Mean and covariance from summed counts, vectors and products; the covariance is at least the least spread."""
    total = sums.groupBy(by).agg(F.sum("n").alias("n"), *[F.sum(a).alias(a) for a in _AXES],
                                 *[F.sum(f"{a}*{b}").alias(f"{a}*{b}") for a, b in _PAIRS])
    mean = {a: F.col(a) / F.col("n") for a in _AXES}
    return _factored(total.select(*by, *[mean[a].alias(f"mean:{a}") for a in _AXES], *[
        (_CONSISTENT * F.greatest(F.col(f"{a}*{b}") / F.col("n") - mean[a] * mean[b], F.lit(0.0)) + SPREADS[a] ** 2
         if a == b else _CONSISTENT * (F.col(f"{a}*{b}") / F.col("n") - mean[a] * mean[b])).alias(f"{a}*{b}") for a, b in _PAIRS]))


def _sums(docs: DataFrame, by: list[str]) -> DataFrame:
    return docs.groupBy(by).agg(F.count("*").alias("n"), *[F.sum(a).alias(a) for a in _AXES],
                                *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in _PAIRS])


def robust_estimates(docs: DataFrame, steps: int = STEPS) -> DataFrame:
    """Centre and covariance root of every ``group`` from the documents that make the determinant smallest.

    ``docs`` has a group and the transformed statistics.  Two starts are followed and the better one is taken: all
    documents, and the directions from the middle with every length made equal.
    """
    spark = docs.sparkSession
    # Written first, as all estimates are, so that the planner knows their size and leaves the documents where they are.
    middle = docs.groupBy("group").agg(*[F.percentile_approx(a, 0.5).alias(f"middle:{a}") for a in _AXES])
    middle = materialize(spark, middle, "group-middles")
    scaled = docs.join(middle, "group")
    length = F.sqrt(sum(((F.col(a) - F.col(f"middle:{a}")) ** 2 for a in _AXES), F.lit(1e-12)))
    turned = scaled.select("group", F.lit(1).alias("start"), *[
        (F.col(f"middle:{a}") + (F.col(a) - F.col(f"middle:{a}")) / length * SPREADS[a]).alias(a) for a in _AXES])
    starts = docs.select("group", F.lit(0).alias("start"), *_AXES).unionByName(turned)
    by = ["group", "start"]
    found = materialize(spark, _estimates(_sums(starts, by), by), "robust-estimates")
    for _ in range(steps):
        # Ranges of distance about 6 % wide; the nearest that hold the share make the next estimate.
        ring = F.floor(16 * F.log(_distance() + 1e-6)).alias("ring")
        sums = _sums(docs.join(found, "group").select(*by, ring, *_AXES), [*by, "ring"])
        inner = Window.partitionBy(by).orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
        near = (sums.withColumns({"before": F.coalesce(F.sum("n").over(inner), F.lit(0)),
                                  "all": F.sum("n").over(Window.partitionBy(by))})
                .where(F.col("before") < SHARE * F.col("all")))
        found = materialize(spark, _estimates(near, by), "robust-estimates")
    best = Window.partitionBy("group").orderBy("size", "start")
    found = found.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place", "start", "size")
    return materialize(spark, found, "robust-estimates")


def quality_outliers(docs: DataFrame, max_distance: float = MAX_DISTANCE, key: str = "doc_id", text: str = "text",
                     language: str = "lang", source: str = "source") -> DataFrame:
    """Judge every document by two plain rules and by its distance from the bulk of its language and source.

    One row per document: ``key``; ``n_words`` (runs of anything but ASCII white space); ``word_chars``, the characters in
    them; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in windows
    of three that occur twice or more in the text; ``base_failed``, whether the text has fewer than 50 words or more than half of
    them are repeated; ``kept``, false if so or if it is an outlier; and ``distance``, squared.

    Null texts count as empty.  Documents that fail the plain rules don't enter the estimates and have no distance.  Null languages
    and sources are groups of their own, and small groups are pooled.  Keys may repeat or be null; other columns are ignored.
    """
    spark = docs.sparkSession
    language, source = F.col(language).cast("string"), F.col(source).cast("string")
    docs = text_statistics(docs.select(F.col(key).alias("__key"), F.col(text).alias("__raw"), F.to_json(F.struct(language.alias("l"))).alias("__language"),
                                       F.to_json(F.struct(language.alias("l"), source.alias("s"))).alias("__source")), "__raw")
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * n)
    vector = {"word_length": F.log(F.col("word_chars") / n), "symbols": F.sqrt(F.col("n_symbols") / n),
              "repeated_lines": F.sqrt(F.col("n_dup_lines") / F.col("__lines")),
              "repeated_words": F.sqrt(F.col("n_repeat_words") / n)}
    docs = materialize(spark, docs.withColumn("base_failed", failed).withColumns(
        {name: F.when(~F.col("base_failed"), value) for name, value in vector.items()}), "text-statistics")
    judged = materialize(spark, _groups(docs.where(~F.col("base_failed"))), "grouped-statistics")
    judged = judged.join(robust_estimates(judged.select("group", *_AXES)), "group").withColumn("distance", _distance())
    shown = ["__key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = docs.where("base_failed").select(*shown, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return (judged.select(*shown, (F.col("distance") <= max_distance).alias("kept"), "distance").unionByName(failed)
            .withColumnRenamed("__key", key))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document."""
    return quality_outliers(load_table(spark, data_dir, "documents"))
