"""Correlation, rank correlation, independence tests and frequent values.

Pearson correlations are computed from Spark's numerically stable
covariance and standard-deviation aggregates in a single pass, guarded so
that a constant column or fewer than two rows gives null instead of an error.

Average ranks are computed without ever sorting the rows themselves: values
are first counted (a map-side combined aggregation, so a value held by a
third of the rows costs one row), the distinct values are cut into ranges of
similar size by approximate quantiles, and running counts are summed within
each range plus an offset per range.  The rank table is then joined back on
the value; adaptive execution splits a hot value's partition in that join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.session import ensure_checkpoint_dir


def pearson_expr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation aggregate; null for zero variance or fewer than two pairs."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    denom = F.when((sx > 0) & (sy > 0), sx * sy)
    return F.when(F.count(xs) >= 2, F.try_divide(F.covar_samp(xs, ys), denom))


def pearson(df: DataFrame, x: str, y: str, name: str = "corr") -> DataFrame:
    """One row: the correlation of two columns and the number of complete pairs."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return df.agg(pearson_expr(x, y).alias(name), F.count(F.when(both, 1)).alias("n"))


def pearson_matrix(df: DataFrame, cols: Sequence[str], diagonal_one: bool = True) -> DataFrame:
    """All ordered pairs ``(col_a, col_b, corr)`` of ``cols`` from one aggregation pass.

    Rows must already be complete in ``cols``.  The diagonal is exactly 1 for
    a column with positive variance and null for a constant one.
    """
    cols = list(cols)
    aggs = [F.stddev_samp(c).alias(f"sd_{i}") for i, c in enumerate(cols)]
    aggs += [F.count(F.lit(1)).alias("n")]
    aggs += [F.covar_samp(a, b).alias(f"cv_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    stats = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col("n") >= 2) & (F.col(f"sd_{i}") > 0) & (F.col(f"sd_{j}") > 0)
            if i == j:
                value = F.when(ok, F.lit(1.0)) if diagonal_one else F.when(
                    ok, F.try_divide(F.col(f"sd_{i}") * F.col(f"sd_{i}"), F.col(f"sd_{i}") * F.col(f"sd_{i}")))
            else:
                cv = F.col(f"cv_{min(i, j)}_{max(i, j)}")
                value = F.when(ok, F.try_divide(cv, F.col(f"sd_{i}") * F.col(f"sd_{j}")))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    value.cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*entries)))


def target_correlations(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """``(feature, corr, n)``: each column's correlation with ``target`` over pairwise complete rows."""
    aggs = []
    for i, c in enumerate(cols):
        both = F.col(target).isNotNull() & F.col(c).isNotNull()
        aggs += [pearson_expr(F.col(target).cast("double"), F.col(c).cast("double")).alias(f"r{i}"),
                 F.count(F.when(both, 1)).alias(f"n{i}")]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("corr"), F.col(f"n{i}").alias("n"))
               for i, c in enumerate(cols)]
    return stats.select(F.inline(F.array(*entries)))


def column_ranks(df: DataFrame, cols: Sequence[str], ranges: int | None = None,
                 accuracy: int = 10_000) -> DataFrame:
    """``(column, value, rank)`` for every distinct non-null value of each of ``cols``.

    Ranks start at 1 for the smallest value; tied values share the mean of
    the ranks they span.  All columns are handled in one stacked pass: values
    are counted per column, each column's distinct values are cut into up to
    ``ranges`` ranges (by default four per shuffle partition) by one
    approximate-percentile aggregation, running
    counts are summed inside each range, and each range is shifted by the
    total of the ranges before it.  Values find their range by binary search
    (``Bucketizer``).  A value never straddles two ranges, so ties stay exact;
    the range table (``len(cols) * ranges`` rows) is broadcast.
    """
    if ranges is None:
        # Four ranges per shuffle partition keep the within-range sorts spread over the cluster.
        ranges = min(4096, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("__n"))
    probs = [i / ranges for i in range(1, ranges)]
    found: dict[str, list[float]] = {}
    if probs:
        # One aggregation for all columns; at most len(cols) * (ranges - 1) numbers reach the driver.
        for row in counts.groupBy("column").agg(
                F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), accuracy).alias("cuts")).collect():
            found[row["column"]] = sorted({q for q in row["cuts"] or [] if q is not None and not math.isnan(q)})
    parts = []
    for c in cols:
        part = counts.where(F.col("column") == c)
        if found.get(c):
            part = Bucketizer(splits=[-math.inf, *found[c], math.inf], inputCol="value", outputCol="__b",
                              handleInvalid="keep").transform(part)
        else:
            part = part.withColumn("__b", F.lit(0.0))
        parts.append(part)
    bucketed = reduce(lambda a, b: a.unionByName(b), parts)
    totals = bucketed.groupBy("column", "__b").agg(F.sum("__n").alias("__tot"))
    before = Window.partitionBy("column").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column", "__b", F.coalesce(F.sum("__tot").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy("column", "__b").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), ["column", "__b"])
    below = F.col("__off") + F.coalesce(F.sum("__n").over(within), F.lit(0))
    return ranked.select("column", "value", (below + (F.col("__n") + 1) / 2.0).alias("rank"))


def value_ranks(values: DataFrame, col: str, ranges: int | None = None) -> DataFrame:
    """``(col, rank)`` per distinct non-null value of one column."""
    ranks = column_ranks(values, [col], ranges)
    return ranks.select(F.col("value").alias(col), "rank")


def with_ranks(df: DataFrame, cols: Sequence[str], suffix: str = "_rank") -> DataFrame:
    """Add an average-rank column for each of ``cols`` (rows must be complete in them).

    The ranks of all columns come from one :func:`column_ranks` table, which is
    checkpointed once; each column then joins its slice of it on the value.
    """
    ensure_checkpoint_dir(df.sparkSession)
    table = column_ranks(df, cols).checkpoint()
    out = df
    for c in cols:
        ranks = table.where(F.col("column") == c).select(
            F.col("value").alias(f"__{c}_v"), F.col("rank").alias(f"{c}{suffix}"))
        out = out.join(ranks, F.col(c).cast("double") == F.col(f"__{c}_v"), "inner").drop(f"__{c}_v")
    return out


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs of rank correlations: Pearson over average ranks."""
    ranked = with_ranks(df, cols)
    renamed = ranked.select(*[F.col(f"{c}_rank").alias(c) for c in cols])
    return pearson_matrix(renamed, cols)


def spearman(df: DataFrame, x: str, y: str, name: str = "rho") -> DataFrame:
    """One row: the rank correlation of two complete columns and the row count."""
    ranked = with_ranks(df.select(x, y), [x, y])
    return ranked.agg(pearson_expr(f"{x}_rank", f"{y}_rank").alias(name), F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------- independence test

def chi_square_upper_tail(statistic: float, dof: int) -> float:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom.

    The regularised upper incomplete gamma Q(dof/2, statistic/2), by its
    series for small arguments and its continued fraction otherwise.
    """
    if dof <= 0 or statistic is None or math.isnan(statistic):
        return math.nan
    if statistic <= 0:
        return 1.0
    a, x = dof / 2.0, statistic / 2.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi_square(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Pearson's independence test of each categorical feature against ``label``.

    Observed counts come from one aggregation over ``(feature, value, label)``.
    The statistic sums ``(o - e)^2 / e`` over the observed cells; an empty cell adds
    its expected count, and all expected counts add up to ``n``, so the empty
    ones are never built.  A feature with a single value, or without any, is
    independent: statistic 0, no degrees of freedom, p-value 1.  Only one row per feature
    is brought back to evaluate the chi-square tail.
    """
    cells = df.where(F.col(label).isNotNull()).select(
        F.col(label).alias("__y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                            for f in features])).alias("kv"),
    ).select("kv.feature", "kv.value", "__y").where(F.col("value").isNotNull())
    observed = cells.groupBy("feature", "value", "__y").agg(F.count(F.lit(1)).alias("o"))
    return independence(df.sparkSession, observed, features)


def independence(spark: SparkSession, observed: DataFrame, features: Sequence[str]) -> DataFrame:
    """The test from counted cells: ``feature, value, __y, o``."""
    def total(*by: str) -> Column:
        return F.sum(F.col("o").cast("double")).over(Window.partitionBy("feature", *by))

    cells = observed.withColumns({"n": total(), "e": total("value") * total("__y") / total()})
    stats = cells.groupBy("feature").agg(
        (F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e"))).alias("seen"),
        F.first("n").alias("n"), F.sum("e").alias("expected"), F.count(F.lit(1)).alias("cells"),
        F.countDistinct("value").alias("nv"), F.countDistinct("__y").alias("ny"))
    full = F.col("cells") == F.col("nv") * F.col("ny")
    empty = F.when(full, 0.0).otherwise(F.greatest(F.col("n") - F.col("expected"), F.lit(0.0)))
    stats = stats.select("feature", (F.col("seen") + empty).alias("statistic"),
                         ((F.col("nv") - 1) * (F.col("ny") - 1)).cast("int").alias("dof"))
    got = {r["feature"]: (r["statistic"], r["dof"]) for r in stats.collect()}
    out = []
    for f in features:
        statistic, dof = got.get(f, (0.0, 0))
        out.append((f, float(statistic), dof, float(chi_square_upper_tail(statistic, dof)) if dof > 0 else 1.0))
    return spark.createDataFrame(out, "feature string, statistic double, dof int, p_value double")


# -------------------------------------------------------- frequent values

def _stacked(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.column", "kv.value")


def frequent_values_sketch(df: DataFrame, cols: Sequence[str], support: float = 0.4) -> DataFrame:
    """Values that may fill ``support`` of a column, from Spark's one-pass frequent-items sketch.

    No value at or above the support is missed; false positives are allowed.
    """
    sketch = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).stat.freqItems(list(cols), support)
    return sketch.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}_freqItems").alias("values")) for c in cols])).alias("kv")
    ).select("kv.column", F.explode("kv.values").alias("value")).where(F.col("value").isNotNull())


def frequent_values(df: DataFrame, cols: Sequence[str], support: float = 0.4) -> DataFrame:
    """Exactly the values that fill at least ``support`` of a column, with their share of all rows."""
    total = df.count()
    counts = _stacked(df, cols).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("__n"))
    share = F.try_divide(F.col("__n").cast("double"), F.lit(float(total)))
    return counts.select("column", "value", share.alias("share")).where(F.col("share") >= F.lit(support))
