"""Relational operators: projection, typing, filters, joins, aggregation, ordering, set operations.

All of them are thin compositions of DataFrame calls, so Catalyst sees the
whole plan: filters reach the Parquet scan, projections prune columns, and
joins and aggregations get its partial aggregation and adaptive join choice.
Where the predicate or the value is data, it is passed as a Column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------ projection

def project(df: DataFrame, cols: Sequence[ColumnLike]) -> DataFrame:
    """Pick and reorder columns."""
    return df.select(*cols)


def project_slice(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Pick columns by position, as a Python slice of ``df.columns``."""
    return df.select(*df.columns[start:stop])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename chosen columns; others keep their names."""
    return df.withColumnsRenamed(dict(mapping))


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    return df.toDF(*names)


def typed_select(df: DataFrame, spec: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given SQL types and keep only those columns, in ``spec`` order.

    Unparseable text becomes null (``try_cast``); with ``strict=True`` a bad
    value fails the job instead, as an ANSI ``cast`` does.
    """
    cast = (lambda c, t: F.col(c).cast(t)) if strict else (lambda c, t: F.col(c).try_cast(t))
    return df.select(*[cast(c, t).alias(c) for c, t in spec.items()])


def cast_all(df: DataFrame, dtype: str) -> DataFrame:
    """Cast every column to one type, bad values becoming null."""
    return df.select(*[F.col(c).try_cast(dtype).alias(c) for c in df.columns])


def derive(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(dict(exprs))


# --------------------------------------------------------------- filters

def filter_equal(df: DataFrame, col: ColumnLike, value) -> DataFrame:
    return df.where(_col(col) == F.lit(value))


def filter_above(df: DataFrame, col: ColumnLike, bound) -> DataFrame:
    """Strict ``>``; text columns are read as numbers first, bad text never matches."""
    c = _col(col)
    if isinstance(bound, (int, float)):
        c = c.try_cast("double")
    return df.where(c > F.lit(bound))


def filter_all(df: DataFrame, *conds: Column) -> DataFrame:
    return df.where(reduce(lambda a, b: a & b, conds))


def filter_differs(df: DataFrame, a: ColumnLike, b: ColumnLike) -> DataFrame:
    """Rows where two columns differ; a null on either side drops the row."""
    return df.where(_col(a) != _col(b))


def filter_contains(df: DataFrame, col: ColumnLike, text: str) -> DataFrame:
    """Case-sensitive substring match; null never matches."""
    return df.where(_col(col).contains(text))


def filter_prefix(df: DataFrame, col: ColumnLike, prefix: str, min_len: int = 0) -> DataFrame:
    c = _col(col)
    return df.where(c.startswith(prefix) & (F.length(c) >= min_len))


def filter_modulo(df: DataFrame, col: ColumnLike, n: int, remainder: int) -> DataFrame:
    """Keep one residue class, using the non-negative remainder."""
    return df.where(F.pmod(_col(col), F.lit(n)) == remainder)


def drop_nan(df: DataFrame, col: ColumnLike) -> DataFrame:
    c = _col(col)
    return df.where(c.isNotNull() & ~F.isnan(c))


def filter_nested(df: DataFrame, cond: Column) -> DataFrame:
    """Filter on any expression, including fields of struct and array columns, which pass through whole."""
    return df.where(cond)


def encode_categories(col: ColumnLike, mapping: Mapping, default) -> Column:
    """A CASE expression mapping exact values to codes; unknown and null take ``default``."""
    c = _col(col)
    expr = None
    for value, code in mapping.items():
        expr = F.when(c == F.lit(value), F.lit(code)) if expr is None else expr.when(c == F.lit(value), F.lit(code))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def label_by_rules(df: DataFrame, rules: Sequence[tuple[Column, object]], default, out: str) -> DataFrame:
    """Ordered rules, the first whose condition is true wins; a null condition is no match."""
    expr = None
    for cond, label in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


# ----------------------------------------------------------------- joins

def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join a fact table to a dimension on shared key names; one key copy survives."""
    return fact.join(dim, on=on, how=how)


def attach_labels(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                  cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on differently named keys and add the chosen dimension columns."""
    d = dim.select(F.col(right_key).alias("__key"), *cols)
    return df.join(d, df[left_key] == d["__key"], how).drop("__key")


def join_where(left: DataFrame, right: DataFrame, cond: Column) -> DataFrame:
    """Join with the equality given as a filter; Catalyst turns it into join keys."""
    return left.join(right).where(cond)


def rows_for_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys``; never multiplies rows."""
    return df.join(keys, on=on, how="left_semi")


# ---------------------------------------------------------- aggregation

def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_non_null(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count(col).alias(f"non_null_{col}"))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, key: str, value: str, name: str | None = None) -> DataFrame:
    """Keyed sum, computed partially before the shuffle and finished after it."""
    return df.groupBy(key).agg(F.sum(value).alias(name or f"sum_{value}"))


def ranked_average(df: DataFrame, key: str, value: ColumnLike, name: str = "avg") -> DataFrame:
    """Mean per key, highest first, nulls last, ties by key."""
    return (df.groupBy(key).agg(F.avg(_col(value)).alias(name))
            .orderBy(F.col(name).desc_nulls_last(), F.col(key).asc()))


def average_by(df: DataFrame, keys: Sequence[str], value: ColumnLike, digits: int = 2,
               name: str = "avg") -> DataFrame:
    """Rounded (half-up) mean over several keys."""
    return df.groupBy(*keys).agg(F.round(F.avg(_col(value)), digits).alias(name))


def pivot_average(df: DataFrame, row: str, col: str, value: ColumnLike, values: Sequence | None = None,
                  digits: int = 2) -> DataFrame:
    """Cross-tab of rounded means; empty cells are null.

    Passing ``values`` avoids the extra job that discovers the pivot values and
    fixes the output columns even when a value has no rows.
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, list(values)) if values is not None else grouped.pivot(col)
    return pivoted.agg(F.round(F.avg(_col(value)), digits))


def collect_items(df: DataFrame, key: str, item: str) -> DataFrame:
    """Sorted array of items per key, duplicates kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("items"))


def collect_distinct_items(df: DataFrame, key: str, item: str) -> DataFrame:
    """Sorted array of distinct items per key."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(item)).alias("items"))


# -------------------------------------------------------------- ordering

def sort_by(df: DataFrame, col: ColumnLike, ascending: bool = True) -> DataFrame:
    c = _col(col)
    return df.orderBy(c.asc() if ascending else c.desc())


def sort_by_keys(df: DataFrame, cols: Sequence[ColumnLike]) -> DataFrame:
    return df.orderBy(*cols)


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; arbitrary rows unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` first rows under a total order, with a 1-based rank.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    ``k`` rows per partition, never a full sort; the rank is numbered on those
    ``k`` rows only.
    """
    top = df.orderBy(*by).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*by)).cast("int").alias(rank), *df.columns)


# ------------------------------------------------------ set operations

def union_all(*dfs: DataFrame, by_name: bool = False) -> DataFrame:
    """Append tables, keeping duplicates; by position unless ``by_name``."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), dfs)
    return reduce(lambda a, b: a.union(b), dfs)


# ------------------------------------------------------------------ SQL

def run_sql(spark: SparkSession, text: str, views: Mapping[str, DataFrame] | None = None,
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``views`` as temporary views and run a SQL statement with named parameters.

    Parameters (``:name`` markers) are bound, never pasted into the text.
    """
    for name, view in (views or {}).items():
        view.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


# ---------------------------------------------------------- inspection

def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, short type name, table rows and non-null count.

    All counts come from a single aggregation pass.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.col("__rows").alias("rows"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*entries)))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for reuse inside the block, then release it."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
