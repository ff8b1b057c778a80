"""Keyed tables: merge incoming rows into a table that holds one row per key.

A merge is a union of the stored rows with the incoming ones followed by one
aggregation per key that keeps the winning row whole (``max_by`` over an
ordering struct).  The aggregation is computed partially before the shuffle,
so a key that owns a large share of the rows never gathers them in one task.
The merged table is written to a new folder; the stored one is never
overwritten while it is being read.

Large tables are kept in hash buckets: :func:`merge_into` rewrites only the
buckets that a batch touches, as a new version of the table, and :func:`lookup` reads only
the buckets of the wanted keys.  A version counts once it is complete, and each bucket is
read from its latest one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.plans.store import file_system


def upsert(stored: DataFrame | None, incoming: DataFrame, key: Sequence[str],
           order_by: Sequence[str] = (), batch_order: Sequence[str] = (),
           later_batch_wins: bool = True) -> DataFrame:
    """One row per key, the winning row kept whole.

    The winner is decided, in turn, by: the batch when ``later_batch_wins``
    (an incoming row beats a stored one); the table columns ``order_by``,
    largest first and null lowest; the incoming-only expressions
    ``batch_order`` (such as a row's position in its file); and finally the
    remaining values, so exact copies resolve to the same row everywhere.
    ``batch_order`` columns exist only in ``incoming`` and are not kept.
    """
    cols = [c for c in incoming.columns if c not in batch_order]
    rest = [c for c in cols if c not in key]
    tagged = incoming.select(*cols, F.lit(1).alias("__batch"),
                             *[F.col(o).alias(f"__p{i}") for i, o in enumerate(batch_order)])
    if stored is not None:
        fill = [F.lit(None).cast(tagged.schema[f"__p{i}"].dataType).alias(f"__p{i}")
                for i in range(len(batch_order))]
        tagged = stored.select(*cols, F.lit(0).alias("__batch"), *fill).unionByName(tagged)
    rank = ([F.col("__batch")] if later_batch_wins else []) + [F.col(c) for c in order_by] \
        + [F.col(f"__p{i}") for i in range(len(batch_order))] + [F.col(c) for c in rest]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*rank))
    return tagged.groupBy(*key).agg(winner.alias("__w")).select(
        *[F.col(c) if c in key else F.col(f"__w.{c}").alias(c) for c in cols])


def write_keyed(df: DataFrame, path: str) -> None:
    """Write a keyed table to its own folder; the folder must not exist yet."""
    df.write.mode("errorifexists").parquet(path)


def load_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def lookup_by_key(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Whole rows whose key is one of ``values``; the filter is pushed into the scan."""
    wanted = sorted(set(values))
    return df.where(F.col(key).isin(wanted))


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def bucket_paths(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds each non-empty bucket of a table now."""
    store, at = file_system(spark, path)
    found = {}
    names = sorted(e.getPath().getName() for e in store.listStatus(at)) if store.exists(at) else []
    for version in (name for name in names if name.startswith("version=")):
        entries = [e.getPath().getName() for e in store.listStatus(file_system(spark, f"{path}/{version}")[1])]
        if "_SUCCESS" in entries:
            found |= {int(e.removeprefix("bucket=")): f"{path}/{version}/{e}" for e in entries if e.startswith("bucket=")}
    return found


def _read_buckets(spark: SparkSession, path: str, paths: Sequence[str]) -> DataFrame:
    schema = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(schema).parquet(*(paths or [f"{path}/columns"]))


def merge_into(path: str, incoming: DataFrame, key: Sequence[str], buckets: int = 64, **winner) -> None:
    """Merge rows into the bucketed table at ``path``, which the first merge makes.

    ``buckets`` must stay the same for a table; size it so that one fits a task.  ``winner`` are the arguments of
    :func:`upsert` that decide between rows of one key.  Only one merge may run at a time.
    """
    spark = incoming.sparkSession
    store, at = file_system(spark, path)
    if not store.exists(at):
        incoming.drop(*winner.get("batch_order", ())).limit(0).write.parquet(f"{path}/columns")
    touched = {r[0] for r in incoming.select(_bucket(key, buckets)).distinct().collect()}
    if not touched:
        return
    held = [p for b, p in bucket_paths(spark, path).items() if b in touched]
    merged = upsert(_read_buckets(spark, path, held) if held else None, incoming, key, **winner)
    version = sum(e.getPath().getName().startswith("version=") for e in store.listStatus(at))
    (merged.withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{path}/version={version:06d}"))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a bucketed table."""
    return _read_buckets(spark, path, list(bucket_paths(spark, path).values()))


def lookup(spark: SparkSession, path: str, key: str, values: Sequence, buckets: int = 64) -> DataFrame:
    """Whole rows of a bucketed table whose key is one of ``values``, from their buckets alone."""
    wanted = spark.createDataFrame([(v,) for v in set(values)], _read_buckets(spark, path, []).select(key).schema)
    touched = {r[0] for r in wanted.select(_bucket([key], buckets)).distinct().collect()}
    held = [p for b, p in bucket_paths(spark, path).items() if b in touched]
    return lookup_by_key(_read_buckets(spark, path, held), key, values)


def upsert_json(stored: DataFrame | None, docs: DataFrame, col: str, fields: dict[str, str], key: Sequence[str],
                position: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode JSON documents and merge them into a keyed table; later documents win whole.

    ``position`` names a column that orders documents of one batch.  Returns
    ``(merged table, rejected documents with a reason)``.
    """
    from tabmine.sources.records import decode_records

    keep = (position,) if position else ()
    valid, rejected = decode_records(docs, col, fields, keep=keep)
    merged = upsert(stored, valid.select(*fields, *keep), key, batch_order=list(keep))
    return merged, rejected
