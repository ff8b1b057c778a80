"""Stored intermediate results shared by the jobs of one session.

Writing an intermediate table and reading it back cuts the lineage, so a lost
executor recomputes at most the stage that wrote it, and later reports read
the stored table instead of re-running the work behind it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabmine.session import work_path

_shared: dict[tuple, tuple[str, Any]] = {}
_written: dict[str, list[str]] = {}


def _new_folder(spark: SparkSession, name: str) -> str:
    path = work_path(spark, name)
    _written.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and read it back."""
    path = _new_folder(spark, name)
    df.write.mode("errorifexists").parquet(f"{path}/data")
    return spark.read.parquet(f"{path}/data")


def file_system(spark: SparkSession, path: str):
    """Hadoop's view of a path, which may lie in any store that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and change times of what lies in a folder; tables of several files count with all of them."""
    store, at = file_system(spark, data_dir)
    entries = []
    for entry in store.listStatus(at):
        size = store.getContentSummary(entry.getPath()) if entry.isDirectory() else None
        held = (size.getLength(), size.getFileCount()) if size else (entry.getLen(), 1)
        entries.append((entry.getPath().getName(), *held, entry.getModificationTime()))
    return repr(sorted(entries))


def shared(spark: SparkSession, key: tuple, build: Callable[[], Any]) -> Any:
    """Compute ``build()`` once per application and key, then reuse it until the input changes.

    ``key`` is a name, the data folder and any settings.
    """
    full = (spark.sparkContext.applicationId, *key)
    state = input_state(spark, key[1])
    if full not in _shared or _shared[full][0] != state:
        _shared[full] = state, build()
    return _shared[full][1]


def forget_shared() -> None:
    """Drop every shared result, so the next job recomputes from the tables."""
    _shared.clear()


def release_stored(spark: SparkSession) -> int:
    """Delete every table and model that the jobs of this application stored, and return their number.

    DataFrames that read them can't be used any more; later jobs compute theirs anew.
    """
    forget_shared()
    paths = _written.pop(spark.sparkContext.applicationId, [])
    for path in paths:
        store, at = file_system(spark, path)
        store.delete(at, True)
    return len(paths)


def save_model(spark: SparkSession, model, name: str) -> str:
    """Save a fitted model or pipeline under the checkpoint root so later sessions can load it."""
    path = f"{_new_folder(spark, name)}/model"
    model.write().save(path)
    return path
