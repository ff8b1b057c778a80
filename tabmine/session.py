"""Session helpers: a tuned local session for development and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "tabmine", cores: int = 8, shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs assume.

    Adaptive execution stays on so that joins are re-planned from runtime sizes,
    small shuffle partitions are coalesced and skewed join partitions are split.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def _checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set by the deployment.  In local mode, where every
    task runs in this process, an unset value is replaced by a fresh folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        # The session names the folder but the context has not adopted it yet.
        sc.setCheckpointDir(named)
        return (sc.getCheckpointDir() or named).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tabmine-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder for one job's tables."""
    root = _checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    return _checkpoint_root(spark)
