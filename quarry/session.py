"""Session-level helpers: where jobs put the files they write, and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables, cut lineage or keep streaming state write
    below this folder, which on a cluster must be visible to every executor.
    When the setting is absent and Spark runs in local mode, a fresh local
    folder is created and registered; on a cluster the setting is required.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    root = context.getConf().get(_CHECKPOINT_KEY, None) if context is not None else None
    if not root:
        try:
            root = spark.conf.get(_CHECKPOINT_KEY, None)
        except Exception:
            root = None
    if root:
        root = root.rstrip("/")
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root
    if context is None:
        raise RuntimeError(f"{_CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
    existing = context.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="quarry-")
    context.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A unique identifier usable as a database, table or view name."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared root and read it back.

    This fixes the rows, so that later jobs neither recompute them nor
    depend on what a lost executor held.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
