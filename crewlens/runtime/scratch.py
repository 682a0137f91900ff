"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared directory configured in `spark.checkpoint.dir`.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crewlens.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tracked_folders: ContextVar[list[str]] = ContextVar("tracked_folders")


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared scratch root, and use it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = files.create_temp_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that lasts until cleanup or application exit."""
    scratch_dir = files.create_temp_dir(spark, ensure_checkpoint_root(spark))
    _tracked_folders.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def tracked_scratch(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Track the scratch directories created in this context so that loops can clean them up.

    Yields `cleanup(keep)`, which deletes all but the `keep` most recent directories.
    """
    scratch_dirs: list[str] = []

    def cleanup(keep: int = 0) -> None:
        while len(scratch_dirs) > keep:
            files.remove_temp_dir(spark, scratch_dirs.pop(0))

    token = _tracked_folders.set(scratch_dirs)
    try:
        yield cleanup
    finally:
        _tracked_folders.reset(token)
        _tracked_folders.get([]).extend(scratch_dirs)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and order. Best for narrow rows."""
    ensure_checkpoint_root(table.sparkSession)
    return table.checkpoint()


def materialize_table(table: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Best for large tables and loops: it enables column pruning and accurate size statistics.
    """
    spark = table.sparkSession
    location = files.child(create_scratch_dir(spark), "table")
    table.write.parquet(location)
    return spark.read.schema(table.schema).parquet(location)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
