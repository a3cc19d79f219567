"""Scratch storage for intermediate results that must survive executor loss.

All files are written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import normpath
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's directory for intermediate results.

    If none is configured, a local session uses a temporary directory that is removed on exit.

    Raises:
        RuntimeError: If running on a cluster with no checkpoint directory configured.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and f"{normpath(urlsplit(configured_dir).path)}/" not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_scratch_dir(spark))
    return sc.getCheckpointDir()


def _get_local_scratch_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reachwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and return it with its lineage truncated."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, label: str, *folders_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so readers can prune columns and partitions."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.partitionBy(*folders_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    already_cached = frame.is_cached
    try:
        yield frame if already_cached else frame.persist()
    finally:
        if not already_cached:
            frame.unpersist()
