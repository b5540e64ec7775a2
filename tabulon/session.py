"""Session helpers: the shared work folder and settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Materialised intermediate results (checkpoints, stream state, sink tables
    built by streaming jobs) live under it, because it is the one location
    every executor can reach and that survives executor loss.  When it is
    unset, a session with master ``local`` (one process, so every task sees
    the same disk) gets a temporary folder; a cluster session fails.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = f"file://{tempfile.mkdtemp(prefix='tabulon-shared-')}"
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a mounted volume) before running jobs that materialise data"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: int):
    previous = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Within the block, use ``n`` shuffle partitions (no change when ``n``
    is None).  A streaming query keeps the value it started with in its
    checkpoint, so this sizes its state store partitions for good."""
    if not n:
        yield
        return
    with _setting(spark, "spark.sql.shuffle.partitions", n):
        yield


def arrow_rows(spark: SparkSession, n: int):
    """Within the block, hand at most ``n`` rows at a time to Python workers.

    A batch is in memory several times over, in the executor and in the worker,
    and so is what the worker returns for it.  Only jobs that run within the
    block are affected.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", n)
