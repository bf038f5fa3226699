"""Session-level helpers: where jobs write, and how lineage is cut.

Written tables, stream checkpoints and lineage checkpoints go under the shared
folder the cluster names in ``spark.checkpoint.dir``. When that setting is
absent the session's warehouse folder is used instead, which on a cluster is
shared storage as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    return f"{shared_dir(spark)}/motorlens/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/motorlens/_checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before a table is scanned by several joins, so a lost executor
    recomputes from the checkpoint rather than from the raw files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as it ends.

    For jobs of several steps that each write their result: nothing reads the
    shuffle files of a finished step again, and together they would take several
    times the disk of any one of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
