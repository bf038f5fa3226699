"""Files that tasks open on their own machine."""

from __future__ import annotations

import os

from pyspark import SparkFiles
from pyspark.sql import SparkSession


def ship_file(spark: SparkSession, path: str) -> str:
    """Have Spark copy a file of the driver to every executor, including those
    that join later, and return the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_path(name: str) -> str:
    """Where this machine keeps its copy of a shipped file."""
    return SparkFiles.get(name)
