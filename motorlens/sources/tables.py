"""Reading the collected tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    Known tables are read with their declared schema, so a column is never
    re-typed by inference and a missing column reads as null.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
