"""Writers: Parquet tables, CSV exports and JSON reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Overwrite a Parquet table, optionally partitioned by column(s)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


# Rows per exported file: a reader takes each file as a whole.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV export. Array columns are written as JSON text.

    Text is kept as it is: quotes inside a value are doubled, white space stays,
    empty text is written as ``""`` and null as nothing.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{field.name}`")).alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    writer = df.select(*cols).write.mode("overwrite").options(header=True, escape='"', maxRecordsPerFile=CSV_FILE_ROWS)
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def _finite(col: Column, dtype: T.DataType) -> Column:
    """Null out NaN and infinities so JSON readers see `null`."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))), F.lit(None)).otherwise(col)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _finite(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        return F.struct(*[_finite(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return col


def finite_only(df: DataFrame) -> DataFrame:
    return df.select(*[_finite(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite a JSON-lines report with non-finite numbers as null."""
    finite_only(df).write.mode("overwrite").option("ignoreNullFields", False).json(path)
