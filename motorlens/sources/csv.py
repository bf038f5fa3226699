"""Reading headed CSV exports by column name into the declared schemas.

Every column is read as text and converted by name, so files whose headers
are ordered differently, or that lack a column, still line up; values that
do not convert become null instead of failing the read. What ``write_csv`` wrote
comes back unchanged: text may hold quotes, backslashes and line breaks, and
null and empty text stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.functions.parsing import parse_count
from motorlens.schemas import AUCTION_SCHEMA, LISTING_SCHEMA

# What a quoted empty value is read as at first, to tell it from a missing one.
# Unicode reserves this character for internal use, so no text holds it.
EMPTY_TEXT = "\ufdd0"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with every column as text.

    As a value may span lines, a file is read by one task; exports are written
    in files of bounded size for that reason.
    """
    reader = spark.read.options(header=True, inferSchema=False, multiLine=True, lineSep="\n", escape='"', emptyValue=EMPTY_TEXT)
    table = reader.csv(path)
    return table.select(*[F.regexp_replace(f"`{name}`", f"^{EMPTY_TEXT}$", "").alias(name) for name in table.columns])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` taken by name with ``try_cast``; absent ones null."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            text = F.col(f"`{field.name}`")
            if isinstance(field.dataType, T.StringType):
                cols.append(text.alias(field.name))
            else:
                cols.append(F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})").alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def scan_listings_csv(spark: SparkSession, path: str, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Cleaned listings exported as CSV, typed by name to the listing schema."""
    return conform(read_text_csv(spark, path), schema)


def scan_auctions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Auction results exported as CSV; counts lose their thousands separators."""
    df = read_text_csv(spark, path)
    for c in ("bids_success", "bids_received"):
        if c in df.columns:
            df = df.withColumn(c, parse_count(F.col(c)).cast("string"))
    return conform(df, T.StructType(AUCTION_SCHEMA.fields[:8]))
