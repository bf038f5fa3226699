"""Column profiles that add up: one part per snapshot, merged on demand.

A snapshot's part holds, per column, what can be combined without the rows:
counts, sums, extremes and sketches of distinct values and of the distribution,
and for text columns how often each value occurs. A new snapshot adds its own
part, and the profile of everything up to it is a merge of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.operators.quality import PROFILE_COLUMNS, TOP_VALUES

# Size of the quantile sketches: ranks are off by well under one percent.
QUANTILE_SKETCH_SIZE = 1000


def _cells(table: DataFrame, part: str) -> DataFrame:
    """Every cell as ``column_name``, ``data_type``, ``value`` (text) and
    ``number``, both null where the cell counts as missing."""
    cells = []
    for field in table.schema.fields:
        value, numeric = F.col(field.name), isinstance(field.dataType, T.NumericType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value)
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                value.cast("string").alias("value"),
                (value if numeric else F.lit(None)).cast("double").alias("number"),
            )
        )
    return table.select(F.col(part).alias("part"), F.inline(F.array(*cells)))


def column_parts(table: DataFrame, part: str = "snapshot_date") -> DataFrame:
    """Per value of ``part`` and column: everything but the frequent values."""
    return _cells(table, part).groupBy("part", "column_name", "data_type").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("values"),
        F.count("number").alias("numbers"),
        F.sum("number").alias("total"),
        (F.var_pop("number") * F.count("number")).alias("squares"),
        F.min("number").alias("smallest"),
        F.max("number").alias("largest"),
        F.hll_sketch_agg("value").alias("distinct_sketch"),
        F.kll_sketch_agg_double("number", F.lit(QUANTILE_SKETCH_SIZE)).alias("quantile_sketch"),
    )


def value_parts(table: DataFrame, part: str = "snapshot_date") -> DataFrame:
    """Per value of ``part`` and text column: how often each value occurs."""
    cells = _cells(table, part).where("data_type = 'string'")
    return cells.groupBy("part", "column_name", "value").agg(F.count("*").alias("count"))


def _up_to(parts: DataFrame, dates: DataFrame) -> DataFrame:
    """Each part once for every date at or after it. There is one date per
    snapshot, so parts are repeated as often as there are later snapshots."""
    return parts.join(F.broadcast(dates), parts["part"] <= dates["snapshot_date"])


def _frequent_values(parts: DataFrame, dates: DataFrame) -> DataFrame:
    """The most frequent values of each text column up to each date.

    Counts only grow, so a value can enter the top only at a date at which it
    occurs, and only among the best of that date. All others are left out first.
    """
    growing = Window.partitionBy("column_name", "value").orderBy("part")
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc_nulls_last("value")))
    grown = parts.withColumn("count", F.sum("count").over(growing))
    grown = grown.withColumn("place", rank("column_name", "part")).where(F.col("place") <= TOP_VALUES)
    best = _up_to(grown, dates).groupBy("snapshot_date", "column_name", "value").agg(F.max("count").alias("count"))
    best = best.withColumn("place", rank("snapshot_date", "column_name")).where(F.col("place") <= TOP_VALUES)
    top = F.transform(
        F.array_sort(F.collect_list(F.struct("place", "value", "count"))), lambda one: F.struct(one["value"], one["count"])
    )
    return best.groupBy("snapshot_date", "column_name").agg(top.cast("array<struct<value:string,count:bigint>>").alias("top_values"))


def merged_profiles(columns: DataFrame, values: DataFrame) -> DataFrame:
    """The profile of all rows up to each part, one row per part and column,
    from the stored results of :func:`column_parts` and :func:`value_parts`."""
    dates = columns.select(F.col("part").alias("snapshot_date")).distinct()
    of_squares = F.sum("squares") + F.sum(F.col("total") * F.col("total") / F.col("numbers"))
    merged = _up_to(columns, dates).groupBy("snapshot_date", "column_name", "data_type").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("values")).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_count"),
        F.sum("numbers").alias("numbers"),
        F.sum("total").alias("total"),
        of_squares.alias("of_squares"),
        F.min("smallest").alias("min_value"),
        F.max("largest").alias("max_value"),
        F.kll_merge_agg_double("quantile_sketch").alias("sketch"),
    )
    numbers = F.col("numbers")
    variance = (F.col("of_squares") - F.col("total") * F.col("total") / numbers) / (numbers - 1)
    quantile = lambda share: F.when(numbers > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
    merged = merged.withColumns(
        {
            "null_pct": F.round(100 * F.col("null_count") / F.col("row_count"), 2),
            "mean": F.when(numbers > 0, F.round(F.col("total") / numbers, 2)),
            "stddev": F.when(numbers > 1, F.round(F.sqrt(F.greatest(variance, F.lit(0.0))), 2)),
            "p25": quantile(0.25),
            "p50": quantile(0.5),
            "p75": quantile(0.75),
        }
    )
    merged = merged.join(_frequent_values(values, dates), ["snapshot_date", "column_name"], "left")
    first, *others = PROFILE_COLUMNS
    return merged.select("snapshot_date", first, "row_count", *others)
