"""Column profiles, audits and validation checklists.

A profile costs three passes whatever the number of columns: one wide
aggregate computes the per-column counts, moments and quantiles together,
one aggregate over the unpivoted columns sketches their distinct counts, and
one grouped count over the unpivoted string columns finds their most
frequent values (limited to five per column before the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.functions.parsing import NA, strip_ws
from motorlens.policy import CHECKLIST, DEFAULT_AS_OF, ChecklistPolicy
from motorlens.schemas import LISTING_FIELDS

# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10000
TOP_VALUES = 5

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("null_pct", T.DoubleType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField(
            "top_values",
            T.ArrayType(T.StructType([T.StructField("value", T.StringType()), T.StructField("count", T.LongType())])),
        ),
    ]
)

PROFILE_COLUMNS = tuple(f.name for f in PROFILE_SCHEMA.fields)


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _null_test(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    return (col.isNull() | F.isnan(col)) if _is_float(dtype) else col.isNull()


def _column_stats(df: DataFrame, exact: bool = False) -> DataFrame:
    """One row per column with everything but the top values, from one
    aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        name, dtype = field.name, field.dataType
        col = F.col(name)
        aggs.append(F.count_if(_null_test(name, dtype)).alias(f"n{i}"))
        if _is_numeric(dtype):
            value = F.when(~F.isnan(col), col) if _is_float(dtype) else col
            x = value.cast("double")
            if exact:
                sort_key = f"CAST(`{name}` AS DOUBLE)"
                if _is_float(dtype):
                    sort_key = f"CASE WHEN NOT isnan(`{name}`) THEN {sort_key} END"
                quantiles = F.array(
                    *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {sort_key})") for q in (0.25, 0.5, 0.75)]
                )
            else:
                quantiles = F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
            aggs += [
                F.avg(x).alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
                quantiles.alias(f"q{i}"),
            ]
    wide = df.agg(*aggs)
    rows = []
    for i, field in enumerate(df.schema.fields):
        numeric = _is_numeric(field.dataType)
        null = F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("long").alias("null_count"),
                F.when(F.col("_rows") == 0, F.lit(0.0))
                .otherwise(F.round(F.lit(100.0) * F.col(f"n{i}") / F.col("_rows"), 2))
                .alias("null_pct"),
                (F.round(F.col(f"m{i}"), 2) if numeric else null).alias("mean"),
                (F.round(F.col(f"s{i}"), 2) if numeric else null).alias("stddev"),
                (F.col(f"lo{i}") if numeric else null).alias("min_value"),
                (F.col(f"hi{i}") if numeric else null).alias("max_value"),
                (F.col(f"q{i}")[0] if numeric else null).alias("p25"),
                (F.col(f"q{i}")[1] if numeric else null).alias("p50"),
                (F.col(f"q{i}")[2] if numeric else null).alias("p75"),
            )
        )
    return wide.select(F.col("_rows").alias("row_count"), F.explode(F.array(*rows)).alias("p")).select(
        "row_count", "p.*"
    )


def distinct_counts(df: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct non-null values per column.

    The columns are unpivoted to (column, value as text) and counted per
    column, so each column has one small sketch in the aggregate rather than
    one wide aggregate holding a sketch for every column.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        ).alias("u")
    ).select("u.*")
    distinct = F.count_distinct("value") if exact else F.approx_count_distinct("value", 0.02)
    return pairs.groupBy("column_name").agg(distinct.cast("long").alias("distinct_count"))


def top_values(df: DataFrame, n: int = TOP_VALUES) -> DataFrame:
    """The ``n`` most frequent values of every string column, null counted as
    a value; ties by value ascending with null last."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, top_values array<struct<value:string,count:bigint>>")
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("u")
    ).select("u.*")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    # A literal bound lets Spark keep n rows per column in each partition before the shuffle.
    ranked = counts.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    return ranked.groupBy("column_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rank", "value", "count"))),
            lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count")),
        ).alias("top_values")
    )


def profile(df: DataFrame, exact: bool = False) -> DataFrame:
    """One row per column: type, nulls (NaN counted for floats), distinct
    count, moments, quartiles and top values, plus the table's row count."""
    stats = _column_stats(df, exact)
    # Both are one row per column of the table.
    distinct = distinct_counts(df, exact).withColumnRenamed("column_name", "_dc")
    tops = top_values(df).withColumnRenamed("column_name", "_tc")
    joined = stats.join(F.broadcast(distinct), stats["column_name"] == distinct["_dc"], "left").drop("_dc")
    joined = joined.join(F.broadcast(tops), joined["column_name"] == tops["_tc"], "left").drop("_tc")
    order = {f.name: i for i, f in enumerate(df.schema.fields)}
    position = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return joined.withColumn("_pos", position[F.col("column_name")]).orderBy("_pos").drop("_pos")


def null_shares(df: DataFrame) -> DataFrame:
    """Null count and share per column (NaN counted for floats), with the
    row count: one aggregate, for checks that need nothing else."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_null_test(f.name, f.dataType)).alias(f"n{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    out = wide.select(F.col("_rows").alias("row_count"), F.explode(rows).alias("r")).select("row_count", "r.*")
    return out.withColumn(
        "null_pct",
        F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(
            F.round(F.lit(100.0) * F.col("null_count") / F.col("row_count"), 2)
        ),
    )


def high_null_columns(profiled: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Columns whose null share exceeds ``threshold`` percent, worst first."""
    kept = profiled.filter(F.col("null_pct") > threshold)
    w = Window.orderBy(F.col("null_pct").desc(), F.col("column_name").asc())
    # At most one row per column of the profiled table.
    return kept.select(F.row_number().over(w).alias("rank"), "column_name", "null_pct")


def profile_overview(df: DataFrame, profiled: DataFrame) -> DataFrame:
    """Rows, columns, columns with nulls and columns per type family."""
    fields = df.schema.fields
    numeric = sum(1 for f in fields if isinstance(f.dataType, T.NumericType))
    strings = sum(1 for f in fields if isinstance(f.dataType, T.StringType))
    dates = sum(1 for f in fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)))
    return profiled.agg(
        F.max("row_count").cast("long").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        F.lit(numeric).alias("numeric_columns"),
        F.lit(strings).alias("string_columns"),
        F.lit(dates).alias("date_columns"),
        F.lit(len(fields) - numeric - strings - dates).alias("other_columns"),
    )


def missing_value_audit(raw: DataFrame, fields: tuple[str, ...] = LISTING_FIELDS) -> DataFrame:
    """Missing cells per raw field (null or the `N.A.` sentinel), for fields
    with any."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(fields):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull() | (strip_ws(col) == F.lit(NA))).alias(f"m{i}"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count")) for i, c in enumerate(fields)]
    )
    out = wide.select("_rows", F.explode(rows).alias("r")).select("_rows", "r.*")
    return out.filter(F.col("missing_count") > 0).select(
        "column_name",
        F.col("missing_count").cast("long"),
        F.round(F.lit(100.0) * F.col("missing_count") / F.col("_rows"), 2).alias("missing_pct"),
    )


def cardinality_summary(raw: DataFrame) -> DataFrame:
    """Rows and exact distinct models, dealers and fuel types (verbatim)."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("carmodel").alias("distinct_models"),
        F.count_distinct("dealer").alias("distinct_dealers"),
        F.count_distinct("fuel_type").alias("distinct_fuel_types"),
    ).withColumn("models_per_row", F.col("distinct_models") / F.col("row_count"))


def measure_summary(clean: DataFrame, measures: tuple[str, ...] = ("price", "mileage")) -> DataFrame:
    """Valid count and share, range, interpolated median and mean per measure."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, m in enumerate(measures):
        aggs += [
            F.count(m).alias(f"n{i}"),
            F.min(m).alias(f"lo{i}"),
            F.max(m).alias(f"hi{i}"),
            F.median(m).alias(f"med{i}"),
            F.avg(m).alias(f"avg{i}"),
        ]
    wide = clean.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"n{i}").cast("long").alias("valid_count"),
                F.round(F.lit(100.0) * F.col(f"n{i}") / F.col("_rows"), 2).alias("valid_pct"),
                F.col(f"lo{i}").cast("double").alias("min_value"),
                F.col(f"hi{i}").cast("double").alias("max_value"),
                F.col(f"med{i}").cast("double").alias("median"),
                F.col(f"avg{i}").cast("double").alias("mean_value"),
            )
            for i, m in enumerate(measures)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def auction_coverage(auctions: DataFrame) -> DataFrame:
    """Rows and first and last month per class, plus a total row (class null)."""
    return (
        auctions.rollup("vehicle_class")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("month").alias("first_month"), F.max("month").alias("last_month"))
        .select("vehicle_class", "rows", "first_month", "last_month")
    )


def quality_checklist(
    raw: DataFrame, listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF, policy: ChecklistPolicy = CHECKLIST
) -> DataFrame:
    """Each validation rule with its observation and verdict."""
    dup = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("urls"))
    dup_share = F.when(F.col("rows") > 0, (F.col("rows") - F.col("urls")) / F.col("rows"))
    lst = listings.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("priced"),
        F.count_if(F.col("price").between(policy.price_low, policy.price_high)).alias("in_range"),
        F.count_if(F.col("coe") == 0).alias("coe_zero"),
        F.count_if(F.col("reg_date") > F.lit(as_of)).alias("future"),
        F.count_if(F.col("mileage") >= policy.max_mileage).alias("high_mileage"),
    )
    price_share = F.when(F.col("priced") > 0, F.col("in_range") / F.col("priced"))
    both = dup.withColumn("_one", F.lit(1)).join(lst.withColumn("_one", F.lit(1)), "_one")

    def rule(name: str, observed: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule"),
            observed.cast("double").alias("observed"),
            F.coalesce(passed, F.lit(False)).alias("passed"),
        )

    rules = F.array(
        rule("min_rows", F.col("n"), F.col("n") >= policy.min_rows),
        rule("duplicates", dup_share, dup_share < policy.max_duplicate_share),
        rule("price_range", price_share, price_share >= policy.min_price_in_range_share),
        rule("coe_nonzero", F.col("coe_zero"), F.col("coe_zero") == 0),
        rule("no_future_dates", F.col("future"), F.col("future") == 0),
        rule("mileage_reasonable", F.col("high_mileage"), F.col("high_mileage") == 0),
    )
    return both.select(F.explode(rules).alias("r")).select("r.*")
