"""Enrichment of typed listings: imputed measures, registration premiums and
ratio features. Anything learned from data is split into a fit step, whose
state is a small table, and an apply step that joins it back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.policy import REGISTRATION_PREMIUM_CLASS
from motorlens.session import cut_lineage

IMPUTED_MEASURES = ("mileage", "power", "road_tax", "engine_cap", "curb_weight", "coe")


def lower_median(col: str) -> Column:
    """The smallest value with at least half of the non-null values at or
    below it. Exact: Spark keeps a value histogram per group, merged map-side."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


@dataclass(frozen=True)
class MedianImputer:
    """Fitted medians: one row per vehicle type and one overall row."""

    by_type: DataFrame
    overall: DataFrame
    measures: tuple[str, ...] = IMPUTED_MEASURES

    def save(self, path: str) -> None:
        self.by_type.write.mode("overwrite").parquet(f"{path}/by_type")
        self.overall.write.mode("overwrite").parquet(f"{path}/overall")

    @classmethod
    def load(cls, spark, path: str, measures: tuple[str, ...] = IMPUTED_MEASURES) -> "MedianImputer":
        return cls(spark.read.parquet(f"{path}/by_type"), spark.read.parquet(f"{path}/overall"), measures)

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the type's median, else the overall median, and
        count the filled cells in ``imputed_count``. Known values are kept."""
        groups = self.by_type.select(
            F.col("type_of_vehicle").alias("_imp_type"), *[F.col(m).alias(f"_g_{m}") for m in self.measures]
        )
        overall = self.overall.select(F.lit(1).alias("_imp_one"), *[F.col(m).alias(f"_o_{m}") for m in self.measures])
        # Null types never equal a key, so they fall through to the overall medians.
        # One row per vehicle type: sent to the listings, which then stay where they are.
        joined = df.join(F.broadcast(groups), df["type_of_vehicle"] == groups["_imp_type"], "left")
        # The overall medians are one global aggregate row.
        joined = joined.withColumn("_imp_one", F.lit(1)).join(F.broadcast(overall), "_imp_one", "left")
        filled = {m: F.coalesce(F.col(m), F.col(f"_g_{m}"), F.col(f"_o_{m}")) for m in self.measures}
        count = sum(
            ((F.col(m).isNull() & filled[m].isNotNull()).cast("int") for m in self.measures), F.lit(0)
        )
        out = joined.withColumn("imputed_count", count).withColumns(filled)
        return out.drop("_imp_type", "_imp_one", *[f"_g_{m}" for m in self.measures], *[f"_o_{m}" for m in self.measures])


def fit_median_imputer(df: DataFrame, measures: tuple[str, ...] = IMPUTED_MEASURES) -> MedianImputer:
    """Lower medians of each measure per vehicle type and overall.

    An estimate first narrows down where each median lies. Values outside are
    then moved to the nearer edge of that range, which leaves the median as it
    is, so the exact step holds few distinct values however many rows there are.
    """
    # The row whose type is null stands for all listings.
    groups = F.array_distinct(F.array(F.lit(None).cast("string"), F.col("type_of_vehicle")))
    values = df.select(F.explode(groups).alias("type_of_vehicle"), *[F.col(m).cast("double").alias(m) for m in measures])
    # The estimate is off by a thousandth of the rows at most, a tenth of this margin.
    edges = values.groupBy(F.col("type_of_vehicle").alias("_type")).agg(
        *[F.percentile_approx(m, [0.49, 0.51], 1000).alias(f"_{m}") for m in measures]
    )
    near = values.join(F.broadcast(edges), F.col("type_of_vehicle").eqNullSafe(F.col("_type"))).select(
        "type_of_vehicle",
        *[
            F.when(F.col(m).isNotNull(), F.greatest(F.least(m, F.get(f"_{m}", F.lit(1))), F.get(f"_{m}", F.lit(0)))).alias(m)
            for m in measures
        ],
    )
    medians = cut_lineage(near.groupBy("type_of_vehicle").agg(*[lower_median(m).alias(m) for m in measures]))
    by_type = medians.filter(F.col("type_of_vehicle").isNotNull())
    overall = medians.filter(F.col("type_of_vehicle").isNull()).drop("type_of_vehicle")
    return MedianImputer(by_type, overall, measures)


def impute_group_median(listings: DataFrame) -> DataFrame:
    filled = fit_median_imputer(listings).transform(listings)
    return filled.select("url", "type_of_vehicle", *IMPUTED_MEASURES, "imputed_count")


def auction_premium_series(auctions: DataFrame) -> DataFrame:
    """Rounds and mean premium per month and class."""
    return auctions.groupBy("month", "vehicle_class").agg(
        F.count(F.lit(1)).alias("rounds"), F.avg("premium").alias("mean_premium")
    )


def premium_at_registration(
    listings: DataFrame, auctions: DataFrame, vehicle_class: str = REGISTRATION_PREMIUM_CLASS
) -> DataFrame:
    """Each listing's certificate premium at registration: the mean premium of
    its registration month in one class (exact month only), else the lower
    median of that class's individual rounds."""
    cls_rows = auctions.filter(F.col("vehicle_class") == F.lit(vehicle_class))
    monthly = cls_rows.groupBy(F.col("month").alias("_month")).agg(
        F.avg("premium").alias("_mean"), F.lit(True).alias("_matched")
    )
    fallback = cls_rows.agg(lower_median("premium").cast("double").alias("_fallback")).withColumn("_one", F.lit(1))
    df = listings.withColumn("reg_month", F.date_format("reg_date", "yyyy-MM"))
    # Months of one auction class: a few hundred rows per decade of auctions.
    df = df.join(F.broadcast(monthly), df["reg_month"] == monthly["_month"], "left")
    # The fallback is one global aggregate row.
    df = df.withColumn("_one", F.lit(1)).join(F.broadcast(fallback), "_one", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return df.withColumns(
        {
            "coe_premium_at_reg": F.when(matched, F.col("_mean")).otherwise(F.col("_fallback")),
            "premium_matched": matched,
        }
    ).drop("_month", "_mean", "_matched", "_one", "_fallback")


def ratio_features(df: DataFrame) -> DataFrame:
    """Yearly mileage (age floored at half a year) and power-to-weight (weight
    floored at 1); a null input gives a null ratio."""
    age, weight = F.col("car_age_years"), F.col("curb_weight")
    return df.withColumns(
        {
            "mileage_per_year": F.when(age.isNotNull(), F.col("mileage") / F.greatest(age, F.lit(0.5))),
            "power_to_weight": F.when(weight.isNotNull(), F.col("power") / F.greatest(weight, F.lit(1.0))),
            "arf_double": F.col("arf").cast("double"),
        }
    )
