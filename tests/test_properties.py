"""Properties that hold whatever the data: repartitioning changes nothing,
imputation keeps known values, funnels never grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from motorlens.operators import clean, enrich, ingest, recommend
from motorlens.plans import collection, market


def test_cleaning_ignores_partitioning(spark, odd_dir):
    raw = collection.raw_listings(spark, odd_dir)
    a = sorted(clean.clean_listings(raw).collect())
    b = sorted(clean.clean_listings(raw.repartition(7, "collector")).collect())
    assert a == b


def test_imputation_keeps_known_values(spark, odd_dir):
    listings = ingest.listings(collection.raw_listings(spark, odd_dir))
    filled = enrich.impute_group_median(listings).select(
        "url", *[F.col(m).alias(f"f_{m}") for m in enrich.IMPUTED_MEASURES], "imputed_count"
    )
    joined = listings.join(filled, "url")
    for m in enrich.IMPUTED_MEASURES:
        assert joined.filter(F.col(m).isNotNull() & (F.col(m) != F.col(f"f_{m}"))).count() == 0
    nulls = sum(F.col(m).isNull().cast("int") for m in enrich.IMPUTED_MEASURES)
    assert joined.filter(F.col("imputed_count") > nulls).count() == 0


def test_funnel_never_grows(spark, odd_dir):
    funnel = recommend.filter_funnel(market.market(spark, odd_dir), market.requests(spark, odd_dir))
    steps = ["n_start", "n_after_type", "n_after_months", "n_after_budget", "n_after_price"]
    for a, b in zip(steps, steps[1:]):
        assert funnel.filter(F.col(b) > F.col(a)).count() == 0
