"""Jobs that follow listings across the weekly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.operators import history
from motorlens.plans.collection import raw_listings
from motorlens.session import job_dir
from motorlens.sources.sinks import write_parquet


def run_listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When every listing appeared and vanished, and how its price moved."""
    return history.listing_history(raw_listings(spark, base_dir))


def run_listing_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a dated history of every listing's known details, from which the
    market of any past snapshot can be rebuilt."""
    path = f"{out_dir or job_dir(spark, 'listing_versions')}/versions"
    write_parquet(history.listing_versions(raw_listings(spark, base_dir)), path)
    columns = ("url", "version", "valid_from", "valid_to", *history.DETAILS)
    return spark.read.parquet(path).select(*columns)


def run_market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supply, turnover and prices per snapshot and vehicle type."""
    return history.market_report(raw_listings(spark, base_dir))
