"""Streaming jobs: each call processes everything available in the input
folder as micro-batches, keeps a checkpoint under its run folder, and returns
the final result. Running the same job again with the same ``out_dir``
resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.plans import pricing as pricing_plan
from motorlens.plans.quality import auctions as typed_auctions
from motorlens.session import job_dir
from motorlens.streaming import incremental

STREAMED_LISTING_COLUMNS = (
    "url",
    "ingest_seq",
    "snapshot_date",
    "price",
    "transmission",
    "fuel_type",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "arf",
    "mileage",
    "owners",
    "dealer",
    "dereg_value",
    "engine_cap",
    "reg_date",
    "carmodel",
    "type_of_vehicle",
    "car_age_years",
    "coe_months_left",
)


def run_stream_ingest_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed listings loaded incrementally from arriving raw records."""
    out_dir = out_dir or job_dir(spark, "stream_ingest_listings")
    return incremental.stream_listings(spark, base_dir, out_dir).select(*STREAMED_LISTING_COLUMNS)


def run_stream_collection_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live totals of rows and distinct models and dealers as records arrive."""
    out_dir = out_dir or job_dir(spark, "stream_collection_stats")
    return incremental.stream_collection_totals(spark, base_dir, out_dir)


def run_ingest_rate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each collector's hourly arrivals and their ten-hour moving average."""
    out_dir = out_dir or job_dir(spark, "ingest_rate")
    return incremental.arrival_rates(incremental.stream_hourly_arrivals(spark, base_dir, out_dir))


def run_ingest_progress(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cumulative collection against the target, with rate, time to finish and milestones."""
    out_dir = out_dir or job_dir(spark, "ingest_progress")
    return incremental.collection_progress(incremental.stream_hourly_arrivals(spark, base_dir, out_dir))


def run_resume_collection(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete records of not-yet-stored URLs extracted from arriving pages."""
    out_dir = out_dir or job_dir(spark, "resume_collection")
    return incremental.stream_resume_collection(spark, base_dir, out_dir)


def run_score_new_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the price model once, then score arriving records with
    the saved transformation and model into the catalog. A restart with the
    same ``out_dir`` scores with the saved model and fits nothing."""
    out_dir = out_dir or job_dir(spark, "score_new_listings")
    models = f"{out_dir}/models"
    if incremental.read_batches(spark, f"{models}/chosen") is None:
        v = pricing_plan.value_with_models(spark, base_dir)
        pricing_plan.save_models(v.training, models, v.chosen)
        v.training.release()
    features, model = pricing_plan.load_scorer(spark, models)
    auctions = typed_auctions(spark, base_dir)
    score = lambda rows: pricing_plan.scored_catalog_rows(rows, features, model, auctions)
    catalog = incremental.stream_score_listings(spark, base_dir, f"{out_dir}/stream", score, pricing_plan.CATALOG_SCHEMA)
    return catalog.select(*pricing_plan.CATALOG_COLUMNS)
