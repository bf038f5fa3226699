"""Profiling, audit and enrichment jobs over the typed tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.operators import clean, enrich, finance, ingest, mergeable_profile, quality
from motorlens.operators.clean import backfill_missing
from motorlens.plans.collection import raw_listings, read_listings_table, run_latest_snapshot
from motorlens.policy import DEFAULT_AS_OF
from motorlens.schemas import AUCTION_SCHEMA
from motorlens.session import cut_lineage, job_dir
from motorlens.sources.api_pages import download_stop, flatten_api_pages
from motorlens.sources.csv import scan_auctions_csv
from motorlens.sources.sinks import write_csv, write_json, write_parquet
from motorlens.sources.tables import read_table

log = logging.getLogger("motorlens")

STORED_PROFILE_SCHEMA = T.StructType(
    quality.PROFILE_SCHEMA.fields
    + [T.StructField("row_count", T.LongType()), T.StructField("table_name", T.StringType())]
)


def listings(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typed listings derived from the raw collection."""
    return ingest.listings(raw_listings(spark, base_dir), as_of)


def auctions(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typed auction results."""
    return ingest.auctions(read_table(spark, base_dir, "auction_results"), as_of)


def _stored_listings(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the typed listings once and read them back for profiling."""
    path = f"{out_dir}/listings"
    write_parquet(listings(spark, base_dir), path, "snapshot_date")
    return read_listings_table(spark, path)


def _stored_auctions(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    path = f"{out_dir}/auctions"
    write_parquet(auctions(spark, base_dir), path)
    return spark.read.schema(AUCTION_SCHEMA).parquet(path)


def _profile_rows(profiled: DataFrame) -> DataFrame:
    return profiled.select(*quality.PROFILE_COLUMNS)


def run_profile_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the typed listings as stored, and write the profile as JSON."""
    out_dir = out_dir or job_dir(spark, "profile_listings")
    profiled = _profile_rows(quality.profile(_stored_listings(spark, base_dir, out_dir)))
    write_json(profiled, f"{out_dir}/profile_json")
    return spark.read.schema(quality.PROFILE_SCHEMA).json(f"{out_dir}/profile_json")


def run_profile_auctions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the typed auction results as stored, and write the profile as JSON."""
    out_dir = out_dir or job_dir(spark, "profile_auctions")
    profiled = _profile_rows(quality.profile(_stored_auctions(spark, base_dir, out_dir)))
    write_json(profiled, f"{out_dir}/profile_json")
    return spark.read.schema(quality.PROFILE_SCHEMA).json(f"{out_dir}/profile_json")


def run_profile_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The column profile of the listings table after every snapshot.

    Each snapshot's own part is stored under ``out_dir``. A later run with the
    same folder reads only listings of snapshots that have no part there yet.
    """
    out_dir = out_dir or job_dir(spark, "profile_snapshots")
    table = listings(spark, base_dir)
    parts = {"columns": mergeable_profile.column_parts, "values": mergeable_profile.value_parts}
    for name, build in parts.items():
        # The empty append creates the folder; it adds no rows.
        new = build(table)
        new.limit(0).write.mode("append").parquet(f"{out_dir}/{name}")
        last = spark.read.schema(new.schema).parquet(f"{out_dir}/{name}").agg(F.max("part")).first()[0]
        if last is not None:
            new = build(table.where(F.col("snapshot_date") > F.lit(last)))
        new.write.mode("append").parquet(f"{out_dir}/{name}")
    stored = [spark.read.parquet(f"{out_dir}/{name}") for name in parts]
    return mergeable_profile.merged_profiles(*stored)


def _report_lines(profiled: DataFrame, table: str) -> DataFrame:
    """A readable text report: one line per column."""
    line = F.format_string(
        "%-22s %-8s nulls %8d (%6.2f%%)  distinct ~%d  mean %s  min %s  max %s  top %s",
        F.col("column_name"),
        F.col("data_type"),
        F.col("null_count"),
        F.col("null_pct"),
        F.col("distinct_count"),
        F.coalesce(F.col("mean").cast("string"), F.lit("-")),
        F.coalesce(F.col("min_value").cast("string"), F.lit("-")),
        F.coalesce(F.col("max_value").cast("string"), F.lit("-")),
        F.coalesce(F.to_json("top_values"), F.lit("-")),
    )
    header = F.format_string("Profile of %s: %d rows", F.lit(table), F.col("row_count"))
    first = F.row_number().over(Window.orderBy("column_name")) == 1
    lines = profiled.select("column_name", first.alias("first"), header.alias("header"), line.alias("line"))
    return lines.orderBy("column_name").select(
        F.explode(F.when(F.col("first"), F.array("header", "line")).otherwise(F.array("line"))).alias("value")
    )


def run_ingest_and_profile(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Load listings and auctions into typed Parquet tables and profile both
    as read back; write each profile as JSON and as a readable report."""
    out_dir = out_dir or job_dir(spark, "ingest_and_profile")
    parts = []
    for table, stored in (
        ("listings", _stored_listings(spark, base_dir, out_dir)),
        ("auctions", _stored_auctions(spark, base_dir, out_dir)),
    ):
        profiled = quality.profile(stored).withColumn("table_name", F.lit(table))
        write_json(profiled, f"{out_dir}/{table}_profile_json")
        back = spark.read.schema(STORED_PROFILE_SCHEMA).json(f"{out_dir}/{table}_profile_json")
        _report_lines(back, table).coalesce(1).write.mode("overwrite").text(f"{out_dir}/{table}_profile_report")
        parts.append(back)
    out = parts[0].unionByName(parts[1])
    return out.select("table_name", "row_count", *quality.PROFILE_COLUMNS)


def run_high_null_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing columns with more than five percent nulls, worst first."""
    return quality.high_null_columns(quality.null_shares(listings(spark, base_dir)))


def run_profile_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, columns with nulls and columns per type family of the listings."""
    lst = listings(spark, base_dir)
    return quality.profile_overview(lst, quality.null_shares(lst))


def run_missing_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells (null or `N.A.`) per raw listing field."""
    return quality.missing_value_audit(raw_listings(spark, base_dir))


def run_cardinality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and exact distinct models, dealers and fuel types of the raw collection."""
    return quality.cardinality_summary(raw_listings(spark, base_dir))


def run_measure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid share, range, interpolated median and mean of price and mileage."""
    return quality.measure_summary(clean.clean_listings(raw_listings(spark, base_dir)))


def run_auction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month span and rows of the auction series, per class and in total."""
    return quality.auction_coverage(auctions(spark, base_dir))


def run_quality_checklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection checked against the data validation checklist."""
    return quality.quality_checklist(raw_listings(spark, base_dir), listings(spark, base_dir))


def run_impute_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing measures filled with the vehicle type's median, else the overall median."""
    return enrich.impute_group_median(listings(spark, base_dir))


def run_premium_at_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's Category B certificate premium in its registration month."""
    out = enrich.premium_at_registration(listings(spark, base_dir), auctions(spark, base_dir))
    return out.select("url", "reg_month", "coe_premium_at_reg", "premium_matched")


def run_ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly mileage and power-to-weight ratio of every listing."""
    return enrich.ratio_features(listings(spark, base_dir)).select(
        "url", "mileage_per_year", "power_to_weight", "arf_double"
    )


def run_auction_premium_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean certificate premium per class."""
    return enrich.auction_premium_series(auctions(spark, base_dir))


def _counters(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row per named aggregate of ``df``, which is read once."""
    totals = df.agg(*[value.cast("long").alias(metric) for metric, value in values.items()])
    return totals.unpivot([], list(values), "metric", "value")


def _counter(df: DataFrame, metric: str, value: Column) -> DataFrame:
    return _counters(df, {metric: value})


def run_stage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named counters of what each cleaning and enrichment stage changed."""
    raw = raw_listings(spark, base_dir)
    flags = clean.cleaning_flags()
    # Three counters read the typed listings, which are cleaned once for all.
    lst = cut_lineage(listings(spark, base_dir))
    valid = F.coalesce((F.col("price") > 0) & (F.col("car_age_years") >= 0), F.lit(False))
    counters = [
        # Every sighting after the first of its URL is a removed duplicate.
        _counter(raw.groupBy("url").agg(F.count(F.lit(1)).alias("n")), "duplicates_removed", F.sum(F.col("n") - 1)),
        _counters(
            clean.merge_snapshots(raw),
            {"sentinels_nulled": F.sum(flags["sentinels"]), "dates_unparsed": F.sum(flags["unparsed"])},
        ),
        _counter(backfill_missing(raw), "rows_repaired", F.count_if(F.col("repaired_count") > 0)),
        _counter(lst, "rows_invalid", F.count_if(~valid)),
        _counter(enrich.impute_group_median(lst), "cells_imputed", F.coalesce(F.sum("imputed_count"), F.lit(0))),
        _counter(
            enrich.premium_at_registration(lst, auctions(spark, base_dir)),
            "premiums_defaulted",
            F.count_if(~F.col("premium_matched")),
        ),
    ]
    out = counters[0]
    for c in counters[1:]:
        out = out.unionByName(c)
    return out.select("metric", F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"))


def run_download_auctions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten saved API pages into auction rows, export them as CSV, log
    the failed page's error and the coverage of the rows."""
    out_dir = out_dir or job_dir(spark, "download_auctions")
    pages = read_table(spark, base_dir, "auction_api_pages")
    rows = flatten_api_pages(pages)
    for stop in download_stop(pages).limit(1).collect():
        log.warning("auction download stopped at offset %s: %s", stop["request_offset"], stop["error"])
    write_csv(rows, f"{out_dir}/auctions_csv")
    stored = scan_auctions_csv(spark, f"{out_dir}/auctions_csv")
    write_json(quality.auction_coverage(stored), f"{out_dir}/coverage")
    return stored


def run_refresh_auctions(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Bring the typed auction table up to date with saved API responses, by
    way of the exported CSV, and describe the download in a metadata file."""
    out_dir = out_dir or job_dir(spark, "refresh_auctions")
    downloaded = run_download_auctions(spark, base_dir, out_dir)
    metadata = downloaded.agg(
        F.count("*").alias("record_count"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
    columns = F.array(*[F.lit(name) for name in downloaded.columns])
    write_json(metadata.withColumn("columns", columns), f"{out_dir}/metadata")
    write_parquet(ingest.auctions(downloaded, as_of), f"{out_dir}/auctions")
    return spark.read.schema(AUCTION_SCHEMA).parquet(f"{out_dir}/auctions")


def run_process_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The renewal view of the latest snapshot, exported as CSV ordered by
    renewal value; the raw snapshot is left as it is."""
    out_dir = out_dir or job_dir(spark, "process_snapshot")
    processed = _processed_snapshot(spark, base_dir)
    ordered = processed.orderBy(F.col("extend_net_value_10y").desc_nulls_last(), "ingest_seq")
    write_csv(ordered, f"{out_dir}/processed_csv")
    return processed


def run_long_life_shortlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty processed listings with the most certificate life left."""
    return finance.long_life_shortlist(_processed_snapshot(spark, base_dir))


def _processed_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = run_latest_snapshot(spark, base_dir)
    return finance.process_snapshot(latest, read_table(spark, base_dir, "renewal_rates"))
