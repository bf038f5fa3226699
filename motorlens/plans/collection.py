"""Jobs over the raw collection: cleaning, typing, repair and audits.

Each ``run_*`` function takes a session and the folder holding the collected
tables, performs the job's writes under a fresh run folder (the shared folder
of ``motorlens.session``) unless ``out_dir`` is given, and returns the job's
result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motorlens.functions.parsing import is_sentinel
from motorlens.operators import clean, finance, ingest
from motorlens.policy import DEFAULT_AS_OF
from motorlens.schemas import AUCTION_SCHEMA, CLEAN_COLUMNS, LISTING_SCHEMA, LISTING_TABLE_COLUMNS, REPAIRABLE_FIELDS, TYPED_LISTING_SCHEMA
from motorlens.session import job_dir
from motorlens.sources.csv import scan_listings_csv
from motorlens.sources.sinks import write_csv, write_json, write_parquet
from motorlens.sources.tables import read_table

log = logging.getLogger("motorlens")


def raw_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw collection, read with its declared schema."""
    return read_table(spark, base_dir, "raw_listings")


def run_clean_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all collected records into one row per URL, export them as CSV
    and report duplicates removed, sentinels nulled and dates unparsed.

    The counters are observed while the rows are first written, so they cost no
    extra pass over the data.
    """
    out_dir = out_dir or job_dir(spark, "clean_listings")
    raw = raw_listings(spark, base_dir)
    seen = Observation("raw_rows")
    counted = Observation("cleaning")
    first = clean.merge_snapshots(raw.observe(seen, F.count(F.lit(1)).alias("rows")))
    flags = clean.cleaning_flags()
    first = first.observe(
        counted,
        F.count(F.lit(1)).alias("first_sightings"),
        F.coalesce(F.sum(flags["sentinels"]), F.lit(0)).alias("sentinels_nulled"),
        F.coalesce(F.sum(flags["unparsed"]), F.lit(0)).alias("dates_unparsed"),
    )
    write_parquet(clean.type_listing_columns(first).select(*CLEAN_COLUMNS), f"{out_dir}/listings")
    cleaned = spark.read.schema(LISTING_SCHEMA).parquet(f"{out_dir}/listings")
    write_csv(cleaned, f"{out_dir}/listings_csv")
    stats = {**seen.get, **counted.get}
    report = {
        "duplicates_removed": stats["rows"] - stats["first_sightings"],
        "sentinels_nulled": stats["sentinels_nulled"],
        "dates_unparsed": stats["dates_unparsed"],
    }
    log.info("clean_listings: %s", report)
    spark.createDataFrame([report]).coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    return cleaned


def run_listing_csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned listings as loaded back from their CSV export."""
    out_dir = out_dir or job_dir(spark, "listing_csv")
    run_clean_listings(spark, base_dir, out_dir)
    return scan_listings_csv(spark, f"{out_dir}/listings_csv")


def run_prepare_listings(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Repair, clean and type all listings and add what a lender asks for.

    The repaired raw rows are stored apart from the collection, the prepared
    listings as CSV, and a report tells how many rows were repaired and how many
    `N.A.` cells each column has left.
    """
    out_dir = out_dir or job_dir(spark, "prepare_listings")
    repaired = run_backfill_missing(spark, base_dir, out_dir)
    left = [F.count_if(is_sentinel(F.col(name))).alias(f"{name}_left") for name in REPAIRABLE_FIELDS]
    report = repaired.agg(F.count_if(F.col("repaired_count") > 0).alias("rows_repaired"), *left)
    write_json(report, f"{out_dir}/report")
    typed = clean.type_listing_columns(repaired).select(*CLEAN_COLUMNS, "repaired_count")
    prepared = typed.withColumns(finance.loan_columns(as_of))
    prepared = prepared.select(*CLEAN_COLUMNS, *finance.loan_columns(as_of), F.col("repaired_count").cast("int"))
    write_parquet(prepared, f"{out_dir}/prepared")
    stored = spark.read.schema(prepared.schema).parquet(f"{out_dir}/prepared")
    write_csv(stored, f"{out_dir}/prepared_csv")
    return stored


def run_ingest_listings(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the typed listings table as Parquet partitioned by snapshot date
    and return it as read back from storage."""
    out_dir = out_dir or job_dir(spark, "ingest_listings")
    path = f"{out_dir}/listings"
    write_parquet(ingest.listings(raw_listings(spark, base_dir), as_of), path, "snapshot_date")
    return read_listings_table(spark, path)


def read_listings_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored listings table with its declared schema."""
    return spark.read.schema(TYPED_LISTING_SCHEMA).parquet(path).select(*LISTING_TABLE_COLUMNS)


def run_ingest_auctions(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Write the typed auction results as Parquet and return them read back."""
    out_dir = out_dir or job_dir(spark, "ingest_auctions")
    path = f"{out_dir}/auctions"
    write_parquet(ingest.auctions(read_table(spark, base_dir, "auction_results"), as_of), path)
    return spark.read.schema(AUCTION_SCHEMA).parquet(path)


def run_quarantine_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw records into kept and quarantined folders; return the verdicts."""
    out_dir = out_dir or job_dir(spark, "quarantine_rows")
    raw = raw_listings(spark, base_dir)
    tagged = raw.withColumn("reject_reason", clean.reject_reason())
    write_parquet(tagged.filter(F.col("reject_reason").isNotNull()), f"{out_dir}/quarantined")
    write_parquet(tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason"), f"{out_dir}/kept")
    return clean.quarantine_rows(raw)


def run_backfill_missing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write repaired first sightings as a new table; the raw data is untouched."""
    out_dir = out_dir or job_dir(spark, "backfill_missing")
    path = f"{out_dir}/repaired"
    write_parquet(clean.backfill_missing(raw_listings(spark, base_dir)), path)
    return spark.read.parquet(path)


def run_latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the newest snapshot; fails on an empty collection."""
    raw = raw_listings(spark, base_dir)
    if raw.select("snapshot_date").filter(F.col("snapshot_date").isNotNull()).isEmpty():
        raise ValueError("no snapshot to process: the raw listing table is empty")
    return clean.latest_snapshot(raw)


def run_merge_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """All weekly snapshots as one raw table with the first record of each URL."""
    return clean.merge_snapshots(raw_listings(spark, base_dir))


def run_dedup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records collapsed where every listing field of a snapshot repeats, with copy counts."""
    return clean.dedup_rows(raw_listings(spark, base_dir))


def run_completeness_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw record marked complete when all fourteen keyed fields were found."""
    return clean.completeness_gate(raw_listings(spark, base_dir))


def run_repair_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records holding `N.A.` in a repairable column, and which columns."""
    return clean.repair_worklist(raw_listings(spark, base_dir))
