"""Incremental loads on Structured Streaming.

Every job reads its input folder as a file stream and processes each
micro-batch in ``foreachBatch``. Batch output is written with the batch id as
a partition column and dynamic partition overwrite, so a batch replayed after
a failure replaces its own earlier output instead of duplicating it. The
stream's checkpoint records which files are done; a restart resumes after
them. Final answers are small aggregates over what the batches wrote, or come
from state that Spark keeps from batch to batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.operators import clean, extract, ingest, pricing, recommend
from motorlens.policy import DEFAULT_AS_OF, ProgressPolicy
from motorlens.schemas import RAW_LISTING_SCHEMA, TABLE_SCHEMAS
from motorlens.sources.tables import read_table, table_path
from motorlens.streaming.first_sightings import BATCH, create_table, earliest_rows, read_current, store_changes


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """Files of table ``name`` in ``base_dir`` as a stream, be the table one
    file or a folder to which files are added."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows so that a replay of the batch overwrites
    exactly its own earlier output."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_by)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Everything the batches wrote so far, or None before the first batch."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def run_stream(
    source: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "append"
) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        source.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Typed listings ---------------------------------------------------------------


def stream_listings(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Load raw records as they arrive into the typed listings table.

    Each batch contributes the first sighting of each URL it holds, typed, to
    a table partitioned by snapshot date; the listings are the earliest
    contribution per URL, which is the first sighting over all batches.
    """
    table = f"{out_dir}/listings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = ingest.listings(batch, as_of)
        write_batch(typed, table, batch_id, ("snapshot_date",))

    run_stream(stream_table(spark, base_dir, "raw_listings"), handle, f"{out_dir}/_checkpoint", "stream_listings")
    stored = read_batches(spark, table)
    if stored is None:
        return ingest.listings(spark.createDataFrame([], TABLE_SCHEMAS["raw_listings"]), as_of)
    return clean.first_per_key(stored.drop(BATCH), "url")


# Collection totals ------------------------------------------------------------


TOTALS = "row_count long, distinct_models long, distinct_dealers long"


def stream_collection_totals(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Live totals of rows and distinct models and dealers, updated after
    every batch; returns the totals once all rows are read.

    The state store keeps every model and dealer with its count, so a batch
    adds only the values that are new in it to the totals before it.
    """
    progress = f"{out_dir}/progress"
    rows = stream_table(spark, base_dir, "raw_listings").withColumn("_arrived", F.current_timestamp())
    values = F.array(
        F.struct(F.lit("row").alias("kind"), F.lit("").alias("value")),
        *[F.struct(F.lit(name).alias("kind"), F.col(name).alias("value")) for name in ("carmodel", "dealer")],
    )
    counts = (
        rows.select("_arrived", F.inline(values))
        .where(F.col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(F.count(F.lit(1)).alias("rows"), (F.min("_arrived") == F.max("_arrived")).alias("is_new"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = lambda kind: F.count_if((F.col("kind") == kind) & F.col("is_new"))
        added = batch.agg(
            F.max(F.when(F.col("kind") == "row", F.col("rows"))).alias("rows"),
            new("carmodel").alias("models"),
            new("dealer").alias("dealers"),
        ).first()
        before = latest_totals(read_batches(spark, progress, f"{TOTALS}, {BATCH} long"), batch_id) or (0, 0, 0)
        totals = (added.rows or before[0], before[1] + added.models, before[2] + added.dealers)
        write_batch(spark.createDataFrame([totals], TOTALS), progress, batch_id)

    run_stream(counts, handle, f"{out_dir}/_checkpoint", "collection_totals", "update")
    totals = latest_totals(read_batches(spark, progress, f"{TOTALS}, {BATCH} long"))
    return spark.createDataFrame([totals or (0, 0, 0)], TOTALS)


def latest_totals(progress: DataFrame | None, before_batch: int | None = None) -> tuple | None:
    """The last totals written, if any, or the last before a batch."""
    if progress is None:
        return None
    if before_batch is not None:
        progress = progress.where(F.col(BATCH) < before_batch)
    last = progress.agg(F.max_by(F.struct("row_count", "distinct_models", "distinct_dealers"), BATCH).alias("totals")).first()
    return tuple(last.totals) if last.totals else None


# Arrival rates ----------------------------------------------------------------


def stream_hourly_arrivals(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Rows per collector and hour of ``scraped_at``; a late row counts in
    the hour it was scraped, whichever batch brings it."""
    partials = f"{out_dir}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy("collector", F.date_trunc("hour", "scraped_at").alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        write_batch(hourly, partials, batch_id)

    run_stream(stream_table(spark, base_dir, "raw_listings"), handle, f"{out_dir}/_checkpoint", "hourly_arrivals")
    stored = read_batches(spark, partials, "collector string, bucket_start timestamp, rows long, batch_id long")
    if stored is None:
        return spark.createDataFrame([], "collector string, bucket_start timestamp, rows long")
    return stored.groupBy("collector", "bucket_start").agg(F.sum("rows").alias("rows"))


def _hour_series(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Every hour from each key's first to last bucket, idle hours as 0."""
    span = counts.groupBy(*keys).agg(F.min("bucket_start").alias("_lo"), F.max("bucket_start").alias("_hi"))
    hours = span.select(
        *keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("bucket_start")
    )
    joined = hours.join(counts, [*keys, "bucket_start"], "left")
    return joined.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))


def arrival_rates(counts: DataFrame, window_buckets: int = 10) -> DataFrame:
    """Rate per minute and its moving average over the last buckets of each
    collector. The hourly series is bounded by the collection's time span."""
    series = _hour_series(counts, ["collector"])
    w = Window.partitionBy("collector").orderBy("bucket_start").rowsBetween(-(window_buckets - 1), 0)
    rate = F.col("rows") / F.lit(60.0)
    return series.select(
        "collector", "bucket_start", "rows", rate.alias("rate_per_min"), F.avg(rate).over(w).alias("avg_rate_per_min")
    )


def collection_progress(counts: DataFrame, policy: ProgressPolicy = ProgressPolicy()) -> DataFrame:
    """Cumulative rows against the target, moving-average rate, time to
    finish and milestone status per hour, all collectors together."""
    total = counts.groupBy("bucket_start").agg(F.sum("rows").alias("rows")).withColumn("_all", F.lit(1))
    series = _hour_series(total, ["_all"])
    order = Window.partitionBy("_all").orderBy("bucket_start")
    rate = F.col("rows") / F.lit(60.0)
    cum = F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, 0))
    avg_rate = F.avg(rate).over(order.rowsBetween(-(policy.moving_window_buckets - 1), 0))
    df = series.select("bucket_start", "rows", cum.cast("long").alias("cumulative_rows"), avg_rate.alias("avg_rate_per_min"))
    target = F.lit(policy.target_rows)
    status = F.array(
        *[
            F.when(F.col("cumulative_rows") >= m, F.lit("reached"))
            .when(F.col("cumulative_rows") >= policy.near_share * m, F.lit("near"))
            .otherwise(F.lit("pending"))
            for m in policy.milestones
        ]
    )
    return df.select(
        "bucket_start",
        "rows",
        "cumulative_rows",
        (F.lit(100.0) * F.col("cumulative_rows") / target).alias("progress_pct"),
        "avg_rate_per_min",
        F.when(
            (F.col("avg_rate_per_min") > 0) & (F.col("cumulative_rows") < target),
            (target - F.col("cumulative_rows")) / F.col("avg_rate_per_min"),
        ).alias("eta_minutes"),
        status.alias("milestone_status"),
    )


# Resumable collection ---------------------------------------------------------

RESUMED_COLUMNS = ("page_id", "url", *extract.RECORD_COLUMNS[2:])
SNAPSHOT_COLUMNS = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in RAW_LISTING_SCHEMA.fields)


def stream_resume_collection(spark: SparkSession, base_dir: str, out_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Extract listings from newly saved pages and append complete records of
    URLs not stored yet to the dated raw snapshot, one per URL (earliest fetch,
    then smallest page id), in whatever order the pages arrive."""
    table = f"{out_dir}/snapshots"
    run_date = run_date or dt.date.today()
    stored = read_table(spark, base_dir, "raw_listings").select("url").filter(F.col("url").isNotNull())
    pages = stream_table(spark, base_dir, "listing_pages")
    records = extract.pages_to_records(pages).filter("is_complete").join(stored, "url", "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        snapshot = lambda records: extract.as_raw_listings(records, run_date)
        store_changes(batch, batch_id, table, SNAPSHOT_COLUMNS, snapshot, ("snapshot_date",))

    create_table(spark, table)
    first = earliest_rows(records, "url", ("fetched_at", "page_id"))
    run_stream(first, handle, f"{out_dir}/_checkpoint", "resume_collection", "update")
    return read_current(spark, table, SNAPSHOT_COLUMNS).withColumnRenamed("ingest_seq", "page_id").select(*RESUMED_COLUMNS)


# Scoring new listings -----------------------------------------------------------


def stream_score_listings(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    score: Callable[[DataFrame], DataFrame],
    schema: str,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Clean, value and score records as they arrive with a saved model, and
    keep each URL's first sighting in the catalog once.

    ``score`` turns model rows into catalog rows of ``schema``. If an earlier
    sighting arrives late, its catalog row takes the place of the stored one, so
    the catalog equals a batch score whatever the order of the records.
    """
    catalog = f"{out_dir}/catalog"

    def build(firsts: DataFrame) -> DataFrame:
        listings = ingest.listings_from_clean(clean.type_listing_columns(firsts), as_of)
        return score(pricing.model_rows(recommend.market_rows(listings)))

    create_table(spark, catalog)
    first = earliest_rows(stream_table(spark, base_dir, "raw_listings"), "url", clean.SIGHTING_ORDER)
    handle = lambda batch, batch_id: store_changes(batch, batch_id, catalog, schema, build)
    run_stream(first, handle, f"{out_dir}/_checkpoint", "score_listings", "update")
    return read_current(spark, catalog, schema)
