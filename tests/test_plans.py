"""Properties of the scale-out building blocks and the streaming jobs."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from motorlens.operators import quality
from motorlens.operators.ordering import number_rows
from motorlens.plans import collection, streams


def test_number_rows_matches_window(spark):
    # Ties on the sort key are broken by the second key, as callers do.
    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 13).alias("k")).repartition(5)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in number_rows(df, order).collect()}
    expected = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == expected


def test_exact_profile_matches_pandas(spark):
    df = spark.createDataFrame(
        [(float(i), f"v{i % 3}" if i % 4 else None) for i in range(1, 1901)] + [(float("nan"), "v1")],
        "x double, s string",
    )
    prof = {r.column_name: r for r in quality.profile(df, exact=True).collect()}
    x = prof["x"]
    assert (x.mean, x.stddev, x.min_value, x.max_value) == (950.5, 548.63, 1.0, 1900.0)
    assert x.null_count == 1 and x.null_pct == round(100 / 1901, 2)
    assert (x.p25, x.p50, x.p75) == (475.0, 950.0, 1425.0)
    s = prof["s"]
    counts = pd.Series([f"v{i % 3}" if i % 4 else None for i in range(1, 1901)] + ["v1"]).value_counts(dropna=False)
    top = [(t.value, t["count"]) for t in s.top_values]
    assert top[0][1] == counts.max() and len(top) == 4
    assert s.mean is None and s.distinct_count == 3


def test_stream_listings_equal_batch_and_restart_adds_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streams.run_stream_ingest_listings(spark, small_dir, out_dir=out)
    again = streams.run_stream_ingest_listings(spark, small_dir, out_dir=out)
    batch = collection.run_ingest_listings(spark, small_dir, out_dir=os.path.join(out, "batch"))
    cols = list(streams.STREAMED_LISTING_COLUMNS)
    a = sorted(first.select(*cols).collect())
    assert a == sorted(again.select(*cols).collect())
    assert a == sorted(batch.select(*cols).collect())


def test_collection_totals_match_batch(spark, small_dir):
    from motorlens.plans import quality as quality_plan

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = streams.run_stream_collection_stats(spark, small_dir, out_dir=out).first()
    card = quality_plan.run_cardinality_summary(spark, small_dir).first()
    assert (live.row_count, live.distinct_models, live.distinct_dealers) == (
        card.row_count,
        card.distinct_models,
        card.distinct_dealers,
    )
    progress = spark.read.parquet(os.path.join(out, "progress")).orderBy("batch_id").collect()
    assert all(a.row_count <= b.row_count for a, b in zip(progress, progress[1:]))


def test_arrival_rates_fill_idle_hours(spark, small_dir):
    rates = streams.run_ingest_rate(spark, small_dir, out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = collection.raw_listings(spark, small_dir)
    assert rates.agg(F.sum("rows")).first()[0] == raw.count()
    spans = rates.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.max("bucket_start").cast("long") - F.min("bucket_start").cast("long")) / 3600 + 1).alias("hours"),
    )
    assert all(r.n == r.hours for r in spans.collect())


def test_first_sighting_with_a_hot_url(spark):
    from motorlens.operators.clean import first_per_key

    # A third of the rows share one URL; the rest are spread out.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 997).cast("string"))).alias("url"),
        F.date_add(F.lit("2025-06-06").cast("date"), ((F.col("id") * 7) % 35).cast("int")).alias("snapshot_date"),
        (F.lit(100000) - F.col("id")).alias("ingest_seq"),
        F.col("id").cast("string").alias("payload"),
    ).repartition(6)
    got = {r.url: (r.snapshot_date, r.ingest_seq, r.payload) for r in first_per_key(rows, "url").collect()}
    w = Window.partitionBy("url").orderBy("snapshot_date", "ingest_seq")
    want = {
        r.url: (r.snapshot_date, r.ingest_seq, r.payload)
        for r in rows.withColumn("_r", F.row_number().over(w)).filter("_r = 1").collect()
    }
    assert got == want
