"""Streams give the batch result in whatever order their files arrive."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.operators import ingest, pricing, recommend
from motorlens.sources.tables import read_table
from motorlens.streaming import incremental

CATALOG = "url string, price double, car_age_years double"


def deliver(table, parts, order):
    """Append the rows of each part to a growing table folder, one part a time."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in order:
        yield base, table.where(parts == part)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_scored_listings_equal_a_batch(spark, small_dir, order):
    raw = read_table(spark, small_dir, "raw_listings")
    # Whole rows become unlisted or listed again when an earlier sighting arrives.
    score = lambda rows: rows.select("url", "price", "car_age_years")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for base, part in deliver(raw, F.pmod(F.datediff("snapshot_date", F.lit("2025-06-06")), F.lit(3)), order):
        part.coalesce(1).write.mode("append").parquet(f"{base}/raw_listings.parquet")
        result = incremental.stream_score_listings(spark, base, out, score, CATALOG)
        arrived = read_table(spark, base, "raw_listings")
        batch = score(pricing.model_rows(recommend.market_rows(ingest.listings(arrived))))
        assert sorted(result.collect()) == sorted(batch.collect())
    # Nothing new: the stored table stays as it is, and holds every URL once.
    assert sorted(incremental.stream_score_listings(spark, base, out, score, CATALOG).collect()) == sorted(result.collect())
    stored = spark.read.parquet(f"{out}/catalog")
    assert stored.count() == stored.select("url").distinct().count() > 0


def test_totals_grow_with_every_batch(spark, small_dir):
    raw, out = read_table(spark, small_dir, "raw_listings"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for base, part in deliver(raw, F.pmod("ingest_seq", F.lit(3)), (2, 0, 1)):
        part.coalesce(1).write.mode("append").parquet(f"{base}/raw_listings.parquet")
        live = incremental.stream_collection_totals(spark, base, out).first()
        arrived = read_table(spark, base, "raw_listings")
        expected = arrived.agg(F.count("*"), F.count_distinct("carmodel"), F.count_distinct("dealer")).first()
        assert tuple(live) == tuple(expected)
