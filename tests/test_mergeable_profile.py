"""Merged profiles against profiles of the rows themselves."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from motorlens.operators import quality
from motorlens.plans import quality as jobs
from motorlens.sources.tables import read_table

APPROXIMATE = ("distinct_count", "p25", "p50", "p75")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profile_after_every_snapshot(spark, request, folder):
    base, out = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    merged = jobs.run_profile_snapshots(spark, base, out_dir=out).collect()
    listings = jobs.listings(spark, base)
    dates = sorted({r.snapshot_date for r in merged})
    assert dates == sorted(r[0] for r in listings.select("snapshot_date").distinct().collect())
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        so_far = listings.where(F.col("snapshot_date") <= F.lit(date)).cache()
        expected = {r.column_name: r for r in quality.profile(so_far, exact=True).collect()}
        got = {r.column_name: r for r in merged if r.snapshot_date == date}
        assert got.keys() == expected.keys()
        for name, row in expected.items():
            for field in quality.PROFILE_COLUMNS:
                if field not in APPROXIMATE:
                    assert got[name][field] == pytest.approx(row[field], abs=0.0101) if field in ("mean", "stddev") else got[name][field] == row[field], (name, field)
            assert got[name].distinct_count == pytest.approx(row.distinct_count, rel=0.1)
            if row.p50 is not None:
                values = sorted(r[0] for r in so_far.select(F.col(name).cast("double")).where(f"{name} IS NOT NULL").collect())
                for share, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
                    low, high = values.index(got[name][field]), len(values) - values[::-1].index(got[name][field])
                    assert low - 0.01 * len(values) - 1 <= share * len(values) <= high + 0.01 * len(values) + 1
        so_far.unpersist()


def test_new_snapshot_adds_its_own_part(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_listings")
    base, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for early in (True, False):
        rows = raw.where((F.col("snapshot_date") < F.lit("2025-10-01")) == early)
        rows.write.mode("append").parquet(f"{base}/raw_listings.parquet")
        merged = jobs.run_profile_snapshots(spark, base, out_dir=out)
    whole = jobs.run_profile_snapshots(spark, small_dir)
    exact = [name for name in merged.columns if name not in APPROXIMATE]
    assert sorted(merged.select(*exact).collect(), key=str) == sorted(whole.select(*exact).collect(), key=str)
    parts = spark.read.parquet(f"{out}/columns")
    assert parts.count() == parts.select("part", "column_name").distinct().count()
