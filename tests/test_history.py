"""Histories of listings against small examples worked out by hand and plain
Python over the collected tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from motorlens.operators import clean, history
from motorlens.plans import history as jobs
from motorlens.sources.tables import read_table

WEEK = [dt.date(2025, 6, 6) + dt.timedelta(days=7 * n) for n in range(5)]


def raw_rows(spark, rows):
    """Raw records from (week, seq, url, price, dealer); other fields are null."""
    schema = "ingest_seq long, snapshot_date date, " + ", ".join(f"{name} string" for name in history.LISTING_FIELDS)
    blank = dict.fromkeys(history.LISTING_FIELDS)
    return spark.createDataFrame(
        [
            {**blank, "snapshot_date": WEEK[week], "ingest_seq": seq, "url": url, "price": price, "dealer": dealer, "type_of_vehicle": "SUV", "carmodel": f" M{seq} "}
            for week, seq, url, price, dealer in rows
        ],
        schema,
    )


ROWS = [
    (0, 1, "a", "$100", "x"), (0, 2, "a", "$7", "x"), (1, 3, "a", "N.A.", None), (2, 4, "a", "90", "x"), (4, 5, "a", "90", "y"),
    (2, 6, "b", "0", "x"), (3, 7, "b", "50", "x"), (3, 8, "b", "50", "x"),
    (1, 9, "c", None, None),
]


def test_history_by_hand(spark):
    got = {r.url: r for r in history.listing_history(raw_rows(spark, ROWS)).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert tuple(a)[1:] == ("M1", WEEK[0], WEEK[4], 4, 28, True, 100.0, 90.0, 1, -10.0)
    assert tuple(b)[1:] == ("M6", WEEK[2], WEEK[3], 2, 7, False, 0.0, 50.0, 0, None)
    assert tuple(c)[1:] == ("M9", WEEK[1], WEEK[1], 1, 0, False, None, None, 0, None)


def test_versions_by_hand(spark):
    rows = raw_rows(spark, ROWS).drop("carmodel").withColumn("carmodel", history.F.lit("M"))
    versions = history.listing_versions(rows).collect()
    got = {(r.url, r.version): (r.valid_from, r.valid_to, r.price, r.dealer) for r in versions}
    assert got == {
        # The missing price and dealer of week 1 keep their values.
        ("a", 1): (WEEK[0], WEEK[2], 100.0, "x"),
        ("a", 2): (WEEK[2], WEEK[3], 90.0, "x"),
        ("a", 3): (WEEK[4], None, 90.0, "y"),
        ("b", 1): (WEEK[2], WEEK[3], 0.0, "x"),
        ("b", 2): (WEEK[3], WEEK[4], 50.0, "x"),
        ("c", 1): (WEEK[1], WEEK[2], None, None),
    }


def test_report_by_hand(spark):
    got = {r.snapshot_date: tuple(r)[2:] for r in history.market_report(raw_rows(spark, ROWS)).collect()}
    assert got == {
        WEEK[0]: (1, 1, 0, 100.0, 0),
        WEEK[1]: (2, 1, 1, None, 0),
        WEEK[2]: (2, 1, 0, 45.0, 0),
        WEEK[3]: (1, 0, 1, 50.0, 0),
        WEEK[4]: (1, 0, None, 90.0, 0),
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_versions_rebuild_every_snapshot(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw = read_table(spark, base, "raw_listings")
    seen = defaultdict(dict)
    for row in sorted(raw.select("ingest_seq", "snapshot_date", "url").collect(), reverse=True):
        seen[row.snapshot_date][row.url] = row.ingest_seq
    versions = jobs.run_listing_versions(spark, base).collect()
    for date, urls in seen.items():
        valid = [v.url for v in versions if v.valid_from <= date and (v.valid_to is None or v.valid_to > date)]
        assert sorted(valid, key=str) == sorted(urls, key=str)
    firsts = {r.url: r for r in clean.clean_listings(raw).collect()}
    for version in versions:
        if version.version == 1:
            assert [version[name] for name in history.DETAILS] == [firsts[version.url][name] for name in history.DETAILS]


def test_report_adds_up(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_listings")
    report = jobs.run_market_report(spark, small_dir).collect()
    assert sum(r.new_listings for r in report) == raw.select("url").distinct().count()
    prices = defaultdict(list)
    for row in history.typed_sightings(raw).collect():
        if row.price is not None:
            prices[row.snapshot_date, row.type_of_vehicle].append(row.price)
    assert {(r.snapshot_date, r.type_of_vehicle): r.median_price for r in report if r.median_price is not None} == {
        key: pytest.approx(median(values)) for key, values in prices.items()
    }
    assert jobs.run_listing_history(spark, small_dir).count() == raw.select("url").distinct().count()
