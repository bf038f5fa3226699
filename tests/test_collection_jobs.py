"""Jobs that chain several steps, against their parts and hand-made cases."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from motorlens.operators import clean, finance, ingest
from motorlens.plans import collection, pricing, quality
from motorlens.schemas import API_PAGE_SCHEMA, CLEAN_COLUMNS, RAW_LISTING_SCHEMA
from motorlens.sources.tables import read_table


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def raw_row(**fields):
    """A made-up raw record; fields not given are null."""
    return {**dict.fromkeys(RAW_LISTING_SCHEMA.fieldNames()), "collector": "full_scraper", **fields}


def test_csv_round_trip_of_listings(spark):
    base, week = folder(), dt.date(2025, 6, 6)
    rows = [
        raw_row(url="a", ingest_seq=1, snapshot_date=week, price="$1,200.5", dealer='"Lee"\n& "Co\\"', carmodel=" "),
        raw_row(url='b,"', ingest_seq=2, snapshot_date=week, dealer=None, carmodel="N.A.\r\nÉlan", reg_date="1/2/2020"),
    ]
    spark.createDataFrame(rows, RAW_LISTING_SCHEMA).write.parquet(f"{base}/raw_listings.parquet")
    back = {r.url: r for r in collection.run_listing_csv_round_trip(spark, base).collect()}
    cleaned = {r.url: r for r in clean.clean_listings(read_table(spark, base, "raw_listings")).collect()}
    assert back == cleaned
    assert back["a"].dealer == '"Lee"\n& "Co\\"' and back["a"].carmodel == ""


def test_refreshed_auctions_keep_text(spark):
    base = folder()
    record = {"_id": 1, "month": "2020-03", "bidding_no": "1", "vehicle_class": " A\n\"x\" ", "quota": "1,077", "premium": "5"}
    records = [record, record, {**record, "_id": 2, "month": "", "vehicle_class": None}]
    body = json.dumps({"success": True, "result": {"total": 3, "records": records}})
    page = spark.createDataFrame([(1, 0, dt.datetime(2025, 1, 1), body)], API_PAGE_SCHEMA)
    page.write.parquet(f"{base}/auction_api_pages.parquet")
    got = sorted((tuple(r) for r in quality.run_refresh_auctions(spark, base).collect()), key=str)
    day = dt.date(2026, 1, 30)
    first = (1, "2020-03", 1, " A\n\"x\" ", 1077, None, None, 5, 2020, 3, day)
    assert got == [first, first, (2, "", 1, None, 1077, None, None, 5, None, None, day)]


def test_prepared_listings_keep_clean_values(spark, small_dir):
    prepared = {r.url: r for r in collection.run_prepare_listings(spark, small_dir).collect()}
    raw = read_table(spark, small_dir, "raw_listings")
    cleaned = {r.url: r for r in clean.clean_listings(raw).collect()}
    loans = {r.url: r for r in finance.loan_eligibility(ingest.listings(raw)).collect()}
    assert prepared.keys() == cleaned.keys()
    repaired = 0
    for url, row in prepared.items():
        changed = [name for name in CLEAN_COLUMNS if row[name] != cleaned[url][name]]
        assert all(cleaned[url][name] is None for name in changed)
        assert len(changed) <= row.repaired_count
        repaired += bool(changed)
        assert (row.coe_expiry, row.max_loan_months) == (loans[url].coe_expiry, loans[url].max_loan_months)
    assert repaired > 0


def test_lookup_returns_catalog_rows(spark, small_dir):
    out, columns = folder(), pricing.CATALOG_SCHEMA
    urls = [r.url for r in read_table(spark, small_dir, "listing_pages").select("url").distinct().collect()]
    listed, unknown = sorted(u for u in urls if u)[:3], "https://cars.example/elsewhere"
    names = [column.split(" ")[0] for column in columns.split(", ")]
    rows = [{**dict.fromkeys(names), "url": url, "price": 1.0} for url in [*listed, f"{listed[0]}/", unknown]]
    spark.createDataFrame(rows, columns).write.parquet(f"{out}/catalog")
    got = pricing.run_lookup_listings(spark, small_dir, catalog_dir=out).collect()
    assert sorted(r.url for r in got) == sorted({*listed} | ({f"{listed[0]}/"} & {*urls}))
