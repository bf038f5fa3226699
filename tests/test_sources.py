"""Auction API pages flattened like a sequential download would."""

from __future__ import annotations

import json

from motorlens.sources.api_pages import flatten_api_pages


def page(offset, total, ids, success=True):
    # Responses made up for the test, shaped like the open-data API's pages.
    if not success:
        return json.dumps({"success": False, "error": {"message": "Rate limit exceeded"}})
    records = [
        {
            "_id": i,
            "month": "2020-01",
            "bidding_no": "1",
            "vehicle_class": "Category A",
            "quota": "1,214",
            "bids_success": " 1,199 ",
            "bids_received": "x",
            "premium": "60545",
        }
        for i in ids
    ]
    return json.dumps({"success": True, "result": {"offset": offset, "total": total, "records": records}})


def test_walk_stops_at_total_and_failures(spark):
    pages = [
        (1, 0, page(0, 5, [1, 2])),
        (2, 2, page(2, 5, [3, 4])),
        (3, 4, page(4, 5, [5])),
        (4, 5, page(5, 5, [6])),
    ]
    df = spark.createDataFrame(pages, "fetch_id long, request_offset int, body string")
    rows = flatten_api_pages(df).collect()
    assert sorted(r["_id"] for r in rows) == [1, 2, 3, 4, 5]
    r = rows[0]
    assert (r.quota, r.bids_success, r.bids_received, r.premium) == (1214, 1199, None, 60545)

    failed = [(1, 0, page(0, 9, [1, 2])), (2, 2, page(0, 0, [], success=False)), (3, 4, page(4, 9, [5]))]
    rows = flatten_api_pages(spark.createDataFrame(failed, "fetch_id long, request_offset int, body string")).collect()
    assert sorted(r["_id"] for r in rows) == [1, 2]

    empty = [(1, 0, page(0, 9, [1])), (2, 1, page(1, 9, [])), (3, 2, page(2, 9, [3]))]
    rows = flatten_api_pages(spark.createDataFrame(empty, "fetch_id long, request_offset int, body string")).collect()
    assert [r["_id"] for r in rows] == [1]


def test_listing_csv_round_trip(spark, small_dir):
    import tempfile

    from motorlens.plans import collection
    from motorlens.schemas import CLEAN_COLUMNS
    from motorlens.sources.csv import scan_listings_csv

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cleaned = collection.run_clean_listings(spark, small_dir, out_dir=out)
    back = scan_listings_csv(spark, f"{out}/listings_csv").select(*CLEAN_COLUMNS)
    assert sorted(back.collect()) == sorted(cleaned.select(*CLEAN_COLUMNS).collect())


def test_auction_csv_by_name(spark, tmp_path):
    from motorlens.sources.csv import scan_auctions_csv

    # A made-up export whose columns come in another order, one missing.
    path = tmp_path / "auctions.csv"
    path.write_text('premium,month,_id,bids_success\n"60,545",2020-01,7,"1,199"\nx,2020-02,8,12\n')
    rows = {r["_id"]: r for r in scan_auctions_csv(spark, str(path)).collect()}
    assert rows[7].bids_success == 1199 and rows[7].premium is None and rows[7].month == "2020-01"
    assert rows[8].premium is None and rows[8].quota is None
