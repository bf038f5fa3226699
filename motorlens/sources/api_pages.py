"""Saved responses of the auction open-data API, flattened into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.functions.parsing import parse_count

RECORD_FIELDS = ("_id", "month", "bidding_no", "vehicle_class", "quota", "bids_success", "bids_received", "premium")

# Every record member is read as text; numbers keep their written form.
API_BODY_SCHEMA = T.StructType(
    [
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("offset", T.LongType()),
                    T.StructField("limit", T.LongType()),
                    T.StructField("total", T.LongType()),
                    T.StructField(
                        "records",
                        T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])),
                    ),
                ]
            ),
        ),
    ]
)


def walked_pages(pages: DataFrame) -> DataFrame:
    """Which pages a sequential download would have reached and kept.

    Pages are walked by (request_offset, fetch_id). The walk stops before the
    first failed or empty page and after the page at which the records
    gathered reach the first page's ``total``. Only these few numbers of each
    API call are put in order, never the bodies.
    """
    body = F.from_json("body", API_BODY_SCHEMA)
    calls = pages.select("fetch_id", "request_offset", body.alias("b")).select(
        "fetch_id",
        "request_offset",
        F.coalesce("b.success", F.lit(False)).alias("success"),
        F.col("b.error").alias("error"),
        F.col("b.result.total").alias("total"),
        F.greatest(F.coalesce(F.size("b.result.records"), F.lit(0)), F.lit(0)).alias("records"),
    )
    order = Window.orderBy("request_offset", "fetch_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ok = F.col("success") & (F.col("records") > 0)
    marked = calls.select(
        "*",
        F.first("total").over(upto).alias("first_total"),
        F.every(ok).over(upto).alias("ok_so_far"),
        F.coalesce(F.every(ok).over(before), F.lit(True)).alias("ok_before"),
        F.coalesce(F.sum("records").over(before), F.lit(0)).alias("gathered"),
    )
    asked_for = F.col("first_total").isNull() | (F.col("gathered") < F.col("first_total"))
    reached, kept = F.col("ok_before") & asked_for, F.col("ok_so_far") & asked_for
    return marked.select("fetch_id", "request_offset", "success", "error", reached.alias("reached"), kept.alias("kept"))


def flatten_api_pages(pages: DataFrame) -> DataFrame:
    """Auction result rows from the pages a download would have walked."""
    kept = pages.join(walked_pages(pages).filter("kept"), "fetch_id", "left_semi")
    records = kept.select(F.inline(F.from_json("body", API_BODY_SCHEMA)["result"]["records"]))
    return records.select(
        parse_count(F.col("_id")).alias("_id"),
        F.col("month"),
        parse_count(F.col("bidding_no")).alias("bidding_no"),
        F.col("vehicle_class"),
        parse_count(F.col("quota")).alias("quota"),
        parse_count(F.col("bids_success")).alias("bids_success"),
        parse_count(F.col("bids_received")).alias("bids_received"),
        parse_count(F.col("premium")).alias("premium"),
    )


def download_stop(pages: DataFrame) -> DataFrame:
    """The page that ended the walk by failing: its offset and error. Pages
    after the last one asked for are never reached."""
    walked = walked_pages(pages)
    return walked.filter("reached AND NOT kept AND NOT success").select("fetch_id", "request_offset", "error")
