"""Inputs as large or careless collections store them: tables kept as folders,
numbers out of range, padded text, and requests for many candidates."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from motorlens.functions.parsing import parse_measure, parse_measure_int
from motorlens.plans import streams
from motorlens.sources.api_pages import download_stop
from motorlens.sources.sinks import write_csv


def test_streams_read_a_table_stored_as_a_folder(spark, small_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{small_dir}/raw_listings.parquet")
    raw.repartition(3).write.parquet(f"{base}/raw_listings.parquet")
    as_folder = streams.run_stream_collection_stats(spark, base).first()
    assert as_folder == streams.run_stream_collection_stats(spark, small_dir).first()
    assert as_folder.row_count == raw.count() > 0
    typed = streams.run_stream_ingest_listings(spark, base)
    assert typed.count() == raw.select("url").distinct().count()


def test_numbers_out_of_range_or_padded(spark):
    rows = spark.createDataFrame([("99999999999",), (" 12,345 ",), ("2147483647",), ("7.9",)], "v string")
    parsed = rows.select(parse_measure_int(F.col("v")), parse_measure(F.col("v"))).collect()
    assert [r[0] for r in parsed] == [None, 12345, 2147483647, 7]
    assert parsed[1][1] == 12345.0


def test_csv_keeps_white_space(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    write_csv(spark.createDataFrame([(" padded ",)], "v string").coalesce(1), path)
    assert [r.value for r in spark.read.text(path).collect()] == ["v", " padded "]


def test_download_reports_only_the_page_that_ended_it(spark):
    def page(i, success, total=2):
        record = '{"_id": 1}' if success else ""
        return (i, i * 100, f'{{"success": {str(success).lower()}, "error": "busy", "result": {{"total": {total}, "records": [{record}]}}}}')

    schema = "fetch_id long, request_offset int, body string"
    complete = spark.createDataFrame([page(0, True), page(1, True), page(2, False)], schema)
    assert download_stop(complete).collect() == []
    broken = spark.createDataFrame([page(0, True), page(1, False), page(2, False)], schema)
    assert [r.fetch_id for r in download_stop(broken).collect()] == [1]
