"""Cleaning reads each value once and compares few URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from motorlens.functions.parsing import parse_measure_int, parse_reg_date
from motorlens.operators.clean import first_per_key


def test_a_measure_is_cut_once(spark):
    # Every mention of the pattern is matched again for each row.
    assert str(parse_measure_int(F.col("arf"))).count("regexp_extract") == 1


def test_first_sightings_are_sorted_by_a_hash_of_the_url(spark, capsys):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), (None, 1, "z")], "url string, day int, text string")
    first = first_per_key(rows, "url", ("day",))
    assert sorted(first.collect(), key=str) == [("a", 1, "y"), (None, 1, "z")]
    first.explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if " Sort [" in line]
    assert sorts and not any(" Sort [url" in line for line in sorts)


def test_plain_values_read_like_decorated_ones(spark):
    texts = {"12.5": 12, "12.": None, ".5": None, "1e5": None, "12f": None, "NaN": None, " 12 km ": 12, "$2,147,483,648": None, "2147483647.9": 2147483647}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row.text: row.value for row in rows.select("text", parse_measure_int(F.col("text")).alias("value")).collect()} == texts
    dates = {"1-Jan-69": "1969-01-01", "1-jan-68": "2068-01-01", "01-Jan-2017": "2017-01-01", "31-Feb-20": None, "3/4/2020": "2020-04-03"}
    rows = spark.createDataFrame([(text,) for text in dates], "text string")
    assert {row.text: row.day for row in rows.select("text", parse_reg_date(F.col("text")).cast("string").alias("day")).collect()} == dates
