"""Golden values and edge cases of the finance rules and text parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from motorlens.functions.parsing import parse_measure, parse_money, parse_reg_date, strip_ws
from motorlens.operators import finance, pricing


def one(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_trade_in_quote_golden(spark):
    req = one(spark, [(1, 15000.0, 6.0, 50000.0, 48.0)], "request_id long, arf double, car_age_years double, coe double, coe_months_left double")
    row = finance.trade_in_quotes(req).first()
    assert (row.parf_rebate, row.coe_rebate, row.scrap_value) == (9750.0, 20000.0, 29750.0)


@pytest.mark.parametrize(
    "age,expected", [(4.99, 7500.0), (5.0, 7000.0), (9.99, 5000.0), (10.0, 0.0), (None, 0.0)]
)
def test_rebate_tiers(spark, age, expected):
    df = one(spark, [("u", 10000, age, None, None, 100000.0, 20000.0)],
             "url string, arf int, car_age_years double, coe double, coe_months_left double, price double, omv double")
    assert finance.value_listings(df).first().parf_rebate == expected


@pytest.mark.parametrize("omv,share", [(20000.0, 0.7), (20001.0, 0.6), (None, 0.6)])
def test_loan_share(spark, omv, share):
    df = one(spark, [("u", 10000, 3.0, 1.0, 10.0, 100000.0, omv)],
             "url string, arf int, car_age_years double, coe double, coe_months_left double, price double, omv double")
    assert finance.value_listings(df).first().loan_amount == round(100000 * share, 2)


def test_installment_golden(spark):
    df = one(spark, [("u", 1, 1.0, 1.0, 10.0, 79800.0, 20000.0)],
             "url string, arf int, car_age_years double, coe double, coe_months_left double, price double, omv double")
    assert finance.value_listings(df).first().monthly_installment == 794.41


@pytest.mark.parametrize("months,rebate,depr", [(-1.0, 0.0, None), (0.0, 0.0, None), (None, 0.0, None)])
def test_months_left_edges(spark, months, rebate, depr):
    df = one(spark, [("u", 1000, 3.0, 50000.0, months, 100000.0, 1.0)],
             "url string, arf int, car_age_years double, coe double, coe_months_left double, price double, omv double")
    row = finance.value_listings(df).first()
    assert row.coe_rebate == rebate and row.monthly_depreciation == depr


def test_loan_eligibility_golden(spark):
    as_of = dt.date(2026, 1, 30)
    df = one(spark, [("a", as_of - dt.timedelta(days=4), 1.0), ("b", as_of - dt.timedelta(days=22095), 1.0)],
             "url string, reg_date date, omv double")
    got = {r.url: r.coe_months_left for r in finance.loan_eligibility(df).collect()}
    assert got == {"a": 120.0, "b": -606.0}


def test_remaining_life_edges(spark):
    as_of = dt.date(2026, 1, 30)
    # Registration dates whose tenth anniversary lies -1, 0, 364 and 365 days ahead.
    dates = {
        "expired": dt.date(2016, 1, 29),
        "zero": dt.date(2016, 1, 30),
        "d364": dt.date(2017, 1, 29),
        "d365": dt.date(2017, 1, 30),
    }
    df = one(spark, [(k, v) for k, v in dates.items()], "k string, d date")
    _, label, months = finance.remaining_life(F.col("d"), as_of)
    got = {r.k: (r.l, r.m) for r in df.select("k", label.alias("l"), months.alias("m")).collect()}
    assert got == {"expired": ("Expired", None), "zero": ("0 yr 0 mth", 0), "d364": ("0 yr 12 mth", 12), "d365": ("1 yr 0 mth", 12)}


def test_leap_day_expiry(spark):
    df = one(spark, [("u", dt.date(2016, 2, 29), 1.0)], "url string, reg_date date, omv double")
    assert finance.loan_eligibility(df).first().coe_expiry == "2026-02-28"


def test_parsing_edges(spark):
    # Values made up for the test, shaped like collector output.
    rows = [("NaN",), ("12d",), ("$80,800",), ("N.A.",), ("",), ("1.2.3",), ("59,246 km (11k /yr)",)]
    df = one(spark, rows, "s string").select(
        "s", parse_measure(F.col("s")).alias("m"), parse_money(F.col("s")).alias("money")
    )
    got = {r.s: (r.m, r.money) for r in df.collect()}
    assert got["NaN"] == (None, None)
    assert got["12d"][0] is None
    assert got["$80,800"] == (80800.0, 80800.0)
    assert got["N.A."] == (None, None)
    assert got[""] == (None, None)
    assert got["1.2.3"] == (None, None)
    assert got["59,246 km (11k /yr)"][0] == 59246.0


def test_dates(spark):
    rows = [("28-Jan-98",), ("05/08/2019",), ("31-Feb-2021",), ("28-JAN-2021",), ("2020-02-29",), ("junk",)]
    got = {r.s: r.d for r in one(spark, rows, "s string").select("s", parse_reg_date(F.col("s")).alias("d")).collect()}
    assert got == {
        "28-Jan-98": dt.date(1998, 1, 28),
        "05/08/2019": dt.date(2019, 8, 5),
        "31-Feb-2021": None,
        "28-JAN-2021": dt.date(2021, 1, 28),
        "2020-02-29": dt.date(2020, 2, 29),
        "junk": None,
    }


def test_strip_keeps_inner_text(spark):
    row = one(spark, [(" \tLee's 88 Autos\n",)], "s string").select(strip_ws(F.col("s")).alias("t")).first()
    assert row.t == "Lee's 88 Autos"


@pytest.mark.parametrize(
    "price,pred,flag",
    [(116688.0, 94716.06, "overpriced"), (124800.0, 108261.57, "fair"), (100.0, 115.0, "fair"), (100.0, 85.0, "fair"),
     (100.0, None, None)],
)
def test_deal_flags(spark, price, pred, flag):
    df = one(spark, [(price, pred)], "price double, predicted_price double")
    assert pricing.flag_deals(df).first().anomaly_flag == flag
