"""Financial projections for listings and for owners' cars.

Listings get rebates, scrap value, loan terms and depreciation; owners get a
trade-in quote and a full financial profile; the latest snapshot gets the
renewal view used to compare certificate renewal against deregistration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions import money
from motorlens.functions.parsing import parse_money, parse_reg_date
from motorlens.policy import (
    COE_LIFE_YEARS,
    DAYS_PER_MONTH,
    DEFAULT_AS_OF,
    DEFAULT_RENEWAL_CATEGORY,
    LOANS,
    REBATES,
    LoanPolicy,
    RebatePolicy,
)
from motorlens.schemas import LISTING_FIELDS

FINANCE_COLUMNS = (
    "parf_rebate",
    "coe_rebate",
    "scrap_value",
    "loan_amount",
    "monthly_installment",
    "total_interest",
    "downpayment",
    "monthly_depreciation",
)


def financial_columns(
    listings: DataFrame, rebates: RebatePolicy = REBATES, loans: LoanPolicy = LOANS
) -> DataFrame:
    """Add the eight finance columns to typed listings.

    Scrap value sums the two already-rounded rebates; loans run the full
    tenure whatever certificate life is left.
    """
    parf = F.round(money.parf_amount(F.col("arf"), F.col("car_age_years"), rebates), 2)
    coe = F.round(money.coe_amount(F.col("coe"), F.col("coe_months_left")), 2)
    df = listings.withColumns({"parf_rebate": parf, "coe_rebate": coe})
    df = df.withColumns(
        {
            "scrap_value": F.round(F.col("parf_rebate") + F.col("coe_rebate"), 2),
            "loan_amount": money.loan_amount(F.col("price"), F.col("omv"), loans),
        }
    )
    return df.withColumns(
        {
            "monthly_installment": money.monthly_installment(F.col("loan_amount"), loans),
            "total_interest": money.total_interest(F.col("loan_amount"), loans),
            "downpayment": F.round(F.col("price") - F.col("loan_amount"), 2),
            "monthly_depreciation": money.monthly_depreciation(
                F.col("price"), F.col("scrap_value"), F.col("coe_months_left")
            ),
        }
    )


def value_listings(listings: DataFrame) -> DataFrame:
    return financial_columns(listings).select("url", "price", *FINANCE_COLUMNS)


def loan_columns(as_of: dt.date = DEFAULT_AS_OF, loans: LoanPolicy = LOANS) -> dict[str, Column]:
    """Certificate expiry, whole months left, loan ceiling and whether a full
    loan tenure fits in the remaining certificate life."""
    expiry = F.add_months(F.col("reg_date"), 12 * COE_LIFE_YEARS)
    months = F.round(F.datediff(expiry, F.lit(as_of)) / F.lit(DAYS_PER_MONTH), 0)
    low = F.col("omv") <= F.lit(loans.omv_threshold)
    by_omv = lambda low_pct, high_pct: F.when(low, F.lit(round(100 * low_pct, 6))).otherwise(F.lit(round(100 * high_pct, 6)))
    return {
        "coe_expiry": F.date_format(expiry, "yyyy-MM-dd"),
        "coe_months_left": months,
        "max_loan_months": F.least(months, F.lit(float(loans.tenure_months))),
        "min_downpayment_pct": by_omv(1 - loans.low_omv_loan_pct, 1 - loans.high_omv_loan_pct),
        "max_loan_pct": by_omv(loans.low_omv_loan_pct, loans.high_omv_loan_pct),
        "can_loan_full_coe": F.coalesce(months <= F.lit(loans.tenure_months), F.lit(False)),
    }


def loan_eligibility(listings: DataFrame, as_of: dt.date = DEFAULT_AS_OF, loans: LoanPolicy = LOANS) -> DataFrame:
    """Loan terms that each listing's certificate and value allow."""
    return listings.select("url", *[value.alias(name) for name, value in loan_columns(as_of, loans).items()])


def trade_in_columns(requests: DataFrame, rebates: RebatePolicy = REBATES) -> DataFrame:
    """Trade-in quote of an owner's car; missing inputs count as 0 and the
    scrap value is summed before rounding."""
    zero = F.lit(0.0)
    parf = money.parf_amount(
        F.coalesce(F.col("arf"), zero), F.coalesce(F.col("car_age_years"), zero), rebates
    )
    coe = money.coe_amount(F.coalesce(F.col("coe"), zero), F.coalesce(F.col("coe_months_left"), zero))
    return requests.withColumns(
        {
            "parf_rebate": F.round(parf, 2),
            "coe_rebate": F.round(coe, 2),
            "scrap_value": F.round(parf + coe, 2),
        }
    )


def trade_in_quotes(requests: DataFrame) -> DataFrame:
    return trade_in_columns(requests).select("request_id", "parf_rebate", "coe_rebate", "scrap_value")


def financial_profiles(requests: DataFrame, loans: LoanPolicy = LOANS) -> DataFrame:
    """Trade-in value, loan terms and depreciation of each owner's car.

    Missing OMV counts as the low-OMV threshold; missing price and months as 0.
    """
    quoted = trade_in_columns(requests)
    omv = F.coalesce(F.col("omv"), F.lit(loans.omv_threshold))
    price = F.coalesce(F.col("price"), F.lit(0.0))
    months = F.coalesce(F.col("coe_months_left"), F.lit(0.0))
    df = quoted.withColumns({"loan_percent": money.loan_share(omv, loans), "_price": price, "_months": months})
    df = df.withColumn("loan_amount", F.round(F.col("_price") * F.col("loan_percent"), 2))
    return df.select(
        "request_id",
        "parf_rebate",
        "coe_rebate",
        "scrap_value",
        "loan_percent",
        "loan_amount",
        F.round(F.col("_price") - F.col("loan_amount"), 2).alias("downpayment"),
        money.monthly_installment(F.col("loan_amount"), loans).alias("monthly_installment"),
        money.total_interest(F.col("loan_amount"), loans).alias("total_interest"),
        F.lit(loans.tenure_months).alias("tenure_months"),
        money.monthly_depreciation(F.col("_price"), F.col("scrap_value"), F.col("_months")).alias(
            "monthly_depreciation"
        ),
    )


def remaining_life(reg_date, as_of: dt.date = DEFAULT_AS_OF):
    """Days to the certificate's tenth anniversary, and its label and months.

    Returns (days, label, months): the label is `Expired` for negative days or
    no date, else `Y yr M mth` in 365- and 30-day buckets; months = 12Y + M.
    """
    days = F.datediff(F.add_months(reg_date, 12 * COE_LIFE_YEARS), F.lit(as_of))
    expired = days.isNull() | (days < 0)
    years = F.floor(days / 365).cast("int")
    rest = F.floor(F.pmod(days, F.lit(365)) / 30).cast("int")
    label = F.when(expired, F.lit("Expired")).otherwise(F.format_string("%d yr %d mth", years, rest))
    months = F.when(~expired, years * 12 + rest)
    return days, label, months


def process_snapshot(
    snapshot: DataFrame,
    renewal_rates: DataFrame,
    category: str = DEFAULT_RENEWAL_CATEGORY,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The renewal view of one raw snapshot.

    Records without a transmission are dropped and exact repeats collapse to
    the smallest ``ingest_seq``; then remaining certificate life, renewal
    economics of one rate category and monthly consumption are added.
    """
    kept = snapshot.filter(F.col("transmission").isNotNull())
    deduped = kept.groupBy(*LISTING_FIELDS).agg(F.min("ingest_seq").alias("ingest_seq"))
    # One row per category (the rate table's key), so the broadcast side is
    # bounded by the number of renewal categories.
    rate = renewal_rates.select(
        F.col("category").alias("_category"),
        F.col("ten_year").alias("pqp_est_10y"),
        F.col("five_year").alias("pqp_est_5y"),
    )
    reg = parse_reg_date(F.col("reg_date"))
    _, label, months = remaining_life(reg, as_of)
    df = deduped.select(
        "ingest_seq",
        "url",
        "price",
        "arf",
        reg.alias("reg_date"),
        label.alias("years_months_left"),
        months.alias("months_left"),
        parse_money(F.col("arf")).alias("arf_val"),
        parse_money(F.col("price")).alias("price_numeric"),
    )
    df = df.withColumn("_wanted", F.lit(category))
    df = df.join(F.broadcast(rate), df["_wanted"] == rate["_category"], "left")
    df = df.withColumn("dereg_val_at_10y", F.bround(F.col("arf_val") / 2, 0))
    df = df.withColumns(
        {
            "extend_net_value_10y": F.col("dereg_val_at_10y") - F.col("pqp_est_10y"),
            "extend_net_value_5y": F.col("dereg_val_at_10y") - F.col("pqp_est_5y"),
            "cost_minus_dereg": F.col("price_numeric") - F.col("dereg_val_at_10y"),
        }
    )
    df = df.withColumn(
        "monthly_consumption_worth",
        F.when(F.col("months_left") != 0, F.col("cost_minus_dereg") / F.col("months_left")),
    )
    return df.select(
        "ingest_seq",
        "url",
        "price",
        "arf",
        "reg_date",
        "years_months_left",
        "months_left",
        "arf_val",
        "dereg_val_at_10y",
        "pqp_est_10y",
        "pqp_est_5y",
        "extend_net_value_10y",
        "extend_net_value_5y",
        "price_numeric",
        "cost_minus_dereg",
        "monthly_consumption_worth",
    )


def long_life_shortlist(processed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` processed listings with over two years of certificate left:
    longest life, then best deregistration value, then cheapest per month."""
    order = [
        F.col("months_left").desc(),
        F.col("dereg_val_at_10y").desc_nulls_last(),
        F.col("monthly_consumption_worth").asc_nulls_last(),
        F.col("ingest_seq").asc(),
    ]
    # orderBy + limit plans a per-partition top-n merged once; only the n
    # survivors are numbered.
    top = processed.filter(F.col("months_left") > 24).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).alias("rank"),
        "ingest_seq",
        "url",
        "years_months_left",
        "months_left",
        "dereg_val_at_10y",
        "monthly_consumption_worth",
        "price_numeric",
    )


