"""Typed listings and auctions: the tables every later job reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.functions.parsing import parse_count, parse_year_month
from motorlens.operators.clean import clean_listings
from motorlens.policy import COE_LIFE_DAYS, DAYS_PER_MONTH, DAYS_PER_YEAR, DEFAULT_AS_OF
from motorlens.schemas import AUCTION_COLUMNS, LISTING_TABLE_COLUMNS

DATA_SOURCE = "web_listings"


def derive_age(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Age in years and fractional certificate months left, from ``reg_date``.

    Both are null without a date; future dates give negative ages and
    certificates past ten years give negative months.
    """
    days = F.datediff(F.lit(as_of), F.col("reg_date"))
    derived = {"car_age_years": days / F.lit(DAYS_PER_YEAR)}
    # A months-left column already supplied (whole months from the loan
    # eligibility step) is kept; otherwise the fractional estimate is added.
    if "coe_months_left" not in df.columns:
        derived["coe_months_left"] = (F.lit(COE_LIFE_DAYS) - days) / F.lit(DAYS_PER_MONTH)
    return df.withColumns(derived)


def stamp_lineage(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return df.withColumns({"data_source": F.lit(DATA_SOURCE), "ingestion_date": F.lit(as_of)})


def listings_from_clean(clean: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return stamp_lineage(derive_age(clean, as_of), as_of).select(*LISTING_TABLE_COLUMNS)


def listings(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, fields: tuple[str, ...] | None = None) -> DataFrame:
    """The typed listings table: one cleaned row per URL with age, remaining
    certificate months and lineage columns. With ``fields``, other listing
    fields are null."""
    return listings_from_clean(clean_listings(raw, fields), as_of)


def auctions(raw_auctions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typed auction results: bid counts as ints and the calendar of ``month``."""
    month_start = parse_year_month(F.col("month"))
    return raw_auctions.select(
        F.col("_id").cast("int"),
        F.col("month"),
        F.col("bidding_no").cast("int"),
        F.col("vehicle_class"),
        F.col("quota").cast("int"),
        parse_count(F.col("bids_success")).alias("bids_success"),
        parse_count(F.col("bids_received")).alias("bids_received"),
        F.col("premium").cast("int"),
        F.year(month_start).alias("coe_year"),
        F.month(month_start).alias("coe_month"),
        F.lit(as_of).alias("ingestion_date"),
    ).select(*AUCTION_COLUMNS)
