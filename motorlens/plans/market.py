"""Jobs serving owners and browsers of the market: valuations, quotes,
constraint matching, recommendations and catalog views."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from motorlens.operators import finance, ingest, recommend
from motorlens.policy import DEFAULT_AS_OF
from motorlens.session import cut_lineage, job_dir
from motorlens.sources.sinks import write_json
from motorlens.sources.tables import read_table

log = logging.getLogger("motorlens")


def listings(
    spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """Typed listings derived from the raw collection, optionally with only some fields filled."""
    return ingest.listings(read_table(spark, base_dir, "raw_listings"), as_of, fields)


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners' replacement requests."""
    return read_table(spark, base_dir, "owner_requests")


def market(
    spark: SparkSession, base_dir: str, materialize: bool = True, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """Market rows with finance columns, optionally narrowed to ``columns``.
    Materialised once in the shared checkpoint folder when several joins scan
    it; a checkpoint cannot prune columns, so callers narrow it first."""
    rows = recommend.market_rows(listings(spark, base_dir))
    if columns:
        rows = rows.select(*columns)
    return cut_lineage(rows) if materialize else rows


def narrow_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market columns the request joins use, materialised once and made
    from no more than the fields they need."""
    rows = recommend.market_rows(listings(spark, base_dir, fields=recommend.MARKET_FIELDS))
    return cut_lineage(rows.select(*recommend.MARKET_COLUMNS))


def run_value_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebates, scrap value, loan terms and monthly depreciation of every typed listing."""
    return finance.value_listings(listings(spark, base_dir))


def run_loan_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Certificate expiry, whole months left, loan ceiling and tenure eligibility per listing."""
    return finance.loan_eligibility(listings(spark, base_dir))


def run_trade_in_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each owner's trade-in quote: registration-fee rebate plus the unused certificate."""
    return finance.trade_in_quotes(requests(spark, base_dir))


def run_financial_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each owner's car with trade-in value, loan terms and monthly depreciation."""
    return finance.financial_profiles(requests(spark, base_dir))


def run_match_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every recommend request paired with the market listings meeting its constraints."""
    return recommend.match_constraints(narrow_market(spark, base_dir), requests(spark, base_dir))


def run_filter_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recommend request, the market listings left after each constraint in turn."""
    return recommend.filter_funnel(narrow_market(spark, base_dir), requests(spark, base_dir))


def run_candidate_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recommend request, each similarity feature's range over its candidates."""
    return recommend.candidate_ranges(narrow_market(spark, base_dir), requests(spark, base_dir))


def run_recommend_replacements(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank replacements for every owner and write the per-request summary
    (trade-in quote and candidate count, requests without candidates too)."""
    out_dir = out_dir or job_dir(spark, "recommend_replacements")
    m = narrow_market(spark, base_dir)
    reqs = requests(spark, base_dir)
    stats = cut_lineage(recommend.recommendation_stats(m, reqs))
    write_json(recommend.recommendation_summary(m, reqs, stats=stats), f"{out_dir}/summary")
    return recommend.recommend_replacements(m, reqs, stats=stats)


def run_explore_category(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank listings of another vehicle type for exploring owners, and report
    the available types to those whose category is empty."""
    out_dir = out_dir or job_dir(spark, "explore_category")
    m = narrow_market(spark, base_dir)
    reqs = requests(spark, base_dir)
    stats = cut_lineage(recommend.explore_stats(m, reqs))
    write_json(recommend.explore_unmatched(m, reqs, stats=stats), f"{out_dir}/unmatched")
    return recommend.explore_category(m, reqs, stats=stats)


def run_catalog_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market size, vehicle types offered and price range."""
    return recommend.catalog_stats(market(spark, base_dir, materialize=False))


def run_browse_catalog(
    spark: SparkSession,
    base_dir: str,
    vehicle_type: str | None = None,
    max_price: float | None = None,
    sort_by: str = "price",
    sort_order: str = "asc",
    page_size: int = 20,
) -> DataFrame:
    """Market listings filtered, ordered and numbered into pages."""
    return recommend.browse_catalog(
        market(spark, base_dir, materialize=False), vehicle_type, max_price, sort_by, sort_order, page_size
    )


def run_recommendation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recommend request, including those with no candidates: the trade-in
    quote and the number of candidate listings."""
    m = narrow_market(spark, base_dir)
    return recommend.recommendation_summary(m, requests(spark, base_dir))


def run_explore_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explore requests whose category has no listing, with the sorted vehicle
    types the market offers instead."""
    m = narrow_market(spark, base_dir)
    return recommend.explore_unmatched(m, requests(spark, base_dir))


def run_catalog_page(
    spark: SparkSession,
    base_dir: str,
    page: int = 1,
    vehicle_type: str | None = None,
    max_price: float | None = None,
    sort_by: str = "price",
    sort_order: str = "asc",
    page_size: int = 20,
) -> DataFrame:
    """One page of the market listings in the chosen order, with the total."""
    return recommend.catalog_page(
        market(spark, base_dir, materialize=False), page, vehicle_type, max_price, sort_by, sort_order, page_size
    )
