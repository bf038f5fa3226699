"""Constraint matching, similarity ranking and catalog browsing for owners.

Many owners are served in one plan. Each request's constraints become
columns; listings are joined to the broadcast requests (a hash join on the
vehicle type), so the listing table is scanned once and never shuffled, and
only each request's best candidates ever cross a shuffle. Per-request
statistics need no such pairs: they add up blocks of listings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorlens.functions.parsing import strip_ws
from motorlens.llm.vector_tiles import score_tiles
from motorlens.operators.candidates import TILE_LISTINGS, likely_candidates
from motorlens.operators.finance import financial_columns, trade_in_columns
from motorlens.operators.ordering import number_rows
from motorlens.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast_join
from motorlens.policy import RECOMMEND
from motorlens.session import cut_lineage

FEATURES = RECOMMEND.features

MARKET_COLUMNS = (
    "url",
    "carmodel",
    "type_of_vehicle",
    "price",
    "monthly_installment",
    "coe_months_left",
    *FEATURES,
)

# Collected fields that these columns are made from.
MARKET_FIELDS = (
    "carmodel",
    "type_of_vehicle",
    "price",
    "omv",
    "reg_date",
    "engine_cap",
    "power",
    "curb_weight",
    "mileage",
)


def market_rows(listings: DataFrame) -> DataFrame:
    """Listings on offer: a positive price and a known, non-negative age,
    with their finance columns."""
    return financial_columns(listings).filter((F.col("price") > 0) & (F.col("car_age_years") >= 0))


def _market_side(market: DataFrame) -> DataFrame:
    """The narrow projection joined against requests, with a lower-case type key."""
    return market.select(*MARKET_COLUMNS).withColumn("m_type", F.lower(F.col("type_of_vehicle")))


def filter_vehicle_type(df: DataFrame, vehicle_type: str | None) -> DataFrame:
    """Listings of one vehicle type, ignoring case and outer white space;
    no filter when the type is null or empty."""
    if vehicle_type is None or not vehicle_type.strip():
        return df
    return df.filter(F.lower(F.col("type_of_vehicle")) == F.lit(vehicle_type.strip().lower()))


def filter_months_left(df: DataFrame, min_months: float | None = RECOMMEND.default_min_coe_months) -> DataFrame:
    """Listings with at least ``min_months`` of certificate left; off for null or 0."""
    return df.filter(F.col("coe_months_left") >= F.lit(float(min_months))) if min_months else df


def filter_monthly_budget(df: DataFrame, max_monthly: float | None) -> DataFrame:
    """Listings whose monthly instalment fits the budget; off for null or 0."""
    return df.filter(F.col("monthly_installment") <= F.lit(float(max_monthly))) if max_monthly else df


def filter_max_price(df: DataFrame, max_price: float | None) -> DataFrame:
    """Listings at or under a price ceiling; off for null or 0."""
    return df.filter(F.col("price") <= F.lit(float(max_price))) if max_price else df


def lookup_listings(catalog: DataFrame, urls: DataFrame) -> DataFrame:
    """Catalog rows of the given listing keys (a table with a ``url`` column);
    unknown keys are simply absent."""
    return catalog.join(urls.select("url").distinct(), "url", "left_semi")


def _active(col: Column) -> Column:
    """A numeric constraint is off when null or 0."""
    return F.when(col != 0, col)


def recommend_constraints(requests: DataFrame, default_min_months: int = RECOMMEND.default_min_coe_months) -> DataFrame:
    """Normalised constraint columns of recommend requests.

    ``c_type`` is the trimmed, lower-cased wanted type (null when off);
    ``c_min``, ``c_budget`` and ``c_price`` are null when off (null or 0).
    A request table without a ``min_coe_months`` column gets the default.
    """
    req = requests.filter(F.col("mode") == F.lit("recommend"))
    wanted = strip_ws(F.col("vehicle_type"))
    min_months = F.col("min_coe_months") if "min_coe_months" in requests.columns else F.lit(default_min_months)
    return req.withColumns(
        {
            "c_type": F.when(wanted != F.lit(""), F.lower(wanted)),
            "c_min": _active(min_months).cast("double"),
            "c_budget": _active(F.col("max_monthly_budget")),
            "c_price": _active(F.col("max_price")),
        }
    )


def explore_constraints(requests: DataFrame) -> DataFrame:
    """Constraint columns of explore requests: a required type and an
    optional price ceiling; no months-left or budget constraint."""
    req = requests.filter(F.col("mode") == F.lit("explore"))
    wanted = strip_ws(F.col("target_type"))
    return req.withColumns(
        {
            "c_type": F.when(wanted != F.lit(""), F.lower(wanted)),
            "c_min": F.lit(None).cast("double"),
            "c_budget": F.lit(None).cast("double"),
            "c_price": _active(F.col("max_budget")),
        }
    ).filter(F.col("c_type").isNotNull())


CONSTRAINT_COLUMNS = ("c_type", "c_min", "c_budget", "c_price")


def _passes(name: str) -> Column:
    """Market-side test of one constraint; an off constraint passes."""
    test = {
        "c_min": F.col("coe_months_left") >= F.col("c_min"),
        "c_budget": F.col("monthly_installment") <= F.col("c_budget"),
        "c_price": F.col("price") <= F.col("c_price"),
    }[name]
    return F.col(name).isNull() | test


def _range_condition() -> Column:
    return _passes("c_min") & _passes("c_budget") & _passes("c_price")


# Join keys standing for a listing without a vehicle type, and for any type.
NO_TYPE = "\u0000"
ANY_TYPE = "\u0001"


def _join_market(
    market_side: DataFrame,
    side: DataFrame,
    condition: Column | None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Pairs of market rows and ``side`` rows meeting the type constraint and
    ``condition``, as one broadcast hash join on the vehicle type.

    Every listing is probed under its own type and under the key that rows
    without a type constraint share, so every pair is found by a hash probe and
    the join stays in generated code.
    """
    extra = condition if condition is not None else F.lit(True)
    own_type = F.coalesce(F.col("m_type"), F.lit(NO_TYPE))
    market_keyed = market_side.withColumn("m_key", F.explode(F.array(own_type, F.lit(ANY_TYPE))))
    keyed = side.withColumn("c_key", F.coalesce(F.col("c_type"), F.lit(ANY_TYPE)))
    pairs = bounded_broadcast_join(market_keyed, keyed, (F.col("m_key") == F.col("c_key")) & extra, max_rows=max_rows)
    return pairs.drop("m_key", "c_key")


def match_constraints(market: DataFrame, requests: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every (recommend request, market listing) pair meeting all the
    request's active constraints."""
    side = recommend_constraints(requests).select("request_id", *CONSTRAINT_COLUMNS)
    pairs = _join_market(_market_side(market), side, _range_condition(), max_rows)
    return pairs.select("request_id", "url", "price", "monthly_installment", "coe_months_left")


# Market column that each numeric constraint tests, and whether it is a ceiling.
TESTED = {
    "c_min": ("coe_months_left", False),
    "c_budget": ("monthly_installment", True),
    "c_price": ("price", True),
}


def _count_below(bounds: list[float], value: Column, inclusive: bool = False) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``, or at it."""
    side = "right" if inclusive else "left"

    @F.pandas_udf("int")
    def count(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(bounds, float), values.to_numpy(float), side=side))

    return count(value.cast("double"))


@dataclass(frozen=True)
class Steps:
    """The values that requests give one constraint, as steps from the easiest
    listing to the hardest: each request accepts a run of first steps.

    Runs are pieced together from blocks of 1, 2, 4, ... steps, so a request
    looks up a few blocks, and a listing counts towards a few.
    """

    constraint: str
    bounds: list[float]

    @property
    def levels(self) -> int:
        return (len(self.bounds) + 1).bit_length()

    def of_listing(self) -> Column:
        """The step a listing stands on; the last one passes only without a constraint."""
        column, is_ceiling = TESTED[self.constraint]
        last = F.lit(len(self.bounds))
        passed = _count_below(self.bounds, F.col(column), inclusive=not is_ceiling)
        return F.when(F.col(column).isNull(), last).otherwise(passed if is_ceiling else last - passed)

    def accepted(self) -> Column:
        """How many first steps a constraint accepts; all of them when it is off."""
        below = _count_below(self.bounds, F.col(self.constraint))
        run = below + 1 if TESTED[self.constraint][1] else F.lit(len(self.bounds)) - below
        return F.when(F.col(self.constraint).isNull(), self.everything()).otherwise(run)

    def everything(self) -> Column:
        return F.lit(len(self.bounds) + 1)

    def blocks_around(self, step: Column) -> Column:
        """Blocks holding a step that some run is pieced together from."""
        places = [F.shiftright(step + (1 << self.levels), level) for level in range(self.levels)]
        return F.filter(F.array(*places), lambda block: block % 2 == 0)

    def blocks_of_run(self, run: Column) -> Column:
        """The blocks that together hold exactly the first ``run`` steps."""
        places = [
            F.when(F.shiftright(run, level) % 2 == 1, F.shiftright(run + (1 << self.levels), level) - 1)
            for level in range(self.levels)
        ]
        return F.array_compact(F.array(*places))


def constraint_set_stats(market: DataFrame, constraints: DataFrame, funnel: bool = True) -> DataFrame:
    """Candidate counts and feature ranges per distinct constraint set.

    Requests sharing constraints share this work. Listings are first summed up
    by type and by blocks of constraint values, and each set adds up the blocks
    it accepts, so no set is compared with single listings. With ``funnel``, the
    listings left after the months-left, budget and price constraints are
    counted cumulatively. Feature minima and maxima cover rows passing all
    constraints.
    """
    side = _market_side(market)
    sets = constraints.select(*CONSTRAINT_COLUMNS).distinct()
    # Distinct values only: owners choose from far fewer than there are requests.
    given = sets.agg(*[F.sort_array(F.collect_set(name)).alias(name) for name in TESTED]).first()
    steps = [Steps(name, given[name]) for name in TESTED]
    ranges = [(f"{end}_{f}", f, getattr(F, end)) for f in FEATURES for end in ("min", "max")]

    places = [f"at_{s.constraint}" for s in steps]
    cells = (
        side.select("m_type", *FEATURES, *[s.of_listing().alias(place) for s, place in zip(steps, places)])
        .groupBy("m_type", *places)
        .agg(F.count(F.lit(1)).alias("n"), *[end(f).alias(name) for name, f, end in ranges])
    )
    # Every listing counts under its own type and for sets without a type.
    own_type = F.coalesce(F.col("m_type"), F.lit(NO_TYPE))
    blocks = cells.withColumn("m_key", F.explode(F.array(own_type, F.lit(ANY_TYPE))))
    for s, place in zip(steps, places):
        blocks = blocks.withColumn(place, F.explode(s.blocks_around(F.col(place))))
    blocks = blocks.groupBy("m_key", *places).agg(
        F.sum("n").alias("n"), *[end(name).alias(name) for name, _, end in ranges]
    )

    # After each stage of the funnel, the constraints still to come are off.
    counts = ("n_after_months", "n_after_budget", "n_candidates") if funnel else ("n_candidates",)
    runs = [f"run_{s.constraint}" for s in steps]
    asked = sets.withColumns({run: s.accepted() for s, run in zip(steps, runs)})
    first = len(steps) - len(counts) + 1
    stages = [
        F.struct(
            F.lit(name).alias("stage"),
            *[(F.col(run) if i < first + at else s.everything()).alias(run) for i, (s, run) in enumerate(zip(steps, runs))],
        )
        for at, name in enumerate(counts)
    ]
    asked = asked.select(*CONSTRAINT_COLUMNS, F.explode(F.array(*stages)).alias("s")).select(*CONSTRAINT_COLUMNS, "s.*")
    for s, run in zip(steps, runs):
        asked = asked.withColumn(run, F.explode(s.blocks_of_run(F.col(run))))
    is_accepted = F.coalesce(F.col("c_type"), F.lit(ANY_TYPE)) == F.col("m_key")
    for place, run in zip(places, runs):
        is_accepted = is_accepted & (F.col(run) == F.col(place))
    # Sets no listing passes keep their row, so funnels stay complete.
    full = asked.join(blocks, is_accepted, "left").groupBy(*CONSTRAINT_COLUMNS).agg(
        *[F.coalesce(F.sum(F.when(F.col("stage") == name, F.col("n"))), F.lit(0)).alias(name) for name in counts],
        *[end(F.when(F.col("stage") == "n_candidates", F.col(name))).alias(name) for name, _, end in ranges],
    )
    if not funnel:
        return full
    # Rows per type key; Spark broadcasts it at run time when it is small.
    per_type = side.groupBy(F.col("m_type").alias("t_type")).agg(F.count(F.lit(1)).alias("t_rows"))
    full = full.join(per_type, full["c_type"] == per_type["t_type"], "left")
    # Sets without a type constraint pass every market row at the type step;
    # callers that need that count fill it from the market size.
    after_type = F.when(F.col("c_type").isNotNull(), F.coalesce(F.col("t_rows"), F.lit(0))).cast("long")
    return full.select(*CONSTRAINT_COLUMNS, after_type.alias("n_after_type"), *counts, *[name for name, _, _ in ranges])


def _with_set_stats(constraints: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach set statistics to each request by null-safe equality on the
    constraint columns; sets no listing passes get zero counts."""
    cond = None
    s = stats.select(
        *[F.col(c).alias(f"s_{c}") for c in CONSTRAINT_COLUMNS],
        *[c for c in stats.columns if c not in CONSTRAINT_COLUMNS],
    )
    for c in CONSTRAINT_COLUMNS:
        part = F.col(c).eqNullSafe(F.col(f"s_{c}"))
        cond = part if cond is None else cond & part
    return constraints.join(s, cond, "left").drop(*[f"s_{c}" for c in CONSTRAINT_COLUMNS])


def filter_funnel(market: DataFrame, requests: DataFrame) -> DataFrame:
    """How many market rows survive each constraint in turn, per request."""
    constraints = recommend_constraints(requests)
    stats = constraint_set_stats(market, constraints)
    # The market size is one number, computed once and used as a literal.
    n_start = F.lit(market.count()).cast("long")
    return _with_set_stats(constraints, stats).select(
        "request_id",
        n_start.alias("n_start"),
        F.coalesce(F.col("n_after_type"), n_start).alias("n_after_type"),
        "n_after_months",
        "n_after_budget",
        F.col("n_candidates").alias("n_after_price"),
    )


def _range_columns() -> list[Column]:
    """Scaling bounds per feature: all-null features span 0 to 1 and a zero
    span becomes 1."""
    out = []
    for f in FEATURES:
        lo = F.coalesce(F.col(f"min_{f}"), F.lit(0.0))
        hi = F.when(F.col(f"min_{f}").isNull(), F.lit(1.0)).otherwise(F.col(f"max_{f}"))
        span = hi - lo
        out += [
            lo.alias(f"lo_{f}"),
            hi.alias(f"hi_{f}"),
            F.when(span == 0, F.lit(1.0)).otherwise(span).alias(f"span_{f}"),
        ]
    return out


def candidate_ranges(market: DataFrame, requests: DataFrame) -> DataFrame:
    """Minimum, maximum and range of each similarity feature over each
    request's candidates; requests without candidates have no rows."""
    constraints = recommend_constraints(requests)
    stats = constraint_set_stats(market, constraints, funnel=False)
    joined = _with_set_stats(constraints, stats).filter(F.col("n_candidates") > 0)
    ranged = joined.select("request_id", *_range_columns())
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"lo_{f}").alias("min_value"),
                    F.col(f"hi_{f}").alias("max_value"),
                    F.col(f"span_{f}").alias("range_value"),
                )
                for f in FEATURES
            ]
        )
    ).alias("r")
    return ranged.select("request_id", stacked).select("request_id", "r.*")


def similarity_score() -> Column:
    """Cosine of owner (``o_*``) and candidate vectors min-max scaled by the
    request's bounds; a null candidate value counts as the minimum, a null
    owner value as raw 0. Zero vectors score 0; clipped to [0, 1], 4 places."""
    dot = norm_c = norm_o = F.lit(0.0)
    for f in FEATURES:
        lo, span = F.col(f"lo_{f}"), F.col(f"span_{f}")
        c = (F.coalesce(F.col(f), lo) - lo) / span
        o = (F.coalesce(F.col(f"o_{f}"), F.lit(0.0)) - lo) / span
        dot = dot + c * o
        norm_c = norm_c + c * c
        norm_o = norm_o + o * o
    cosine = F.when((norm_c == 0) | (norm_o == 0), F.lit(0.0)).otherwise(dot / (F.sqrt(norm_c) * F.sqrt(norm_o)))
    return F.round(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)), 4)


def _owner_side(constraints: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per request: its constraints, bounds, owner features, k and quote."""
    quoted = trade_in_columns(constraints)
    joined = _with_set_stats(quoted, stats).filter(F.col("n_candidates") > 0)
    return joined.select(
        "request_id",
        *CONSTRAINT_COLUMNS,
        *[F.col(f).alias(f"o_{f}") for f in FEATURES],
        F.greatest(F.col("top_k"), F.lit(1)).alias("o_top_k"),
        F.col("scrap_value").alias("o_scrap_value"),
        F.col("n_candidates").alias("o_candidates"),
        *_range_columns(),
    )


def ranked_candidates(
    market: DataFrame,
    constraints: DataFrame,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Each request's top-k candidates by similarity (ties by url), ranked from 1.

    Tiles of owners and listings yield the listings that may be among the best;
    only those are scored exactly, sorted and moved. The largest k asked for is a
    literal bound, which lets Spark drop more of them before the shuffle.
    """
    if stats is None:
        stats = constraint_set_stats(market, constraints, funnel=False)
    # One small row per request, read several times: materialised once so the
    # statistics are not recomputed. Rows that share an id are ranked together.
    keep = F.max("o_top_k").over(Window.partitionBy("request_id"))
    owners = _owner_side(constraints, stats).drop(*[f"hi_{f}" for f in FEATURES]).withColumn("o_keep", keep)
    owners = cut_lineage(owners)
    largest_k = owners.agg(F.max("o_top_k")).first()[0] or 1
    side = _market_side(market)
    both = StructType([*owners.schema, *side.schema])
    pairs = score_tiles(owners, side, likely_candidates, both, TILE_LISTINGS)
    scored = pairs.withColumn("similarity_score", similarity_score())
    w = Window.partitionBy("request_id").orderBy(F.col("similarity_score").desc(), F.col("url").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= largest_k)
    return ranked.filter(F.col("rank") <= F.col("o_top_k"))


def recommend_replacements(
    market: DataFrame,
    requests: DataFrame,
    stats: DataFrame | None = None,
) -> DataFrame:
    """For every recommend request, the k most similar affordable listings and
    the net cost after trading in the owner's car."""
    ranked = ranked_candidates(market, recommend_constraints(requests), stats)
    return ranked.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        "url",
        "carmodel",
        "price",
        "monthly_installment",
        "coe_months_left",
        "similarity_score",
        F.round(F.col("price") - F.col("o_scrap_value"), 2).alias("net_upgrade_cost"),
    )


def recommendation_stats(market: DataFrame, requests: DataFrame) -> DataFrame:
    """Statistics of the recommend requests' constraint sets, to share
    between the ranking and the summary."""
    return constraint_set_stats(market, recommend_constraints(requests), funnel=False)


def recommendation_summary(
    market: DataFrame,
    requests: DataFrame,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Per recommend request, including those with no candidates: the
    trade-in quote and the number of candidates."""
    constraints = trade_in_columns(recommend_constraints(requests))
    if stats is None:
        stats = constraint_set_stats(market, constraints, funnel=False)
    return _with_set_stats(constraints, stats).select(
        "request_id", "parf_rebate", "coe_rebate", "scrap_value", F.col("n_candidates").alias("candidates")
    )


def explore_stats(market: DataFrame, requests: DataFrame) -> DataFrame:
    """Statistics of the explore requests' categories, to share between the
    ranking and the report of empty categories."""
    return constraint_set_stats(market, explore_constraints(requests), funnel=False)


def explore_category(
    market: DataFrame,
    requests: DataFrame,
    stats: DataFrame | None = None,
) -> DataFrame:
    """For owners exploring a vehicle type: the most similar listings of that
    type within budget, with the trade-in discount and cost after it."""
    ranked = ranked_candidates(market, explore_constraints(requests), stats)
    return ranked.select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        "url",
        "price",
        "similarity_score",
        F.col("o_scrap_value").alias("trade_in_discount"),
        F.round(F.col("price") - F.col("o_scrap_value"), 2).alias("estimated_cost_after_tradein"),
        F.col("o_candidates").alias("total_in_category"),
    )


def explore_unmatched(
    market: DataFrame,
    requests: DataFrame,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Explore requests whose category is empty or not given, with the sorted
    list of vehicle types the market does offer."""
    constraints = explore_constraints(requests)
    if stats is None:
        stats = constraint_set_stats(market, constraints, funnel=False)
    empty = _with_set_stats(constraints, stats).filter(F.col("n_candidates") == 0)
    # A global aggregate: exactly one row holding the distinct vehicle types.
    offered = market.agg(
        F.array_sort(F.collect_set("type_of_vehicle")).alias("available_types"), F.lit(1).alias("_one")
    )
    wanted = F.coalesce(strip_ws(F.col("target_type")), F.lit(""))
    no_target = requests.filter((F.col("mode") == F.lit("explore")) & (wanted == F.lit("")))
    unmatched = empty.select("request_id", "target_type").unionAll(no_target.select("request_id", "target_type"))
    keyed = unmatched.withColumn("_one", F.lit(1))
    return keyed.join(F.broadcast(offered), "_one").drop("_one")


def catalog_stats(market: DataFrame) -> DataFrame:
    """Listing count, sorted vehicle types offered and the price range."""
    return market.agg(
        F.count(F.lit(1)).alias("total_cars"),
        F.array_sort(F.collect_set("type_of_vehicle")).alias("vehicle_types"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.round(F.avg("price"), 2).alias("price_mean"),
    )


def browse_catalog(
    market: DataFrame,
    vehicle_type: str | None = None,
    max_price: float | None = None,
    sort_by: str = "price",
    sort_order: str = "asc",
    page_size: int = 20,
) -> DataFrame:
    """Market listings filtered and numbered in the chosen order, with the
    page each falls on. An unknown sort column orders by url alone."""
    if not 1 <= page_size <= 100:
        raise ValueError("page_size must lie between 1 and 100")
    df = filter_max_price(filter_vehicle_type(market, vehicle_type), max_price)
    order = []
    if sort_by in market.columns:
        key = F.col(sort_by)
        order.append(key.asc_nulls_last() if sort_order == "asc" else key.desc_nulls_last())
    order.append(F.col("url").asc())
    numbered = number_rows(df, order)
    return numbered.select(
        "url",
        ((F.col("position") - 1) / page_size + 1).cast("int").alias("page_no"),
        "position",
        "carmodel",
        "type_of_vehicle",
        "price",
    )


def catalog_page(
    market: DataFrame,
    page: int = 1,
    vehicle_type: str | None = None,
    max_price: float | None = None,
    sort_by: str = "price",
    sort_order: str = "asc",
    page_size: int = 20,
) -> DataFrame:
    """One page of the browsed catalog (pages count from 1), with the number
    of listings the filters keep on every row."""
    if page < 1:
        raise ValueError("pages count from 1")
    numbered = browse_catalog(market, vehicle_type, max_price, sort_by, sort_order, page_size)
    # The kept total is one number: the numbered table is materialised, so
    # counting it rereads the checkpoint rather than the source.
    total = numbered.count()
    return numbered.filter(F.col("page_no") == page).withColumn("total_rows", F.lit(total).cast("long"))
