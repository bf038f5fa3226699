"""What the weekly snapshots say together: how each listing and the market as a
whole changed over time.

A URL is sighted once per snapshot date, by its first record there, so records
appended twice change nothing. All steps that follow one URL through time handle
at most one row per snapshot date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.operators.clean import type_listing_columns
from motorlens.schemas import CLEAN_COLUMNS, LISTING_FIELDS

DETAILS = tuple(name for name in CLEAN_COLUMNS if name not in ("url", "ingest_seq", "snapshot_date"))


def sightings(raw: DataFrame, fields: tuple[str, ...] = LISTING_FIELDS) -> DataFrame:
    """``url``, ``snapshot_date`` and the raw ``fields`` of each sighting."""
    first = F.min_by(F.struct(*[name for name in fields if name != "url"]), "ingest_seq").alias("first")
    return raw.groupBy("url", "snapshot_date").agg(first).select("url", "snapshot_date", "first.*")


def typed_sightings(raw: DataFrame) -> DataFrame:
    """Sightings with all details typed as in the cleaned listings."""
    return type_listing_columns(sightings(raw)).select("url", "snapshot_date", *DETAILS)


def snapshot_calendar(raw: DataFrame) -> DataFrame:
    """Every snapshot date with its number, the date before and the date after.
    One row per collection run, so it is small however many listings there are."""
    order = Window.orderBy("snapshot_date")
    return (
        raw.select("snapshot_date")
        .distinct()
        .select(
            F.col("snapshot_date").alias("date"),
            F.row_number().over(order).alias("number"),
            F.lag("snapshot_date").over(order).alias("previous_date"),
            F.lead("snapshot_date").over(order).alias("next_date"),
        )
    )


def _with_calendar(rows: DataFrame, raw: DataFrame, date: str) -> DataFrame:
    calendar = snapshot_calendar(raw)
    return rows.join(F.broadcast(calendar), rows[date] == calendar["date"]).drop("date")


def listing_history(raw: DataFrame) -> DataFrame:
    """One row per URL: when it was seen, and how its asking price moved."""
    seen = typed_sightings(raw).groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("snapshot_date", "price", "carmodel"))).alias("seen")
    )
    prices = F.transform(F.filter("seen", lambda row: row["price"].isNotNull()), lambda row: row["price"])
    seen = seen.select(
        "url",
        F.col("seen")[0]["carmodel"].alias("carmodel"),
        F.col("seen")[0]["snapshot_date"].alias("first_seen"),
        F.element_at("seen", -1)["snapshot_date"].alias("last_seen"),
        F.size("seen").alias("snapshots_seen"),
        prices.alias("prices"),
    )
    is_cut = lambda price, place: (place > 0) & (price < F.get("prices", place - 1))
    first, last = F.get("prices", F.lit(0)), F.get("prices", F.size("prices") - 1)
    return _with_calendar(seen, raw, "last_seen").select(
        "url",
        "carmodel",
        "first_seen",
        "last_seen",
        "snapshots_seen",
        F.datediff("last_seen", "first_seen").alias("days_listed"),
        F.col("next_date").isNull().alias("still_listed"),
        first.alias("first_price"),
        last.alias("last_price"),
        F.size(F.filter("prices", is_cut)).alias("price_cuts"),
        F.when(first != 0, F.lit(100.0) * (last - first) / first).alias("price_change_pct"),
    )


def listing_versions(raw: DataFrame) -> DataFrame:
    """The details known of every listing, with the snapshot dates between which
    they held.

    An unknown detail keeps its latest known value. A version ends when a detail
    changes or the listing misses a snapshot; ``valid_to`` is the first snapshot
    date at which it no longer holds, null while it does.
    """
    order = Window.partitionBy("url").orderBy("snapshot_date")
    known = typed_sightings(raw).withColumns({name: F.last(name, ignorenulls=True).over(order) for name in DETAILS})
    details = F.struct(*DETAILS)
    continues = (F.lag("number").over(order) == F.col("number") - 1) & F.lag(details).over(order).eqNullSafe(details)
    known = _with_calendar(known, raw, "snapshot_date")
    marked = known.withColumn("starts", (~F.coalesce(continues, F.lit(False))).cast("int"))
    numbered = marked.withColumn("version", F.sum("starts").over(order).cast("int"))
    return numbered.groupBy("url", "version").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_date", "snapshot_date").alias("valid_to"),
        *[F.first(name).alias(name) for name in DETAILS],
    )


def _count(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def market_report(raw: DataFrame) -> DataFrame:
    """Per snapshot date and vehicle type: listings on offer, new and last
    seen, the median price and how many prices fell since the date before."""
    order = Window.partitionBy("url").orderBy("snapshot_date")
    seen = typed_sightings(raw).select(
        "url",
        "snapshot_date",
        "type_of_vehicle",
        "price",
        F.lag("snapshot_date").over(order).alias("seen_before"),
        F.lead("snapshot_date").over(order).alias("seen_after"),
        F.lag("price").over(order).alias("price_before"),
    )
    is_cut = (F.col("seen_before") == F.col("previous_date")) & (F.col("price") < F.col("price_before"))
    gone = F.when(F.max("next_date").isNotNull(), _count(F.col("seen_after").isNull()))
    return _with_calendar(seen, raw, "snapshot_date").groupBy("snapshot_date", "type_of_vehicle").agg(
        F.count("*").alias("listings"),
        _count(F.col("seen_before").isNull()).alias("new_listings"),
        gone.alias("last_listings"),
        F.median("price").alias("median_price"),
        _count(is_cut).alias("price_cuts"),
    )
