"""Cleaning raw listing records: deduplication, typing, trimming and repair.

Every operator is a DataFrame transformation; none runs an action.

Keeping the first sighting of a URL is an aggregate (``min_by`` over the
sighting order) rather than a window, so Spark combines rows map-side before
the shuffle and a URL seen in every weekly snapshot never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlens.functions.parsing import (
    NA,
    is_sentinel,
    parse_measure,
    parse_measure_int,
    parse_reg_date,
    strip_ws,
)
from motorlens.schemas import (
    CLEAN_COLUMNS,
    DOUBLE_MEASURES,
    KEYED_FIELDS,
    LISTING_FIELDS,
    RAW_COLUMNS,
    REPAIRABLE_FIELDS,
    SENTINEL_MEASURES,
    TEXT_FIELDS,
)

SIGHTING_ORDER = ("snapshot_date", "ingest_seq")


def first_per_key(df: DataFrame, key: str | list[str], order: tuple[str, ...] = SIGHTING_ORDER) -> DataFrame:
    """The first row of each ``key`` by ``order`` (ascending), all columns kept.

    Expressed as ``min_by`` so partial aggregation shrinks every key to one
    row per input partition before the shuffle. Rows are sorted by a hash of the
    key first: URLs all start alike, so comparing them takes far longer.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*cols), F.struct(*order)).alias("_first")
    return df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(picked).select(*keys, "_first.*").select(*df.columns)


def merge_snapshots(raw: DataFrame) -> DataFrame:
    """All weekly snapshots as one raw table with the first record of each URL.

    URLs compare verbatim: case, query string and white space all matter.
    """
    return first_per_key(raw, "url")


def type_listing_columns(df: DataFrame) -> DataFrame:
    """Type the listing fields of raw rows: measures to numbers, text trimmed,
    registration date parsed, unknown owner count (0) to null."""
    exprs: dict[str, Column] = {}
    for name in DOUBLE_MEASURES:
        exprs[name] = parse_measure(F.col(name))
    exprs["owners"] = F.nullif(parse_measure(F.col("owners")), F.lit(0.0))
    exprs["arf"] = parse_measure_int(F.col("arf"))
    for name in TEXT_FIELDS:
        exprs[name] = strip_ws(F.col(name))
    exprs["reg_date"] = parse_reg_date(F.col("reg_date"))
    return df.withColumns(exprs)


def clean_listings(raw: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One typed, trimmed row per listing URL, taken from its first sighting.

    With ``fields``, only these listing fields are sorted and moved; the other
    columns are null.
    """
    if fields is not None:
        kept = ("url", *SIGHTING_ORDER, *fields)
        unused = {name: F.lit(None).cast(kind) for name, kind in raw.dtypes if name not in kept}
        return type_listing_columns(merge_snapshots(raw.select(*kept)).withColumns(unused)).select(*CLEAN_COLUMNS)
    return type_listing_columns(merge_snapshots(raw)).select(*CLEAN_COLUMNS)


def cleaning_flags() -> dict[str, Column]:
    """Per first-sighting raw row: the number of measure sentinels cleaning
    nulls, and 1 when a present date fails to parse."""
    sentinels = sum((is_sentinel(F.col(c)).cast("int") for c in SENTINEL_MEASURES), F.lit(0))
    unparsed = (F.col("reg_date").isNotNull() & parse_reg_date(F.col("reg_date")).isNull()).cast("int")
    return {"sentinels": sentinels, "unparsed": unparsed}


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Every row of the snapshot with the greatest ``snapshot_date``.

    The date is looked up first and then stands in the plan as a value, so a scan
    reads only that date's partition, or the row groups that may hold it.
    """
    latest = raw.agg(F.max("snapshot_date")).first()[0]
    return raw.filter(F.col("snapshot_date") == F.lit(latest))


def reject_reason() -> Column:
    """`missing_transmission` when the transmission is null or blank, else null."""
    blank = F.coalesce(strip_ws(F.col("transmission")) == F.lit(""), F.lit(True))
    return F.when(blank, F.lit("missing_transmission"))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Each raw record with its reject reason; a null reason keeps the record."""
    return raw.select("ingest_seq", "url", reject_reason().alias("reject_reason"))


def _names_where(flags: dict[str, Column]) -> Column:
    """Array of the names whose flag is true, in the given order."""
    return F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]),
        lambda x: x.isNotNull(),
    )


def repair_worklist(raw: DataFrame) -> DataFrame:
    """Raw records holding `N.A.` in any repairable column, and which columns."""
    missing = _names_where({c: is_sentinel(F.col(c)) for c in REPAIRABLE_FIELDS})
    return (
        raw.select("ingest_seq", "url", missing.alias("missing_columns"))
        .withColumn("missing_count", F.size("missing_columns"))
        .filter(F.col("missing_count") > 0)
    )


def completeness_gate(raw: DataFrame) -> DataFrame:
    """Mark a record complete when all fourteen keyed fields were found
    (not null; `N.A.` counts as found), and name the absent ones."""
    absent = _names_where({c: F.col(c).isNull() for c in KEYED_FIELDS})
    return raw.select("ingest_seq", "url", absent.alias("absent_fields")).withColumn(
        "is_complete", F.size("absent_fields") == 0
    )


def dedup_rows(raw: DataFrame) -> DataFrame:
    """One row per group of records equal in snapshot, collector and every
    listing field (nulls equal), with its smallest ``ingest_seq`` and size."""
    business = ["snapshot_date", "collector", *LISTING_FIELDS]
    return (
        raw.groupBy(*business)
        .agg(F.min("ingest_seq").alias("ingest_seq"), F.count(F.lit(1)).alias("copies"))
        .select("ingest_seq", *business, "copies")
    )


def _usable(col: Column) -> Column:
    s = strip_ws(col)
    return col.isNotNull() & (s != F.lit("")) & (s != F.lit(NA))


def backfill_missing(raw: DataFrame, fields: tuple[str, ...] = REPAIRABLE_FIELDS) -> DataFrame:
    """Repair `N.A.` cells of each URL's first sighting from the latest later
    sighting of that URL whose value is real (not blank, null or `N.A.`).

    One aggregate per URL computes the first row and, per field, the latest
    usable value with its sighting position; a repair applies only when that
    position is after the first sighting.
    """
    order = F.struct(*SIGHTING_ORDER)
    aggs = [F.min_by(F.struct(*[c for c in RAW_COLUMNS if c != "url"]), order).alias("_first")]
    for c in fields:
        aggs.append(
            F.max_by(F.struct(order.alias("pos"), F.col(c).alias("v")), F.when(_usable(F.col(c)), order)).alias(
                f"_late_{c}"
            )
        )
    grouped = raw.groupBy("url").agg(*aggs)
    first_pos = F.struct(F.col("_first.snapshot_date"), F.col("_first.ingest_seq"))
    repaired: dict[str, Column] = {}
    flags = []
    for c in fields:
        late = F.col(f"_late_{c}")
        do = is_sentinel(F.col(f"_first.{c}")) & late.isNotNull() & (late["pos"] > first_pos)
        repaired[c] = F.when(do, late["v"]).otherwise(F.col(f"_first.{c}"))
        flags.append(do.cast("int"))
    cols = []
    for c in RAW_COLUMNS:
        if c == "url":
            cols.append(F.col("url"))
        elif c in repaired:
            cols.append(repaired[c].alias(c))
        else:
            cols.append(F.col(f"_first.{c}").alias(c))
    return grouped.select(*cols, sum(flags, F.lit(0)).alias("repaired_count"))
