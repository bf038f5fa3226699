"""Declared schemas and column lists of every table the library reads or writes.

Schemas are applied on read instead of inferred, so a file with drifted types
fails loudly or converts by rule rather than silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen fields a collector writes for one listing, in file order.
LISTING_FIELDS = (
    "price",
    "transmission",
    "fuel_type",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "arf",
    "mileage",
    "owners",
    "dealer",
    "dereg_value",
    "engine_cap",
    "reg_date",
    "carmodel",
    "type_of_vehicle",
    "url",
)

# The fourteen fields read from a detail page by key, in this order.
KEYED_FIELDS = (
    "price",
    "transmission",
    "fuel_type",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "arf",
    "mileage",
    "owners",
    "dealer",
    "dereg_value",
    "engine_cap",
)

# Measures that become doubles when a listing is typed (arf becomes an int).
DOUBLE_MEASURES = (
    "price",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "mileage",
    "owners",
    "dereg_value",
    "engine_cap",
)

# Measures whose `N.A.` sentinel is counted as nulled by cleaning.
SENTINEL_MEASURES = (
    "price",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "mileage",
    "dereg_value",
    "engine_cap",
)

# Columns a later observation of the same listing may repair, in this order.
REPAIRABLE_FIELDS = (
    "price",
    "curb_weight",
    "power",
    "road_tax",
    "coe",
    "omv",
    "arf",
    "mileage",
    "dereg_value",
    "engine_cap",
)

# Text columns that are trimmed of white space of any kind.
TEXT_FIELDS = ("transmission", "fuel_type", "type_of_vehicle", "dealer", "carmodel")

RAW_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("collector", T.StringType()),
    ]
    + [T.StructField(name, T.StringType()) for name in LISTING_FIELDS]
)

RAW_COLUMNS = tuple(f.name for f in RAW_LISTING_SCHEMA.fields)

# One typed, cleaned row per listing URL.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("curb_weight", T.DoubleType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("road_tax", T.DoubleType()),
        T.StructField("coe", T.DoubleType()),
        T.StructField("omv", T.DoubleType()),
        T.StructField("arf", T.IntegerType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("owners", T.DoubleType()),
        T.StructField("dealer", T.StringType()),
        T.StructField("dereg_value", T.DoubleType()),
        T.StructField("engine_cap", T.DoubleType()),
        T.StructField("reg_date", T.DateType()),
        T.StructField("carmodel", T.StringType()),
        T.StructField("type_of_vehicle", T.StringType()),
    ]
)

CLEAN_COLUMNS = tuple(f.name for f in LISTING_SCHEMA.fields)

# The typed listings table: cleaned rows plus age, certificate life and lineage.
TYPED_LISTING_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields
    + [
        T.StructField("car_age_years", T.DoubleType()),
        T.StructField("coe_months_left", T.DoubleType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

LISTING_TABLE_COLUMNS = tuple(f.name for f in TYPED_LISTING_SCHEMA.fields)

RAW_AUCTION_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("bidding_no", T.IntegerType()),
        T.StructField("vehicle_class", T.StringType()),
        T.StructField("quota", T.IntegerType()),
        T.StructField("bids_success", T.StringType()),
        T.StructField("bids_received", T.StringType()),
        T.StructField("premium", T.IntegerType()),
    ]
)

AUCTION_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("bidding_no", T.IntegerType()),
        T.StructField("vehicle_class", T.StringType()),
        T.StructField("quota", T.IntegerType()),
        T.StructField("bids_success", T.IntegerType()),
        T.StructField("bids_received", T.IntegerType()),
        T.StructField("premium", T.IntegerType()),
        T.StructField("coe_year", T.IntegerType()),
        T.StructField("coe_month", T.IntegerType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

AUCTION_COLUMNS = tuple(f.name for f in AUCTION_SCHEMA.fields)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

API_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("request_offset", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("mode", T.StringType()),
        T.StructField("carmodel", T.StringType()),
        T.StructField("type_of_vehicle", T.StringType()),
        T.StructField("engine_cap", T.DoubleType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("curb_weight", T.DoubleType()),
        T.StructField("mileage", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("car_age_years", T.DoubleType()),
        T.StructField("coe_months_left", T.DoubleType()),
        T.StructField("arf", T.DoubleType()),
        T.StructField("coe", T.DoubleType()),
        T.StructField("omv", T.DoubleType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("min_coe_months", T.IntegerType()),
        T.StructField("max_monthly_budget", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("max_budget", T.DoubleType()),
        T.StructField("top_k", T.IntegerType()),
    ]
)

RENEWAL_RATE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("ten_year", T.DoubleType()),
        T.StructField("five_year", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_listings": RAW_LISTING_SCHEMA,
    "auction_results": RAW_AUCTION_SCHEMA,
    "listing_pages": PAGE_SCHEMA,
    "auction_api_pages": API_PAGE_SCHEMA,
    "owner_requests": REQUEST_SCHEMA,
    "renewal_rates": RENEWAL_RATE_SCHEMA,
}
