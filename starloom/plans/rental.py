"""Rental warehouse: staging of a listing export and its calendar, and the snowflake.

The wide listing export repeats host attributes on every listing.  Staging
splits it into hosts and listings, maps missing-value tokens to NULL, reads
money, percentages and t/f flags, and keeps the calendar days a listing is
not available.  The snowflake has lookup dimensions (property type, room
type, host neighbourhood, host response time), a host-since calendar and
row-grain dimensions (apartment, location, listings, prices, hosts) that
refer to them.

Each public function taking ``(spark, tables_dir)`` is a complete job over
the tables stored in ``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import ISO_DATE_FORMATS, day_number, parse_date
from starloom.functions.numbers import parse_flag, parse_money, parse_percent
from starloom.functions.text import null_if_missing
from starloom.operators.checks import (
    foreign_key_violations,
    length_violations,
    not_null_violations,
    primary_key_violations,
    too_long_violations,
)
from starloom.operators.conform import project
from starloom.operators.dimensions import calendar_dimension, lookup_dimension, row_dimension
from starloom.operators.keys import lookup_date_text_key, lookup_key
from starloom.plans.runs import run_concurrently
from starloom.session import scratch_dir
from starloom.sources.csv import write_csv
from starloom.sources.tables import read_table, replace_table, row_count, table_path

# The eighteen host columns of the export, in file order.
HOST_COLUMNS: tuple[str, ...] = (
    "host_id",
    "host_url",
    "host_name",
    "host_since",
    "host_location",
    "host_about",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_thumbnail_url",
    "host_picture_url",
    "host_neighbourhood",
    "host_listings_count",
    "host_total_listings_count",
    "host_verifications",
    "host_has_profile_pic",
    "host_identity_verified",
)

MONEY_COLUMNS: tuple[str, ...] = (
    "price",
    "weekly_price",
    "monthly_price",
    "security_deposit",
    "cleaning_fee",
    "extra_people",
)
RATE_COLUMNS: tuple[str, ...] = ("host_response_rate", "host_acceptance_rate")
FLAG_COLUMNS: tuple[str, ...] = ("host_is_superhost", "host_has_profile_pic", "host_identity_verified")

LISTING_STAGE_COLUMNS: tuple[str, ...] = (
    "id",
    "host_id",
    "last_scraped",
    "property_type",
    "room_type",
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "square_feet",
    "latitude",
    "longitude",
) + MONEY_COLUMNS

# What tells the export's rows apart; rows equal here are copies.
LISTING_KEY: tuple[str, ...] = ("id", "last_scraped")

# Declared maximum text lengths, in characters, of the warehouse columns.
RENTAL_LENGTHS: dict[str, int] = {
    "property_type": 30,
    "room_type": 30,
    "host_neighbourhood": 100,
    "host_response_time": 100,
    "host_name": 130,
    "host_about": 5000,
}

HOSTS_SINCE_START = dt.date(2008, 1, 1)
HOSTS_SINCE_END = dt.date(2016, 1, 1)

HOST_DIM_COLUMNS: tuple[str, ...] = (
    "host_name",
    "host_since_id",
    "host_response_time_id",
    "host_neighbourhood_id",
    "host_about",
    "host_response_rate",
    "host_acceptance_rate",
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
)

# Warehouse tables in write order: every parent before the tables that refer to it.
RENTAL_TABLES: tuple[str, ...] = (
    "DimPropertyType",
    "DimRoomType",
    "DimHostsSince",
    "DimHostsNeighbourhood",
    "DimHostsResponseTime",
    "DimApartment",
    "DimListings",
    "DimLocation",
    "DimListingPrice",
    "DimHosts",
)

# (child table, foreign-key column, parent table) pairs of the snowflake.
RENTAL_FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("DimApartment", "property_type_id", "DimPropertyType"),
    ("DimApartment", "room_type_id", "DimRoomType"),
    ("DimHosts", "host_since_id", "DimHostsSince"),
    ("DimHosts", "host_response_time_id", "DimHostsResponseTime"),
    ("DimHosts", "host_neighbourhood_id", "DimHostsNeighbourhood"),
)

# Which table holds each length-limited column.
RENTAL_LENGTH_TABLES: dict[str, tuple[str, ...]] = {
    "DimPropertyType": ("property_type",),
    "DimRoomType": ("room_type",),
    "DimHostsNeighbourhood": ("host_neighbourhood",),
    "DimHostsResponseTime": ("host_response_time",),
    "DimHosts": ("host_name", "host_about"),
}


# ---------------------------------------------------------------- reading and staging


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings_wide")


def read_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "calendar_days")


def map_missing_tokens(df: DataFrame) -> DataFrame:
    """Missing-value tokens to NULL in every string column; other columns unchanged."""
    return df.select(
        *[
            null_if_missing(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema
        ]
    )


def clean_hosts(listings: DataFrame) -> DataFrame:
    """The host part, cleaned: rates to numbers, flags to 0/1, tokens to NULL."""
    return clean_host_columns(project(listings, HOST_COLUMNS))


def clean_host_columns(hosts: DataFrame) -> DataFrame:
    """Any of the host columns, cleaned."""
    return map_missing_tokens(hosts).select(
        *[
            parse_percent(F.col(c)).alias(c)
            if c in RATE_COLUMNS
            else parse_flag(F.col(c)).alias(c)
            if c in FLAG_COLUMNS
            else F.col(c)
            for c in hosts.columns
        ]
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """The listing part, cleaned: six money columns to numbers, tokens to NULL."""
    part = map_missing_tokens(project(listings, LISTING_STAGE_COLUMNS))
    return part.select(
        *[parse_money(F.col(c)).alias(c) if c in MONEY_COLUMNS else F.col(c) for c in LISTING_STAGE_COLUMNS]
    )


def unavailable_days(calendar: DataFrame) -> DataFrame:
    """Calendar days whose availability is not exactly 't', NULL included."""
    return calendar.where(~F.col("available").eqNullSafe("t")).select("listing_id", "date")


def stage_rental_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged hosts: one row per export row."""
    return clean_hosts(read_listings(spark, tables_dir))


def stage_rental_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged listings: one row per export row."""
    return clean_listings(read_listings(spark, tables_dir))


def stage_rental_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged calendar: the listing and date of every day not available."""
    return unavailable_days(read_calendar(spark, tables_dir))


def listing_money_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six money columns of every export row as numbers; junk stops the job."""
    listings = read_listings(spark, tables_dir)
    return listings.select(
        "id", "last_scraped", *[parse_money(F.col(c)).alias(c) for c in MONEY_COLUMNS]
    )


STAGING_TABLES: tuple[str, ...] = ("HostsStage", "ListingStage", "CalendarStage")


def write_rental_staging(listings: DataFrame, calendar: DataFrame, target: str) -> None:
    """Write HostsStage, ListingStage and CalendarStage, replacing earlier versions."""
    replace_table(clean_hosts(listings), table_path(target, "HostsStage"))
    replace_table(clean_listings(listings), table_path(target, "ListingStage"))
    replace_table(unavailable_days(calendar), table_path(target, "CalendarStage"))


def table_counts(spark: SparkSession, target: str, tables) -> DataFrame:
    rows = [(t, row_count(spark, table_path(target, t))) for t in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def stage_rentals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stage hosts, listings and calendar; one row per staging table with its count."""
    target = target or scratch_dir(spark, "rental-staging")
    write_rental_staging(read_listings(spark, tables_dir), read_calendar(spark, tables_dir), target)
    return table_counts(spark, target, STAGING_TABLES)


def split_listing_export(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Write the export's host part and listing part as CSV files; return the host part.

    The host file has the eighteen host columns; the listing file has id,
    host_id and every column that does not start with ``host_``.  Values are
    written unchanged and quoted so free text reads back intact.
    """
    target = target or scratch_dir(spark, "rental-split")
    listings = read_listings(spark, tables_dir)
    hosts = project(listings, HOST_COLUMNS)
    listing_cols = ["id", "host_id"] + [
        c for c in listings.columns if not c.startswith("host_") and c != "id"
    ]
    write_csv(hosts, table_path(target, "hosts"))
    write_csv(project(listings, listing_cols), table_path(target, "listings"))
    return hosts


# ---------------------------------------------------------------- dimensions


def property_type_dimension(listings_stage: DataFrame) -> DataFrame:
    return lookup_dimension(listings_stage, "property_type")


def room_type_dimension(listings_stage: DataFrame) -> DataFrame:
    return lookup_dimension(listings_stage, "room_type")


def neighbourhood_dimension(hosts_stage: DataFrame) -> DataFrame:
    return lookup_dimension(hosts_stage, "host_neighbourhood")


def response_time_dimension(hosts_stage: DataFrame) -> DataFrame:
    return lookup_dimension(hosts_stage, "host_response_time")


def hosts_since_dimension(spark: SparkSession) -> DataFrame:
    return calendar_dimension(spark, HOSTS_SINCE_START, HOSTS_SINCE_END)


def apartment_dimension(
    listings_stage: DataFrame, property_types: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Type keys plus sizes per staged listing row having both types; bathrooms truncate."""
    rows = listings_stage.select(
        *LISTING_KEY,
        "property_type",
        "room_type",
        F.col("accommodates").cast("int").alias("accommodates"),
        F.col("bathrooms").cast("int").alias("bathrooms"),
        F.col("bedrooms").cast("int").alias("bedrooms"),
        F.col("beds").cast("int").alias("beds"),
        "square_feet",
    )
    rows = lookup_key(rows, property_types, ["property_type"], "property_type_id", id_col="id")
    rows = lookup_key(rows, room_types, ["room_type"], "room_type_id", id_col="id")
    sizes = ("accommodates", "bathrooms", "bedrooms", "beds", "square_feet")
    return row_dimension(rows, LISTING_KEY, ("property_type_id", "room_type_id", *sizes))


def location_dimension(listings_stage: DataFrame) -> DataFrame:
    """Keyed latitude and longitude, one row per staged listing row."""
    return row_dimension(listings_stage.select(*LISTING_KEY, "latitude", "longitude"), LISTING_KEY, ("latitude", "longitude"))


def price_dimension(listings_stage: DataFrame) -> DataFrame:
    """Keyed six prices, one row per staged listing row."""
    return row_dimension(listings_stage.select(*LISTING_KEY, *MONEY_COLUMNS), LISTING_KEY, MONEY_COLUMNS)


def host_dimension(
    hosts_stage: DataFrame,
    hosts_since: DataFrame,
    response_times: DataFrame,
    neighbourhoods: DataFrame,
    date_match: str = "date",
    keep_source_key: bool = False,
) -> DataFrame:
    """Host rows with since-date, response-time and neighbourhood keys.

    ``date_match='date'`` reads host_since as an ISO date and keys it by its
    day in the calendar; ``'text'`` compares the text with the calendar's
    unpadded ``year-month-day`` key instead, so ``2011-08-11`` finds no day.
    Rows without a matching day, response time or neighbourhood are dropped.
    ``keep_source_key`` adds the host_id, leaving ids and other columns as
    they are without it.
    """
    rows = hosts_stage
    if date_match == "date":
        since = parse_date(F.col("host_since"), ISO_DATE_FORMATS)
        rows = rows.withColumn(
            "host_since_id", day_number(since, HOSTS_SINCE_START, HOSTS_SINCE_END)
        ).where(F.col("host_since_id").isNotNull())
    elif date_match == "text":
        rows = lookup_date_text_key(rows, hosts_since, "host_since", "host_since_id")
    else:
        raise ValueError(f"date_match must be 'date' or 'text', not {date_match!r}")
    rows = lookup_key(rows, response_times, ["host_response_time"], "host_response_time_id", id_col="id")
    rows = lookup_key(rows, neighbourhoods, ["host_neighbourhood"], "host_neighbourhood_id", id_col="id")
    rows = rows.select(
        *[(F.col(c) == 1).alias(c) if c in FLAG_COLUMNS else F.col(c) for c in HOST_DIM_COLUMNS],
        "host_id",
        F.md5("host_about").alias("about_digest"),
    )
    # A host's rows may differ; a digest stands in for the long text there.
    order = ["host_id", *(c for c in HOST_DIM_COLUMNS if c != "host_about"), "about_digest"]
    return row_dimension(rows, order, (*(["host_id"] if keep_source_key else []), *HOST_DIM_COLUMNS))


def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    listings = read_listings(spark, tables_dir)
    return clean_hosts(listings), clean_listings(listings)


def dim_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed distinct non-NULL property types."""
    return property_type_dimension(_staged(spark, tables_dir)[1])


def dim_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed distinct non-NULL room types."""
    return room_type_dimension(_staged(spark, tables_dir)[1])


def dim_hosts_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed distinct non-NULL host neighbourhoods."""
    return neighbourhood_dimension(_staged(spark, tables_dir)[0])


def dim_hosts_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed distinct non-NULL host response times."""
    return response_time_dimension(_staged(spark, tables_dir)[0])


def dim_hosts_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-since calendar, 2008-01-01 to 2016-01-01, one keyed row per day.

    Its rows do not depend on the export; ``tables_dir`` keeps the job
    signature of its siblings.
    """
    return hosts_since_dimension(spark)


def dim_apartment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartment snowflake dimension."""
    _, listings = _staged(spark, tables_dir)
    return apartment_dimension(listings, property_type_dimension(listings), room_type_dimension(listings))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension, one row per staged listing."""
    return location_dimension(_staged(spark, tables_dir)[1])


def dim_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings dimension: the same keyed positions as the location dimension."""
    return location_dimension(_staged(spark, tables_dir)[1])


def dim_listing_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price dimension, one row per staged listing."""
    return price_dimension(_staged(spark, tables_dir)[1])


def _hosts(spark: SparkSession, tables_dir: str, date_match: str, keep_source_key: bool) -> DataFrame:
    hosts, _ = _staged(spark, tables_dir)
    return host_dimension(
        hosts,
        hosts_since_dimension(spark),
        response_time_dimension(hosts),
        neighbourhood_dimension(hosts),
        date_match=date_match,
        keep_source_key=keep_source_key,
    )


def dim_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host dimension matching host_since as a parsed date."""
    return _hosts(spark, tables_dir, "date", False)


def dim_hosts_text_date_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host dimension matching host_since text against unpadded calendar keys."""
    return _hosts(spark, tables_dir, "text", False)


def dim_hosts_with_source_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host dimension that also carries the source host_id."""
    return _hosts(spark, tables_dir, "date", True)


# ---------------------------------------------------------------- warehouse


def write_rental_warehouse(spark: SparkSession, staging: str, target: str) -> DataFrame:
    """Build and write the ten snowflake tables from staging tables under ``staging``.

    Parents are written first and their children are built from the written
    parents, so every foreign key refers to a stored row.  Each table
    replaces an earlier version.  Returns one row per table with its count.
    """
    hosts = spark.read.parquet(table_path(staging, "HostsStage"))
    listings = spark.read.parquet(table_path(staging, "ListingStage"))

    def write(name: str, df: DataFrame) -> DataFrame:
        path = table_path(target, name)
        replace_table(df, path)
        return spark.read.parquet(path)

    # Parents first, each tier's independent tables as concurrent jobs.
    property_types, room_types, hosts_since, neighbourhoods, response_times = run_concurrently(
        [
            lambda: write("DimPropertyType", property_type_dimension(listings)),
            lambda: write("DimRoomType", room_type_dimension(listings)),
            lambda: write("DimHostsSince", hosts_since_dimension(spark)),
            lambda: write("DimHostsNeighbourhood", neighbourhood_dimension(hosts)),
            lambda: write("DimHostsResponseTime", response_time_dimension(hosts)),
        ]
    )
    run_concurrently(
        [
            lambda: write("DimApartment", apartment_dimension(listings, property_types, room_types)),
            lambda: write("DimListings", location_dimension(listings)),
            lambda: write("DimLocation", location_dimension(listings)),
            lambda: write("DimListingPrice", price_dimension(listings)),
            lambda: write(
                "DimHosts", host_dimension(hosts, hosts_since, response_times, neighbourhoods)
            ),
        ]
    )
    return table_counts(spark, target, RENTAL_TABLES)


def rental_warehouse(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Stage the export and calendar, then write the ten snowflake tables."""
    target = target or scratch_dir(spark, "rental-warehouse")
    write_rental_staging(read_listings(spark, tables_dir), read_calendar(spark, tables_dir), target)
    return write_rental_warehouse(spark, target, target)


def warehouse_violations(spark: SparkSession, target: str) -> DataFrame:
    """Every integrity rule of the rental snowflake checked on the written tables."""
    tables = {t: spark.read.parquet(table_path(target, t)) for t in RENTAL_TABLES}
    checks = [primary_key_violations(df, t, "id") for t, df in tables.items()]
    checks += [
        foreign_key_violations(tables[child], child, col, tables[parent], "id")
        for child, col, parent in RENTAL_FOREIGN_KEYS
    ]
    checks.append(not_null_violations(tables["DimHostsSince"], "DimHostsSince", ["day", "month", "year"]))
    for table, cols in RENTAL_LENGTH_TABLES.items():
        checks.append(too_long_violations(tables[table], table, {c: RENTAL_LENGTHS[c] for c in cols}))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "column_name", "rule", "bad_rows")


def rental_warehouse_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rental warehouse, then report each violated rule with its row count."""
    target = scratch_dir(spark, "rental-warehouse")
    rental_warehouse(spark, tables_dir, target)
    return warehouse_violations(spark, target)


def rental_length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged host and listing text longer than the warehouse's declared lengths."""
    hosts, listings = _staged(spark, tables_dir)
    host_limits = {c: n for c, n in RENTAL_LENGTHS.items() if c in hosts.columns}
    listing_limits = {c: n for c, n in RENTAL_LENGTHS.items() if c in listings.columns}
    return length_violations(hosts, host_limits).unionByName(
        length_violations(listings, listing_limits)
    )
