"""Quality profiles and reports over the listing export and its calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import ISO_DATE_FORMATS, parse_date
from starloom.functions.numbers import parse_money
from starloom.functions.text import null_if_missing
from starloom.operators.dimensions import lookup_dimension
from starloom.operators.keys import lookup_key
from starloom.operators.profiling import conflicting_copies, orphan_keys, repeated_keys
from starloom.plans.rental import (
    clean_host_columns,
    clean_listings,
    map_missing_tokens,
    read_calendar,
    read_listings,
    unavailable_days,
)
from starloom.session import scratch_dir
from starloom.sources.csv import read_csv, read_csv_columns, write_csv
from starloom.sources.tables import replace_table, table_path

# Rank accuracy of the price quartile sketch: ranks within 1/10000 of the target.
QUANTILE_ACCURACY = 10_000

ROUND_TRIP_COLUMNS: tuple[str, ...] = (
    "id",
    "host_id",
    "name",
    "description",
    "host_about",
    "host_location",
    "host_response_rate",
    "price",
    "latitude",
)


def listing_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids on more than one export row, with row, version and scrape counts."""
    return repeated_keys(read_listings(spark, tables_dir), "id", "last_scraped")


def calendar_duplicate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar (listing, date) pairs on more than one row, and whether availability conflicts."""
    return conflicting_copies(read_calendar(spark, tables_dir), ["listing_id", "date"], "available")


def calendar_orphan_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar listing ids with no listing in the export, with their calendar rows."""
    return orphan_keys(
        read_calendar(spark, tables_dir), "listing_id", read_listings(spark, tables_dir), "id", "calendar_rows"
    )


def price_quartiles(listings_stage: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the nightly price per room type; each is an observed price."""
    priced = listings_stage.where(F.col("price").isNotNull() & F.col("room_type").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return priced.groupBy("room_type").agg(q.alias("_sl_q")).select(
        "room_type",
        F.col("_sl_q")[0].alias("q25"),
        F.col("_sl_q")[1].alias("q50"),
        F.col("_sl_q")[2].alias("q75"),
    )


def approx_listing_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate nightly price quartiles per room type of the staged listings."""
    return price_quartiles(clean_listings(read_listings(spark, tables_dir)))


def csv_round_trip(listings: DataFrame, folder: str) -> DataFrame:
    """Write rows as headered CSV under ``folder`` and read them back with their types.

    Missing-value tokens in text cells come back as NULL; all other text,
    with its commas, quotes, line breaks and edge spaces, comes back as is.
    """
    write_csv(listings, folder)
    return read_csv(listings.sparkSession, folder, schema=listings.schema)


def listings_csv_round_trip(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """The listing export after a CSV write and typed read back; nine columns returned."""
    target = target or scratch_dir(spark, "listings-csv")
    back = csv_round_trip(read_listings(spark, tables_dir), table_path(target, "listings_wide"))
    return back.select(*ROUND_TRIP_COLUMNS)


def occupancy_by_month(calendar: DataFrame) -> DataFrame:
    """Per listing and month: calendar days, days not available, and their share.

    A day is not available unless its availability is exactly 't' (NULL
    counts as not available); repeated days count as many times as they
    appear.  Undated rows are left out.
    """
    days = calendar.where(F.col("date").isNotNull()).select(
        "listing_id",
        F.substring("date", 1, 7).alias("month"),
        (~F.col("available").eqNullSafe("t")).cast("long").alias("_sl_busy"),
    )
    return (
        days.groupBy("listing_id", "month")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("_sl_busy").alias("unavailable_days"))
        .withColumn("unavailable_share", F.col("unavailable_days") / F.col("days"))
    )


def rental_calendar_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of days each listing is not available."""
    return occupancy_by_month(read_calendar(spark, tables_dir))


PROFILE_COLUMNS: tuple[str, ...] = (
    "host_id",
    "host_name",
    "host_since",
    "host_location",
    "host_about",
    "host_response_time",
    "host_response_rate",
    "host_is_superhost",
    "host_neighbourhood",
    "host_listings_count",
    "host_total_listings_count",
    "host_verifications",
    "host_has_profile_pic",
    "host_identity_verified",
)


def host_profiles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The 14-column profile of every export row's host, read from the export's CSV file."""
    folder = table_path(target or scratch_dir(spark, "host-profiles"), "listings_wide")
    write_csv(read_listings(spark, tables_dir), folder)
    profiles = clean_host_columns(read_csv_columns(spark, folder, PROFILE_COLUMNS))
    types = {"host_id": "long", "host_listings_count": "double", "host_total_listings_count": "double"}
    return profiles.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})


#: One element of an amenities list; a comma inside double quotes does not end it.
AMENITY = r'(?:"[^"]*+(?:"|$)|[^,"]++)+'


def latest_listings(listings: DataFrame, *columns: str) -> DataFrame:
    """Each listing once, with ``columns`` of its row from the last scrape."""
    latest = F.max(F.struct("last_scraped", *columns)).alias("latest")
    return listings.groupBy("id").agg(latest).select("id", *[f"latest.{c}" for c in columns])


def amenity_pairs(listings: DataFrame) -> DataFrame:
    """``listing_id, amenity`` for each distinct element of a listing's ``{A,"B C"}`` text."""
    inner = F.regexp_extract("amenities", r"(?s)^\{(.*)\}\z", 1)
    elements = F.transform(F.regexp_extract_all(inner, F.lit(AMENITY), F.lit(0)), lambda e: F.replace(e, F.lit('"'), F.lit("")))
    pairs = latest_listings(listings, "amenities").select(
        F.col("id").alias("listing_id"), F.explode(F.array_distinct(elements)).alias("amenity")
    )
    return pairs.where("amenity <> ''")


def listing_amenities(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the amenity dimension and the listings' bridge to it; returns the bridge."""
    target = target or scratch_dir(spark, "amenities")
    dimension, bridge = table_path(target, "DimAmenity"), table_path(target, "ListingAmenity")
    pairs = amenity_pairs(read_listings(spark, tables_dir))
    replace_table(lookup_dimension(pairs, "amenity"), dimension)
    keyed = lookup_key(pairs, spark.read.parquet(dimension), ["amenity"], "amenity_id", id_col="id", keep_keys=True)
    replace_table(keyed.select("listing_id", "amenity_id", "amenity"), bridge)
    return spark.read.parquet(bridge)


def revenue_by_month(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimated revenue per neighbourhood, room type and month.

    Every distinct night on which a listing is not available counts as let at
    the listing's latest price.  Nights of unknown listings and nights without a
    valid date are left out; nights without a price are counted apart.
    """
    nights = unavailable_days(calendar).where(parse_date(F.col("date"), ISO_DATE_FORMATS).isNotNull()).distinct()
    monthly = nights.groupBy(F.col("listing_id").alias("id"), F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    places = map_missing_tokens(listings.select("id", "last_scraped", "neighbourhood_cleansed", "room_type", "price"))
    priced = places.withColumn("price", parse_money(F.col("price")))
    joined = monthly.join(latest_listings(priced, "neighbourhood_cleansed", "room_type", "price"), "id")
    return joined.groupBy("neighbourhood_cleansed", "room_type", "month").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("n").alias("nights"),
        F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).alias("unpriced_nights"),
        F.coalesce(F.sum(F.col("n") * F.col("price")), F.lit(0.0)).alias("revenue"),
    )


def rental_revenue_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue estimates of the listing export and its calendar."""
    return revenue_by_month(read_listings(spark, tables_dir), read_calendar(spark, tables_dir))


def unbookable_gaps(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Runs of free nights between two blocked ones that are shorter than the listing's minimum stay.

    A night is blocked if any of its rows is not available, and a date without rows is neither free nor
    blocked.  ``lost_revenue`` sums up each night's greatest price.  Rows collapse to nights first.
    """
    dated = calendar.withColumn("night", parse_date(F.col("date"), ISO_DATE_FORMATS)).where("night is not null")
    price = parse_money(null_if_missing(F.col("price")))
    nights = dated.groupBy("listing_id", "night").agg(F.every(F.col("available").eqNullSafe("t")).alias("free"), F.max(price).alias("price"))
    by_date = Window.partitionBy("listing_id").orderBy("night")
    # Nights of one run have the same distance to their rank among nights of their kind.
    rank = F.row_number().over(Window.partitionBy("listing_id", "free").orderBy("night"))
    neighbours = {"before": F.lag("free").over(by_date), "day_before": F.lag("night").over(by_date), "after": F.lead("free").over(by_date), "day_after": F.lead("night").over(by_date)}
    runs = nights.select("*", F.date_sub("night", rank).alias("run"), *[c.alias(name) for name, c in neighbours.items()]).where("free")
    starts = F.expr("not before and day_before = date_sub(night, 1)")
    ends = F.expr("not after and day_after = date_add(night, 1)")
    gaps = runs.groupBy("listing_id", "run").agg(
        F.min("night").alias("first_night"),
        F.count(F.lit(1)).cast("int").alias("nights"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("lost_revenue"),
        F.bool_or(starts).alias("starts"),
        F.bool_or(ends).alias("ends"),
    )
    stays = latest_listings(listings, "minimum_nights").withColumnRenamed("id", "listing_id")
    short = gaps.where("starts and ends").join(stays, "listing_id").where("nights < minimum_nights")
    return short.select("listing_id", "first_night", "nights", "minimum_nights", "lost_revenue")


def rental_unbookable_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free nights that the minimum stay keeps anybody from booking."""
    return unbookable_gaps(read_calendar(spark, tables_dir), read_listings(spark, tables_dir))
