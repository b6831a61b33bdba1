"""Reports over the registry star and staged rows.

Fact reports aggregate the fact on its narrow id columns first (partial
aggregation collapses it to one row per id pair per task) and only then join
the small aggregated result to dimension attributes.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import fold_case_trailing
from starloom.operators.asof import as_of_join
from starloom.operators.graph import connected_components
from starloom.plans.registry import (
    REGISTRY_STAR,
    read_registry_sources,
    read_star,
    staged_registry_rows,
)
from starloom.session import scratch_dir
from starloom.sources.tables import replace_table, table_path

TOP_MODELS = 5

# Relative standard deviation asked of the distinct-count sketches; well
# inside a 5% error budget.
APPROX_RSD = 0.01


def registrations_per_month_and_fuel(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per (YEAR, MONTH, FUEL); NULL and '' fuels are separate groups."""
    fact = star["MeasureCarProperties"]
    per_key = fact.groupBy("DATE_ID", "CAR_FUEL_ID").agg(F.count(F.lit(1)).alias("n"))
    dates = star["DimDate"].select(F.col("ID").alias("DATE_ID"), "YEAR", "MONTH")
    fuels = star["DimCarFuel"].select(F.col("ID").alias("CAR_FUEL_ID"), "FUEL")
    return (
        per_key.join(dates, "DATE_ID")
        .join(fuels, "CAR_FUEL_ID")
        .groupBy("YEAR", "MONTH", "FUEL")
        .agg(F.sum("n").alias("registrations"))
    )


def top_models(star: dict[str, DataFrame], k: int = TOP_MODELS) -> DataFrame:
    """Per service centre, the ``k`` brand-model pairs with the most registrations.

    Ties go to the smaller BRAND, then MODEL, by code point, NULL first.
    Ranking runs per department over its distinct pairs only, never over
    its registrations.
    """
    fact = star["MeasureCarProperties"]
    pairs = fact.groupBy("DEP_ID", "CAR_BRAND_ID").agg(F.count(F.lit(1)).alias("registrations"))
    deps = star["DimDepartment"].select(F.col("ID").alias("DEP_ID"), "DEP_CODE", "DEP")
    brands = star["DimCarBrand"].select(F.col("ID").alias("CAR_BRAND_ID"), "BRAND", "MODEL")
    ranked = pairs.join(deps, "DEP_ID").join(brands, "CAR_BRAND_ID").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("DEP_ID").orderBy(
                F.col("registrations").desc(),
                F.col("BRAND").asc_nulls_first(),
                F.col("MODEL").asc_nulls_first(),
            )
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "DEP_CODE", "DEP", F.col("rank").cast("int").alias("rank"), "BRAND", "MODEL", "registrations"
    )


def vin_history(staged: DataFrame) -> DataFrame:
    """Per VIN: registrations, first and last date, distinct plates and departments."""
    return (
        staged.where(F.col("VIN").isNotNull())
        .groupBy("VIN")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.min("D_REG").alias("first_date"),
            F.max("D_REG").alias("last_date"),
            F.count_distinct("N_REG_NEW").alias("plates"),
            F.count_distinct("DEP_CODE").alias("departments"),
        )
    )


def vehicle_registration_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration history summarised per vehicle identification number."""
    raw = read_registry_sources(spark, tables_dir, ("registrations",))
    return vin_history(staged_registry_rows(raw))


def identity_components(staged: DataFrame) -> DataFrame:
    """VINs and plates linked through shared registrations, grouped into components.

    A plate belongs to the component of its smallest VIN.  Only plates that several VINs
    share link anything beyond that, so components are sought among these VINs alone.
    Each component is named by its smallest VIN, which exists because every plate has one.
    """
    spark = staged.sparkSession
    root = scratch_dir(spark, "identities")
    linked = staged.select(F.col("VIN").alias("vin"), F.col("N_REG_NEW").alias("plate")).where("vin is not null and plate is not null")
    linked.groupBy("plate").agg(F.min("vin").alias("low"), F.max("vin").alias("high")).write.parquet(f"{root}/plates")
    plates = spark.read.parquet(f"{root}/plates")
    shared = linked.join(plates.where("low <> high"), "plate").where("vin <> low")
    connected_components(shared.select(F.col("vin").alias("src"), F.col("low").alias("dst"))).write.parquet(f"{root}/joined")
    joined = spark.read.parquet(f"{root}/joined")
    nodes = linked.select(F.lit("vin").alias("kind"), F.col("vin").alias("value"), F.col("vin").alias("node")).distinct()
    nodes = nodes.unionByName(plates.select(F.lit("plate").alias("kind"), F.col("plate").alias("value"), F.col("low").alias("node")))
    comp = nodes.join(joined, "node", "left").select("kind", "value", F.coalesce("component", "node").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("kind", "value", "component", "size")


def vehicle_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of VINs and plates that share registrations."""
    raw = read_registry_sources(spark, tables_dir, ("registrations",))
    return identity_components(staged_registry_rows(raw))


def dimension_size_estimates(staged: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated member count of every registry dimension in one pass, by HyperLogLog++.

    Each staged row contributes one tuple per dimension, tagged with the
    dimension; one grouped sketch then estimates every dimension at once.
    Tuples are structs over all key columns (NULL outside the dimension's
    own), so they share one type; a struct is never NULL itself, so NULL
    members count.
    """
    key_cols: list[str] = []
    for d in REGISTRY_STAR.dimensions:
        key_cols += [c for c in d.columns if c not in key_cols]
    types = {f.name: f.dataType for f in staged.schema}
    members = []
    for d in REGISTRY_STAR.dimensions:
        member = F.struct(
            *[F.col(c) if c in d.columns else F.lit(None).cast(types[c]).alias(c) for c in key_cols]
        )
        members.append(F.struct(F.lit(d.table).alias("dimension"), member.alias("_sl_member")))
    tagged = staged.select(F.inline(F.array(*members)))
    return tagged.groupBy("dimension").agg(
        F.approx_count_distinct("_sl_member", rsd).cast("long").alias("approx_members")
    )


def approx_dimension_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate member counts of the ten registry dimensions without distinct counting."""
    return dimension_size_estimates(staged_registry_rows(read_registry_sources(spark, tables_dir)))


VEHICLE_DATA = ("CAPACITY", "OWN_WEIGHT", "TOTAL_WEIGHT", "MAKE_YEAR")


def vin_data_conflicts(staged: DataFrame) -> DataFrame:
    """VINs registered with more than one set of technical data.

    Each distinct (capacity, weights, make year) set of one VIN becomes its
    own vehicle member, so these VINs split into several members.  Sets are
    compared with NULL equal to NULL.  Copies collapse first, so a VIN
    registered on many rows costs one row per distinct set.
    """
    variants = (
        staged.where(F.col("VIN").isNotNull())
        .groupBy("VIN", *VEHICLE_DATA)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        variants.groupBy("VIN")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("registrations"))
        .where(F.col("variants") > 1)
    )


def registry_vin_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs whose technical data differs between their registrations."""
    raw = read_registry_sources(spark, tables_dir, ("registrations",))
    return vin_data_conflicts(staged_registry_rows(raw))


def plate_reissues(staged: DataFrame) -> DataFrame:
    """Plates issued to more than one VIN, with the first and last registration date."""
    pairs = staged.where(F.col("VIN").isNotNull() & F.col("N_REG_NEW").isNotNull())
    return (
        pairs.groupBy("N_REG_NEW")
        .agg(
            F.count_distinct("VIN").alias("vins"),
            F.count(F.lit(1)).alias("registrations"),
            F.min("D_REG").alias("first_date"),
            F.max("D_REG").alias("last_date"),
        )
        .where(F.col("vins") > 1)
    )


def registry_plate_reissues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate numbers issued to more than one vehicle."""
    raw = read_registry_sources(spark, tables_dir, ("registrations",))
    return plate_reissues(staged_registry_rows(raw))


VEHICLE_STATE = ("N_REG_NEW", "COLOR", "BODY", "PURPOSE", "FUEL")


def vehicle_versions(staged: DataFrame) -> DataFrame:
    """Every state of a vehicle's plate, colour, body, purpose and fuel, with its period.

    A vehicle's state on a day is that of its last line of the day, by file,
    then line.  A version starts when the state differs from that of the
    vehicle's previous day with a line, NULL equal to NULL, and ends the day
    before the next one; the last has no end.  Lines collapse to one state a
    day first, so a VIN on very many rows ranks its days only.
    """
    dated = staged.where(F.col("VIN").isNotNull() & F.col("D_REG").isNotNull())
    last_line = F.max_by(F.struct(*VEHICLE_STATE), F.struct("src_file", "src_line"))
    days = dated.groupBy("VIN", F.col("D_REG").alias("valid_from")).agg(last_line.alias("state"))
    by_date = Window.partitionBy("VIN").orderBy("valid_from")
    versions = days.withColumn("earlier", F.lag("state").over(by_date)).where(~F.col("state").eqNullSafe(F.col("earlier")))
    following = F.lead("valid_from").over(by_date)
    return versions.select(
        "VIN",
        F.row_number().over(by_date).alias("version"),
        "state.*",
        "valid_from",
        F.date_sub(following, 1).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def dim_vehicle_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle dimension with the history of every vehicle's plate and looks."""
    raw = read_registry_sources(spark, tables_dir, ("registrations",))
    return vehicle_versions(staged_registry_rows(raw))


def department_daily_load(star: dict[str, DataFrame]) -> DataFrame:
    """Registrations per service centre and day, with the centre's share of all of them.

    Days without registrations are absent.  The share is the same on all rows
    of a centre, and windows run over its days, never over its registrations.
    """
    fact = star["MeasureCarProperties"]
    daily = fact.groupBy("DEP_ID", "DATE_ID").agg(F.count(F.lit(1)).alias("registrations"))
    centre = F.sum("registrations").over(Window.partitionBy("DEP_ID"))
    daily = daily.withColumn("centre_share", centre / F.lit(fact.count()))
    deps = star["DimDepartment"].select(F.col("ID").alias("DEP_ID"), "DEP_CODE", "DEP")
    dates = star["DimDate"].select(F.col("ID").alias("DATE_ID"), F.make_date("YEAR", "MONTH", "DAY").alias("day"))
    return daily.join(deps, "DEP_ID").join(dates, "DATE_ID").select("DEP_CODE", "DEP", "day", "registrations", "centre_share")


def vehicle_version_facts(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Every registration dated inside the calendar with the vehicle's version valid on its date.

    A registration without a VIN has no version; every other one has exactly one, however late it arrives.
    """
    calendar = REGISTRY_STAR.calendar
    dated = staged.where(F.col("D_REG").between(F.lit(calendar.start), F.lit(calendar.end)))
    facts = as_of_join(dated.select("src_file", "src_line", "VIN", "D_REG"), versions.select("VIN", "version", "valid_from"), ["VIN"], "D_REG", "valid_from")
    return facts.select("src_file", "src_line", "VIN", "D_REG", "version", "valid_from")


def registry_fact_vehicle_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the vehicle dimension with history, then the registrations that refer to its versions."""
    target = target or scratch_dir(spark, "vehicle-versions")
    staging, dimension, fact = (table_path(target, name) for name in ("stg_reestr", "DimVehicleVersions", "MeasureVehicleVersions"))
    replace_table(staged_registry_rows(read_registry_sources(spark, tables_dir, ("registrations",))), staging)
    staged = spark.read.parquet(staging)
    replace_table(vehicle_versions(staged), dimension)
    replace_table(vehicle_version_facts(staged, spark.read.parquet(dimension)), fact)
    return spark.read.parquet(fact)


def monthly_brand_shares(staged: DataFrame) -> DataFrame:
    """Each brand's share of a month's registrations beside its share twelve months earlier.

    Spellings that differ only in case or trailing spaces are one brand, shown by the smallest; a missing brand is one too.
    Lines collapse to a count for each spelling and month first.
    """
    calendar = REGISTRY_STAR.calendar
    dated = staged.where(F.col("D_REG").between(F.lit(calendar.start), F.lit(calendar.end)))
    counts = dated.groupBy("BRAND", F.trunc("D_REG", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    folded = counts.withColumn("key", fold_case_trailing(F.col("BRAND")))
    # Each count also stands twelve months later, as the one of the year before.
    both = "inline(array(struct(month, n, 0L as earlier), struct(add_months(month, 12) as month, 0L as n, n as earlier)))"
    months = folded.select("BRAND", "key", F.expr(both)).groupBy("key", "month").agg(F.min("BRAND").alias("brand"), F.sum("n").alias("n"), F.sum("earlier").alias("earlier"))
    all_brands = Window.partitionBy("month")
    spelling = F.min("brand").over(Window.partitionBy("key"))
    before = F.sum("earlier").over(all_brands)
    return months.select(
        spelling.alias("brand"),
        F.date_format("month", "yyyy-MM").alias("month"),
        F.col("n").alias("registrations"),
        (F.col("n") / F.nullif(F.sum("n").over(all_brands), F.lit(0))).alias("share"),
        (F.col("earlier") / F.nullif(before, F.lit(0))).alias("share_year_before"),
    ).where("registrations > 0")


def brand_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly market share of every vehicle brand, with that of a year before."""
    return monthly_brand_shares(staged_registry_rows(read_registry_sources(spark, tables_dir)))


#: Days of one period of the survival table.
PERIOD_DAYS = 30


def reregistration_survival(staged: DataFrame) -> DataFrame:
    """For each fuel, the share of vehicles without a new registration after each period of 30 days.

    A spell runs from a day with a registration to the vehicle's next such day.  The last one of a vehicle is
    still open on the latest date of all; it counts among those at risk until then and never as ended.  ``surviving``
    is the Kaplan-Meier estimate.  Lines collapse to days first.
    """
    dated = staged.where(F.col("VIN").isNotNull() & F.col("D_REG").isNotNull())
    fuel = F.max_by("FUEL", F.struct("src_file", "src_line")).alias("FUEL")
    days = dated.groupBy("VIN", "D_REG").agg(fuel)
    latest = dated.agg(F.max("D_REG").alias("latest"))
    following = F.lead("D_REG").over(Window.partitionBy("VIN").orderBy("D_REG"))
    # The latest date is a single row.
    spells = days.withColumn("following", following).join(F.broadcast(latest))
    length = F.datediff(F.coalesce("following", "latest"), "D_REG")
    counted = spells.groupBy("FUEL", F.floor(length / PERIOD_DAYS).cast("int").alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.count("following").alias("ended")
    )
    # From here on there is a row for each fuel and period.
    none = F.lit(0).cast("long")
    every = counted.groupBy("FUEL").agg(F.max("period").alias("last")).select("FUEL", F.explode(F.sequence(F.lit(0), "last")).alias("period"), none.alias("n"), none.alias("ended"))
    periods = counted.unionByName(every).groupBy("FUEL", "period").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    onwards = Window.partitionBy("FUEL").orderBy("period").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("FUEL").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risky = periods.withColumn("at_risk", F.sum("n").over(onwards))
    return risky.select("FUEL", "period", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("surviving"))


def vehicle_reregistration_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long vehicles of each fuel go without a new registration."""
    held = scratch_dir(spark, "survival-staging")
    staged = staged_registry_rows(read_registry_sources(spark, tables_dir, ("registrations",)))
    staged.select("VIN", "D_REG", "FUEL", "src_file", "src_line").write.parquet(held)
    return reregistration_survival(spark.read.parquet(held))
