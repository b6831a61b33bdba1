"""Physical plans: no cartesian products, pruned scans, Python only where it must be."""

from starloom.plans import registry, rental
from starloom.plans.registry import REGISTRY_STAR
from starloom.operators.star import build_dimensions, build_fact


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_nested_loops_or_python(spark, small_tables):
    staged = registry.materialized_staging(spark, small_tables)
    fact = build_fact(staged, build_dimensions(staged, REGISTRY_STAR), REGISTRY_STAR)
    text = plan_text(fact)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_dimension_scan_reads_only_needed_columns(spark, small_tables):
    listings = rental.clean_listings(rental.read_listings(spark, small_tables))
    text = plan_text(listings.select("room_type").distinct())
    schemas = [part.split("ReadSchema: ")[1].split(",")[0] for part in text.split("\n") if "ReadSchema" in part]
    assert schemas == ["struct<room_type:string>"]


def test_ids_do_not_depend_on_shuffle_partitions(spark, small_tables):
    from starloom.operators.keys import assign_ids

    staged = registry.staged_registry_rows(registry.read_registry_sources(spark, small_tables))
    members = staged.select("VIN", "CAPACITY", "OWN_WEIGHT", "TOTAL_WEIGHT", "MAKE_YEAR").distinct()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in assign_ids(members, unique=True, small_rows=0).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_capped_rows_are_not_shuffled(spark, small_tables):
    from starloom.operators.head import head_per_file

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capped = head_per_file(registry.read_registry_sources(spark, small_tables), 10)
        exchanges = [line for line in plan_text(capped).split("\n") if "Exchange hashpartitioning" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # What is shuffled are counts and line numbers, never a row with its cells.
    assert exchanges and not any("src_file#" in line for line in exchanges)


def test_cleaning_and_profiles_stay_in_the_jvm(spark, small_tables):
    from starloom.plans import registry_loads, rental_reports

    jobs = [
        registry.registry_cell_cleaning(spark, small_tables),
        registry.registry_parse_quarantine(spark, small_tables),
        registry_loads.registry_duplicate_lines(spark, small_tables),
        rental.stage_rental_hosts(spark, small_tables),
        rental_reports.calendar_duplicate_days(spark, small_tables),
    ]
    for df in jobs:
        text = plan_text(df)
        assert "EvalPython" not in text and "MapInPandas" not in text and "PythonUDF" not in text
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
