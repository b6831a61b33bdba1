"""Approximate and graph reports checked against exact, brute-force answers."""

from pyspark.sql import functions as F

from starloom.plans import registry, registry_reports, rental, rental_reports
from test_graph import union_find


def test_dimension_size_estimates_within_five_percent(spark, tables):
    staged = registry.staged_registry_rows(registry.read_registry_sources(spark, tables))
    estimates = {r.dimension: r.approx_members for r in registry_reports.dimension_size_estimates(staged).collect()}
    for d in registry.REGISTRY_STAR.dimensions:
        exact = staged.select(*d.columns).distinct().count()
        assert abs(estimates[d.table] - exact) <= 0.05 * exact, d.table


def test_price_quartiles_are_observed_prices_at_the_right_rank(spark, tables):
    listings = rental.clean_listings(rental.read_listings(spark, tables))
    quartiles = rental_reports.price_quartiles(listings).collect()
    priced = listings.where(F.col("price").isNotNull() & F.col("room_type").isNotNull())
    for row in quartiles:
        prices = sorted(r.price for r in priced.where(F.col("room_type") == row.room_type).collect())
        n = len(prices)
        for q, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert value in prices
            lo = prices.index(value) + 1
            hi = n - prices[::-1].index(value)
            # With few prices no rank lies within 0.01 of q; the nearest rank is then allowed.
            tolerance = max(0.01, 1 / n)
            assert any(abs(rank / n - q) <= tolerance for rank in range(lo, hi + 1))


def test_identity_components_match_union_find(spark, small_tables):
    raw = registry.read_registry_sources(spark, small_tables, ("registrations",))
    staged = registry.staged_registry_rows(raw)
    linked = staged.where(F.col("VIN").isNotNull() & F.col("N_REG_NEW").isNotNull())
    edges = [("0" + r.VIN, "1" + r.N_REG_NEW) for r in linked.select("VIN", "N_REG_NEW").collect()]
    want = union_find(edges)
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = registry_reports.identity_components(staged).collect()
    assert len(got) == len(want)
    for r in got:
        node = ("0" if r.kind == "vin" else "1") + r.value
        assert "0" + r.component == want[node]
        assert r.size == sizes[want[node]]


def test_occupancy_shares(spark, small_tables):
    occ = rental_reports.rental_calendar_occupancy(spark, small_tables)
    bad = occ.where((F.col("unavailable_share") < 0) | (F.col("unavailable_share") > 1)).count()
    assert bad == 0
    total = occ.agg(F.sum("days")).first()[0]
    assert total == rental.read_calendar(spark, small_tables).where(F.col("date").isNotNull()).count()
