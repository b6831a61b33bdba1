import random

from starloom.operators.graph import connected_components
from starloom.plans import registry_reports


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randint(0, 300):03d}", f"n{rng.randint(0, 300):03d}") for _ in range(250)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = union_find(edges)
    assert got == want


def test_only_vehicles_with_shared_plates_are_searched_for_components(spark, monkeypatch):
    # Vehicles made up for the test: 100 with their own plates, and three chained by two shared plates.
    rows = [(f"V{i:03d}", f"P{i:03d}") for i in range(100)] + [("X1", "A"), ("X2", "A"), ("X2", "B"), ("X3", "B"), ("X3", None), (None, "A")]
    searched = []

    def recorded(edges):
        searched.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(registry_reports, "connected_components", recorded)
    found = registry_reports.identity_components(spark.createDataFrame(rows, "VIN string, N_REG_NEW string")).collect()
    assert searched == [2]
    chained = {("vin", "X1"), ("vin", "X2"), ("vin", "X3"), ("plate", "A"), ("plate", "B")}
    own = {(kind, f"{kind[0].upper()}{i:03d}", f"V{i:03d}", 2) for kind in ("vin", "plate") for i in range(100)}
    assert sorted(map(tuple, found)) == sorted({(*node, "X1", 5) for node in chained} | own)
