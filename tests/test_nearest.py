import math
import random
from statistics import median

import pytest

from starloom.operators import nearest
from starloom.plans.listing_prices import comparable_prices

SCHEMA = "id long, room_type string, accommodates long, latitude double, longitude double, price double"


def distance(a, b):
    north, east = (math.sin(math.radians(a[i] - b[i]) / 2) ** 2 for i in (3, 4))
    return north + math.cos(math.radians(a[3])) * math.cos(math.radians(b[3])) * east


def brute_force(rows, k):
    for row in rows:
        others = [o for o in rows if o[0] != row[0] and None not in (*o[1:], *row[1:5]) and o[1:3] == row[1:3]]
        near = sorted(others, key=lambda o: (distance(row, o), o[0]))[:k]
        yield row[0], row[5], len(near), median(o[5] for o in near) if near else None


@pytest.mark.parametrize("k", [1, 4])
def test_comparables_equal_a_comparison_of_all_pairs(spark, k):
    draw = random.Random(k)
    crowded = [(47.5 + draw.gauss(0, 1e-4), -122.3 + draw.gauss(0, 1e-4)) for _ in range(150)]
    date_line = [(draw.uniform(-1, 1), draw.choice([-180.0, 180.0]) + draw.uniform(-1, 1)) for _ in range(60)]
    poles = [(draw.choice([-89.5, 89.5]), draw.uniform(-180, 180)) for _ in range(12)]
    anywhere = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    same = [(47.5, -122.3)] * 40
    missing = [(None, 3.0), (3.0, None), (None, None)]
    rows = [
        (i, draw.choice(["a", "b", None] if i % 9 == 0 else ["a", "b"]), draw.choice([2, 4]), *place, draw.choice([None, 10.0, 25.0, 90.0]))
        for i, place in enumerate(crowded + date_line + poles + anywhere + same + missing)
    ] + [(9999, "rare", 1, 0.0, 0.0, 5.0)]
    found = comparable_prices(spark.createDataFrame(rows, SCHEMA), k).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, k))


def test_tasks_follow_the_number_of_queries(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES_TOGETHER", 5)
    draw = random.Random(5)
    rows = [(i, "a", 2, 47.5 + draw.gauss(0, 1e-3), -122.3 + draw.gauss(0, 1e-3), float(i)) for i in range(100)]
    found = comparable_prices(spark.createDataFrame(rows, SCHEMA), 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "21), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 3))
