"""Medians, region lookup and name matching against plain Python, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from rentscope.operators.names import closest_names
from rentscope.operators.regions import points_in_regions
from rentscope.operators.statistics import exact_median
from rentscope.plans.nearby import EARTH_KM, _with_bands, nearest_cheaper
from rentscope.plans.places import region_rents, rental_yields


def test_median_is_exact_for_groups_of_any_size(spark):
    rng = random.Random(3)
    groups = {"one": [5.0], "pair": [1.0, 4.0], "tied": [2.0] * 7 + [9.0] * 7, "even": [1.0, 2.0, 3.0, 50.0],
              "large": [rng.lognormvariate(0, 4) for _ in range(60_000)],
              "hot value": [7.0] * 20_000 + [rng.random() for _ in range(20_000)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), (None, 1.0), ("none", None)]
    rng.shuffle(rows)
    found = exact_median(spark.createDataFrame(rows, "k string, v double").repartition(5), "k", "v").collect()
    assert {r["k"]: (r["n"], r["median"]) for r in found} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_yields_count_only_real_prices(spark):
    rents = spark.createDataFrame([("a", 500.0), ("b", 400.0)], "suburb string, rent double")
    prices = [("a", 1e6), ("a", 3e6), ("a", -1.0), ("a", 0.0), ("a", float("nan")), ("a", float("inf")), ("a", None), ("c", 1.0)]
    found = {r["suburb"]: tuple(r)[1:] for r in rental_yields(rents, spark.createDataFrame(prices, "suburb string, price double")).collect()}
    assert found == {"a": (500.0, 2, 2e6, pytest.approx(1.3)), "b": (400.0, 0, None, None)}


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_closest_names_equal_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(9)))
    names, listed = [word() for _ in range(300)], [word() for _ in range(60)]
    frame = lambda values: spark.createDataFrame([(v,) for v in [*values, None]], "name string")
    expected = set()
    for name in set(names) - set(listed):
        near = {other: _edits(name, other) for other in set(listed)}
        best = min(near.values())
        expected |= {(name, o, n) for o, n in near.items() if n == best} if best <= max_edits else {(name, None, None)}
    found = [tuple(r) for r in closest_names(frame(names), frame(listed), max_edits).collect()]
    assert len(found) == len(expected) and set(found) == expected


def _regions(spark, rings):
    rows = [(name, [{"x": float(x), "y": float(y)} for x, y in ring]) for name, ring in rings]
    return spark.createDataFrame(rows, "region string, ring array<struct<x: double, y: double>>")


def test_points_lie_in_regions_of_any_shape_and_size(spark):
    # A U, a square in its gap, a triangle over all of them, and a tiny square far away.
    rings = [("u", [(0, 0), (9, 0), (9, 9), (6, 9), (6, 3), (3, 3), (3, 9), (0, 9)]), ("gap", [(3, 3), (6, 3), (6, 9), (3, 9)]),
             ("all", [(-20, -20), (40, -20), (0, 60)]), ("tiny", [(150.0, -27.0), (150.001, -27.0), (150.001, -26.999), (150.0, -26.999)]), ("none", [])]
    points = [(1.5, 8.0), (4.5, 8.0), (7.5, 8.0), (4.5, 1.0), (150.0005, -26.9995), (-19.0, 50.0), (None, 1.0)]
    held = points_in_regions(spark.createDataFrame(points, "longitude double, latitude double"), _regions(spark, rings))
    assert {tuple(r) for r in held.collect()} == {
        (1.5, 8.0, "u"), (4.5, 8.0, "gap"), (7.5, 8.0, "u"), (4.5, 1.0, "u"), (150.0005, -26.9995, "tiny"),
        *((x, y, "all") for x, y in points[:4])}
    # Points on a shared side lie in one region, not in both or none.
    on_side = spark.createDataFrame([(3.0, 5.0), (6.0, 5.0), (4.0, 3.0)], "longitude double, latitude double")
    assert points_in_regions(on_side, _regions(spark, rings[:2])).count() == 3
    assert points_in_regions(on_side, _regions(spark, [])).count() == 0


def test_region_rents_weigh_suburbs_alike(spark):
    fact = spark.createDataFrame(
        [("a", "All", "q", 100, 10, 1), ("a", "All", "q", 300, 10, None), ("b", "All", "q", 500, None, None), ("b", "Detailed", "q", 9, 9, 9),
         ("c", "All", "q", None, 0, 4)],
        "suburb string, dwelling_scope string, quarter string, median_rent bigint, total_bonds bigint, new_bonds bigint")
    # Two points of one suburb in one region count once.
    points = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.5, 1.0), ("b", 1.0, 1.5), ("c", None, None)], "suburb string, longitude double, latitude double")
    found = region_rents(fact, points, _regions(spark, [("r", [(0, 0), (2, 0), (2, 2), (0, 2)])]))
    assert {tuple(r) for r in found.collect()} == {("r", "q", 2, 350.0, 20, 1, 0.05), (None, "q", 0, None, 0, 4, None)}


def test_many_suburbs_at_the_lowest_rents_find_their_nearest_cheaper_ones(spark):
    rng = random.Random(5)
    # Made-up suburbs: three cheapest, 150 that share the next rent, others in a town and far off.
    rents = [100.0 + i for i in range(3)] + [110.0] * 150 + [float(rng.randrange(120, 400, 5)) for _ in range(250)]
    rows = [(f"s{i:03d}", rent, 153 + rng.gauss(0, 0.02 if i % 5 else 3), -27 + rng.gauss(0, 0.02 if i % 5 else 3))
            for i, rent in enumerate(rents)]
    rows += [("s200", rents[200], -60.0, 40.0), ("none", None, 153.0, -27.0), ("nowhere", 120.0, None, None)]

    def km(a, b):
        lon, lat, lon2, lat2 = map(math.radians, (*a[2:], *b[2:]))
        part = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
        return 2 * EARTH_KM * math.asin(math.sqrt(part))

    known, expected = [r for r in rows if None not in r], {}
    for a in known:
        for b in known:
            if b[1] < a[1]:
                near = expected.setdefault(a[0], {})
                near[b[0]] = min(near.get(b[0], math.inf), km(a, b))
    expected = {(s, i): other for s, near in expected.items() for i, other in enumerate(sorted(near, key=lambda o: (near[o], o))[:4], 1)}
    places = spark.createDataFrame(rows, "suburb string, rent double, longitude double, latitude double")
    assert {(r["suburb"], r["near_rank"]): r["alternative"] for r in nearest_cheaper(places, 4).collect()} == expected
    # The 150 are compared with the three alone, not with each other.
    bands = {r["suburb"]: r for r in _with_bands(places.dropna(), 4).collect()}
    assert {s for s, r in bands.items() if r["_from"] <= bands["s100"]["_band"]} == {"s000", "s001", "s002"}
