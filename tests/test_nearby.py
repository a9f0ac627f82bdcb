"""Nodes and their surroundings against plain searches over all pairs, on places made up for the test."""

import math
import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from citysense.operators import nearby
from citysense.operators.clean import gas_daily_max_mean
from citysense.operators.nearby import particulate_map_daily, site_pairs

CLEAN = "node_id string, latitude double, longitude double, timestamp timestamp_ntz, parameter string, sensor string, " \
        "value_hrf double, unit string, out_of_range boolean, hrf_minval double, hrf_maxval double"


def km(a, b):
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def made_up_places():
    rng = random.Random(4)
    places = []
    for lat, lon in [(41.8, -87.6), (0.01, 179.99), (0.01, -179.99), (89.99, 10), (89.98, -170), (-89.99, 0)]:
        places += [(max(-90.0, min(90.0, lat + rng.uniform(-0.1, 0.1))), lon + rng.uniform(-0.009, 0.009)) for _ in range(25)]
    return places


@pytest.mark.parametrize("limit", [1.0, 5.0, 30.0])
def test_all_pairs_of_near_sites_are_found(spark, limit):
    sites = [(f"n{i // 2}", *place) for i, place in enumerate(made_up_places())]
    table = spark.createDataFrame(sites, "node_id string, latitude double, longitude double")
    expected = sorted((*a, *b) for a in sites for b in sites if a[0] != b[0] and km(a[1:], b[1:]) <= limit)
    assert sorted(map(tuple, site_pairs(table, limit).collect())) == expected


def test_map_cells_across_the_date_line_and_around_a_pole(spark):
    sites = [("a", 10.0, 179.99), ("b", 10.0, -179.99), ("c", 89.98, 5.0)]
    rows = [(*s, datetime(2026, 3, 1, 5), "pm2_5", "x", 1.0 + n, "μg/m^3", False, None, None) for n, s in enumerate(sites)]
    got = {(r["lat_cell"], r["lon_cell"]): r["site_count"]
           for r in particulate_map_daily(spark.createDataFrame(rows, CLEAN), km=3.0).collect()}
    expected = {}
    for lat_cell in [*range(990, 1010), *range(8990, 9000)]:
        for lon_cell in range(-18000, 18000):
            centre = ((lat_cell + 0.5) / 100, (lon_cell + 0.5) / 100)
            if lat_cell > 2000 or abs(centre[1]) > 179:
                count = sum(km(centre, s[1:]) <= 3.0 for s in sites)
                expected |= {(lat_cell, lon_cell): count} if count else {}
    assert got == expected


def test_very_large_gas_values_count_in_their_means(spark):
    rows = [("n", 1.0, 1.0, datetime(2026, 3, 1, hour, 5 * k), "concentration", "o3", value, "ppm", None, None, None)
            for hour in range(6) for k, value in enumerate([1.0, 1e39])]
    got = gas_daily_max_mean(spark.createDataFrame(rows, CLEAN)).first()
    assert got["max_8h_mean"] == pytest.approx(5e38)
    assert gas_daily_max_mean(spark.createDataFrame([], CLEAN).where(F.lit(True))).count() == 0


@pytest.mark.parametrize("limit", [1.0, 5.0])
def test_temperatures_against_a_search_over_all_pairs(spark, monkeypatch, limit):
    monkeypatch.setattr(nearby, "COMPARED_AT_ONCE", 100)
    rng = random.Random(8)
    sites = [(f"n{i // 2}", *place) for i, place in enumerate(made_up_places())]
    means = {(site, hour): float(rng.randrange(-20, 40)) for site in sites for hour in rng.sample(range(24), 3)}
    rows = [(*site, datetime(2026, 3, 1, hour), "temperature", "pr103j2", value, "C", False, None, None)
            for (site, hour), value in means.items()]
    expected = {}
    for (site, hour), value in means.items():
        around = [v for (other, h), v in means.items() if h == hour and other[0] != site[0] and km(site[1:], other[1:]) <= limit]
        if around:
            expected.setdefault(site[0], []).append(value - statistics.median(around))
    got = nearby.temperature_against_neighbours(spark.createDataFrame(rows, CLEAN), limit).collect()
    assert {r["node_id"]: r["hours_compared"] for r in got} == {node: len(d) for node, d in expected.items()}
    assert {r["node_id"]: r["mean_difference"] for r in got} == pytest.approx({node: statistics.mean(d) for node, d in expected.items()})
