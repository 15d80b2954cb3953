"""Nearest places against a comparison of all pairs, on made-up places and on the extracts."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from fibreline.operators import nearby
from fibreline.plans import works
from tests.oracle import assert_matches_sql

POINT = "id bigint, lat double, lon double"


def _metres(a, b):
    (lat, lon), (other_lat, other_lon) = (map(math.radians, p[1:]) for p in (a, b))
    h = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return math.floor(2 * nearby.RADIUS * math.asin(math.sqrt(min(1, h))) + 0.5)


def test_nearest_places_match_all_pairs(spark):
    draw = random.Random(4)
    town = lambda i: (i, -34.6 + draw.gauss(0, 0.01), -58.4 + draw.gauss(0, 0.01))
    places = [town(i) for i in range(300)] + [(i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(300, 340)]
    places += [(i, -34.6, -58.4) for i in range(400, 420)] + [(500, 10.0, 179.999), (501, 90.0, 0.0), (502, None, 1.0)]
    asked = [town(i) for i in range(30)] + [(i, draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(30, 60)]
    asked += [(i, -34.6, -58.4) for i in range(60, 70)] + [(70, 10.0, -179.999), (71, 89.99, 120.0), (72, None, None)]
    expected = {
        (a[0], place, near, metres)
        for a in asked if a[1] is not None
        for place, (metres, near) in enumerate(sorted((_metres(a, p), p[0]) for p in places if p[1] is not None)[:3], 1)
    }
    found = nearby.nearest_places(spark.createDataFrame(asked, POINT), spark.createDataFrame(places, POINT), 3)
    assert {tuple(r) for r in found.select("id", "place", "near_id", "distance_m").collect()} == expected


def test_many_positions_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearby, "SPOTS_AT_ONCE", 10, raising=False)
    points = spark.range(95).selectExpr("id", "-34.0 + id / 1000.0D as lat", "-58.0D as lon")
    found = nearby.nearest_places(points, points, 1)
    assert found.filter("id = near_id and distance_m = 0").count() == 95
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_fewer_places_than_asked_for(spark):
    here = spark.createDataFrame([(1, 0.0, 0.0)], POINT)
    assert [r["near_id"] for r in nearby.nearest_places(here, here, 3).collect()] == [1]
    assert nearby.nearest_places(here, here.filter("false"), 3).count() == 0


def test_coordinates_are_the_first_two_numbers(spark):
    texts = ["-34.5, -58.25 (3)", "lat 10 lon 20.", "7", "91, 5", "1, -181", None, ""]
    lat, lon = nearby.coordinates("text")
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(F.struct(lat, lon)).collect()
    assert [tuple(r[0]) for r in rows] == [(-34.5, -58.25), (10.0, 20.0)] + [(None, None)] * 5


def test_spare_ports_near_works(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_matches_sql(works.spare_ports_near_works(spark, data_dir), works.SPARE_PORTS_NEAR_WORKS_SQL, data_dir)
