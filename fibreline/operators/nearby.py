"""Nearest places on the globe, found without pairing every place with every other.

Places are points of the unit sphere, sorted into nested cubes. A search starts with the cube
around the globe and opens cubes level by level. Of the cubes inside, it keeps those that may
hold one of the nearest places: their closest point is no farther than a distance within which
other cubes are sure to hold enough places. So a search meets few places, wherever they crowd.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreline.operators.graph import look_up
from fibreline.session import cut_lineage, stored

#: Radius of the globe in metres.
RADIUS = 6_371_000
#: A cube's edge is cut into 2**_BITS, _LEVELS times; the smallest cubes measure 12 metres.
_BITS, _LEVELS = 4, 5
#: Places this much farther than the nearest, as a chord, may still be as near in whole metres.
_SLACK = 2 / RADIUS
#: Positions that a task searches for at once, about.
SPOTS_AT_ONCE = 1_000
_AXES = ("x", "y", "z")


def coordinates(text: str) -> tuple[Column, Column]:
    """Latitude and longitude in degrees: the first two numbers of a text; null unless both are in range."""
    numbers = F.regexp_extract_all(text, F.lit(r"-?[0-9]+(?:\.[0-9]+)?"), F.lit(0))
    latitude, longitude = (F.get(numbers, F.lit(at)).cast("double") for at in (0, 1))
    valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(valid, latitude), F.when(valid, longitude)


def distance_m(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance in whole metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    across = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return F.round(2 * RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), across)))).cast("bigint")


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube of a level that a point lies in; the cube of level 0 holds the globe."""
    parts = 1 << _BITS * level
    places = [F.least(F.floor((F.col(axis) + 1) / 2 * parts), F.lit(parts - 1)) for axis in _AXES]
    return reduce(lambda number, place: number * parts + place, places).cast("bigint")


def nearest_places(asked: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """id, place, near_id, distance_m: the ``k`` places nearest to every row of ``asked``, ties to smaller ids.

    Both tables have id, lat and lon; rows without a position take no part. Equal positions are
    searched for once, and of the places at one position only ``k`` can be among the nearest.
    """
    at_one_spot = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("id"))
    placed = places.filter("lat is not null and lon is not null").withColumn("nth", at_one_spot).filter(F.col("nth") <= k)
    points = cut_lineage(_on_sphere(placed.drop("nth")))
    asked = asked.filter("lat is not null and lon is not null").select("id", F.struct("lat", "lon").alias("spot"))
    spots = stored(asked.select("spot").distinct())
    # A position takes a few bytes but meets many cubes, so tasks are cut by positions and not by bytes.
    tasks = -(-spots.count() // SPOTS_AT_ONCE) or 1
    open_ = _on_sphere(spots.select("spot", "spot.*")).withColumn("cube", _cube(0))
    of_spot = Window.partitionBy("spot")
    for level in range(1, _LEVELS + 1):
        bounds = [edge(axis).alias(f"{name}_{axis}") for axis in _AXES for name, edge in (("low", F.min), ("high", F.max))]
        inner = points.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner")).agg(F.count("*").alias("n"), *bounds)
        if level == 1:
            inner = F.broadcast(inner)  # at most 4,096 cubes, which every search looks at
        low, high = ([F.col(f"{name}_{axis}") - F.col(axis) for axis in _AXES] for name in ("low", "high"))
        nearest = [F.greatest(a, -b, F.lit(0.0)) for a, b in zip(low, high, strict=True)]
        farthest = [F.greatest(F.abs(a), F.abs(b)) for a, b in zip(low, high, strict=True)]
        length = lambda sides: F.sqrt(reduce(Column.__add__, (side * side for side in sides)))
        met = open_.repartition(tasks, "spot").join(inner, "cube").withColumns({"nearest": length(nearest), "farthest": length(farthest)})
        within = F.sum("n").over(of_spot.orderBy("farthest"))
        enough = F.min(F.when(F.col("within") >= k, F.col("farthest"))).over(of_spot)
        kept = met.withColumn("within", within).withColumn("enough", enough).filter(
            F.col("enough").isNull() | (F.col("nearest") <= F.col("enough") + _SLACK)
        )
        open_ = kept.select("spot", "lat", "lon", *_AXES, F.col("inner").alias("cube"))
    found = open_.select("spot", "lat", "lon", "cube").join(
        points.select(_cube(_LEVELS).alias("cube"), F.col("id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")), "cube"
    )
    measured = found.select("spot", "near_id", distance_m("lat", "lon", "near_lat", "near_lon").alias("distance_m"))
    place = F.row_number().over(of_spot.orderBy("distance_m", "near_id"))
    best = measured.withColumn("place", place).filter(F.col("place") <= k)
    per_spot = best.groupBy("spot").agg(F.collect_list(F.struct("place", "near_id", "distance_m")).alias("near"))
    return look_up(asked, per_spot, "spot", "id").select("id", F.inline("near"))
