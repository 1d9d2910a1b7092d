"""The nearest places on a sphere, found in a grid instead of over all pairs.

Places are put into cubes around the sphere's surface, so neither the poles nor the date
line need care. What lies within one cube's side of a place is in its own cube or one of the
26 around it. A search is over once its last place is that near; the few searches that are
not go on in a coarser grid, and the coarsest holds everything.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskworks.sources.tables import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Sides of the cubes, as parts of the sphere's radius: from about 3 km to the whole sphere.
SIDES = [2 / 4**i for i in range(6, -1, -1)]
#: Places that an occupied cube holds on average in the grid that searches start in.
PLACES_PER_CUBE = 2


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``longitude`` and ``latitude`` in degrees."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), 2)
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * across
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cube(place: Column, side: float) -> list[Column]:
    lon, lat = F.radians(place["longitude"]), F.radians(place["latitude"])
    return [F.floor(x / side) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _first_side(places: DataFrame) -> int:
    cubes = [F.approx_count_distinct(F.struct(*_cube(F.col("place"), side))) for side in SIDES]
    total, *occupied = places.agg(F.count("*"), *cubes).first()
    return next((i for i, n in enumerate(occupied) if total >= PLACES_PER_CUBE * n), len(SIDES) - 1)


def nearest_places(asked: DataFrame, places: DataFrame, key: str, k: int, accept: Column) -> DataFrame:
    """The ``k`` nearest places of each row of ``asked`` that ``accept`` allows.

    Both tables have ``longitude`` and ``latitude`` in degrees and a unique ``key``, which
    also decides between equal distances. ``accept`` is a condition on the structs ``asked``
    and ``place``. Returns both structs, ``distance_km`` and ``rank`` from 1; fewer than
    ``k`` rows where fewer places are allowed.
    """
    ensure_checkpoint_dir(asked.sparkSession)
    open_searches = asked.select(F.struct("*").alias("asked")).checkpoint()
    places = places.select(F.struct("*").alias("place")).checkpoint()
    order = Window.partitionBy(f"asked.{key}").orderBy("distance_km", f"place.{key}")
    steps = F.array(*(F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)))
    found = None
    for side in SIDES[_first_side(places) :]:
        around = open_searches.withColumn("step", F.explode(steps))
        around = around.select("asked", *((c + F.col("step")[i]).alias(f"c{i}") for i, c in enumerate(_cube(F.col("asked"), side))))
        held = places.select("place", *(c.alias(f"c{i}") for i, c in enumerate(_cube(F.col("place"), side))))
        near = around.join(held, ["c0", "c1", "c2"]).where(accept).select("asked", "place")
        near = near.withColumn("distance_km", distance_km(F.col("asked"), F.col("place")))
        near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).checkpoint()
        if side < SIDES[-1]:
            # Rounding must not let a place beyond the searched cubes pass for a farther one.
            reach = 2 * EARTH_KM * math.asin(side / 2) * (1 - 1e-9)
            done = near.where((F.col("rank") == k) & (F.col("distance_km") < reach)).select(F.col(f"asked.{key}").alias("done"))
            open_searches = open_searches.join(done, F.col(f"asked.{key}") == F.col("done"), "left_anti").checkpoint()
            near = near.join(done, F.col(f"asked.{key}") == F.col("done"), "left_semi")
        found = near if found is None else found.unionByName(near)
        if open_searches.isEmpty():
            break
    return found
