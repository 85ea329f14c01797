"""Value homes by their nearest comparable homes, however far these are.

Places become points on the unit sphere inside a cubic grid, which has no
seams at the poles or the antimeridian. Whatever lies closer than one cell's
side is in the 27 cells around a home. Homes that find enough comparables that
close are done; the others go on with cells four times as wide, until one cell
spans the sphere. Crowds at one point don't multiply: only their first few
codes can be anyone's comparables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.scalar import EARTH_RADIUS_KM, haversine_km
from listingflow.operators.snapshots import CODE

FIRST_CELL_KM, WIDENING = 1.0, 4
_AXES = ("_x", "_y", "_z")


def comparable_homes(listings: DataFrame) -> DataFrame:
    """One row per code that has a positive price and size and a valid place."""
    positive = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    sound = (F.col(CODE).isNotNull() & positive("price") & positive("size")
             & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return listings.where(sound).select(
        CODE, "price", "size", "latitude", "longitude",
        F.to_json(F.struct("operation", "property_type")).alias("_kind")).dropDuplicates([CODE])


def _cells(homes: DataFrame, side: float) -> DataFrame:
    return homes.withColumns({f"_cell{axis}": F.floor((F.col(axis) + 1) / side).cast("int") for axis in _AXES})


def nearest(homes: DataFrame, k: int) -> DataFrame:
    """(code, other, distance_km, unit_price): each home's k nearest of its ``_kind``, ties by the smaller code."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    homes = homes.withColumns({"_x": F.cos(latitude) * F.cos(longitude), "_y": F.cos(latitude) * F.sin(longitude),
                               "_z": F.sin(latitude)}).checkpoint()
    at_one_point = Window.partitionBy("_kind", "latitude", "longitude").orderBy(CODE)
    offered = homes.withColumn("_place", F.row_number().over(at_one_point)).where(F.col("_place") <= k + 1).drop("_place").checkpoint()
    closest = Window.partitionBy(CODE).orderBy("distance_km", "other")
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    done, open_homes, reach_km = None, homes, FIRST_CELL_KM
    while True:
        # Chord of the unit sphere for that distance along the surface; beyond the diameter, all homes are neighbours.
        angle = reach_km / EARTH_RADIUS_KM
        side = 2 * math.sin(angle / 2) if angle < math.pi else 4.0
        asking = _cells(open_homes, side)
        for axis in _AXES:
            asking = asking.withColumn("_step", F.explode(steps)).withColumn(f"_cell{axis}", F.col(f"_cell{axis}") + F.col("_step")).drop("_step")
        others = _cells(offered, side).select(
            "_kind", *(f"_cell{axis}" for axis in _AXES), F.col(CODE).alias("other"), F.col("latitude").alias("_lat"),
            F.col("longitude").alias("_lon"), (F.col("price") / F.col("size")).alias("unit_price"))
        found = (asking.join(others, ["_kind", *(f"_cell{axis}" for axis in _AXES)]).where(F.col(CODE) != F.col("other"))
                 .withColumn("distance_km", haversine_km("latitude", "longitude", "_lat", "_lon"))
                 .select(CODE, "other", "distance_km", "unit_price")
                 .withColumn("_rank", F.row_number().over(closest)).where(F.col("_rank") <= k).checkpoint())
        if side > 2:
            return found.drop("_rank") if done is None else done.unionByName(found.drop("_rank"))
        # What lies beyond the reach may be missing among the neighbours.
        settled = found.where((F.col("_rank") == k) & (F.col("distance_km") < reach_km * (1 - 1e-9))).select(CODE)
        kept = found.join(settled, CODE, "left_semi").drop("_rank")
        done = kept if done is None else done.unionByName(kept)
        open_homes = open_homes.join(settled, CODE, "left_anti").checkpoint()
        if open_homes.isEmpty():
            return done
        reach_km *= WIDENING


def comparable_valuation(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each home's price beside what its k nearest comparables ask for the same size.

    Comparables share the operation and the property type, NULL being a type of
    its own. ``expected_price`` is the home's size times their median price per
    size, ``price_gap`` the share by which the home is asked above it. All three
    are NULL for a home without comparables.
    """
    homes = comparable_homes(listings).checkpoint()
    values = nearest(homes, k).groupBy(CODE).agg(
        F.count(F.lit(1)).alias("_found"), F.max("distance_km").alias("farthest_km"), F.median("unit_price").alias("_unit"))
    expected = F.col("size") * F.col("_unit")
    return homes.join(values, CODE, "left").select(
        CODE, "price", F.coalesce("_found", F.lit(0).cast("long")).alias("comparables"), "farthest_km",
        expected.alias("expected_price"), (F.col("price") / expected - 1).alias("price_gap"))
