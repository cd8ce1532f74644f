"""The vehicles closest to a point at a moment, however far away they are.

A ping tells where its vehicle stands from the moment it is published until a
later one is, or until it is too old. With these intervals the question becomes
one of place only. They are entered under every minute they touch, which gives
at most one row per ping and one per minute in which a vehicle is known.

The search then goes down the geohash grid from the whole world. At each length
it keeps the cells that may hold one of the k nearest vehicles: there is no use
in a cell that begins beyond the far edge of cells which surely hold k. A point
therefore meets few cells at each length, in a dense city as well as far out at
sea, and in the end only the vehicles of those cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.functions import geohash
from fleetgrid.functions.coords import wrap_lon
from fleetgrid.functions.distance import EARTH_RADIUS_M, great_circle_m
from fleetgrid.operators.positions import with_replaced
from fleetgrid.sources.tables import stored

VEHICLE = ("agency", "vehicle_id")
# Length of the smallest cells searched, about 1.2 km by 0.6 km.
FINEST = 6
MINUTE_US = 60_000_000


def standing(pings: DataFrame, max_age: str) -> DataFrame:
    """Pings with the interval [since, until), in microseconds, in which each is its vehicle's latest known one.

    Of the pings observed before a moment and published by then, the latest is
    the one observed last, ties to the greater msg_id. So a ping is replaced as
    soon as any ping after it in that order becomes known.
    """
    seen = F.unix_micros("observed_at")
    rows = pings.where(F.col("vehicle_id").isNotNull()).withColumn("since", F.greatest(seen + 1, F.unix_micros("published_at")))
    rows = with_replaced(rows, "since", "replaced")
    too_old = F.unix_micros(F.col("observed_at") + F.expr(f"INTERVAL {max_age}")) + 1
    return (rows.withColumn("until", F.least(too_old, "replaced")).drop("replaced")
            .where(F.col("since") < F.col("until")))


def by_minute(intervals: DataFrame) -> DataFrame:
    """One row per interval and ``minute`` that it touches."""
    first, last = F.floor(F.col("since") / MINUTE_US), F.floor((F.col("until") - 1) / MINUTE_US)
    return intervals.withColumn("minute", F.explode(F.sequence(first, last)))


def cell_counts(placed: DataFrame) -> DataFrame:
    """(minute, cell, sure) for every cell of lengths 1 to ``FINEST`` that a vehicle is in during the minute.

    ``sure`` counts the vehicles that are known all through the minute and
    never leave the cell in it, so they are there at any moment of it.
    """
    start = F.col("minute") * MINUTE_US
    stands = (F.col("since") <= start) & (F.col("until") >= start + MINUTE_US)
    touched = placed.select("minute", F.substring("cell12", 1, FINEST).alias("cell"), stands.cast("int").alias("sure"))
    # Only vehicles that sent several positions in a minute, or were not known all through it, have to be looked at as a whole.
    known = F.least("until", start + MINUTE_US) - F.greatest("since", start)
    stays = placed.where(~stands).groupBy("minute", *VEHICLE).agg(
        F.min("cell12").alias("low"), F.max("cell12").alias("high"), F.sum(known).alias("known"))
    # The first and the last cell in text order share exactly the characters that all cells share.
    shared = F.size(F.filter(F.sequence(F.lit(1), F.lit(FINEST)),
                             lambda n: F.substr("low", F.lit(1), n) == F.substr("high", F.lit(1), n)))
    stays = stays.withColumn("shared", shared).where((F.col("known") == MINUTE_US) & (F.col("shared") > 0))
    stays = stays.select("minute", F.substr("low", F.lit(1), F.col("shared")).alias("cell"), F.lit(1).alias("sure"))
    # Vehicles are summed up first, so that the cells around theirs are listed once per cell, not once per vehicle.
    own = touched.unionByName(stays).groupBy("minute", "cell").agg(F.sum("sure").alias("sure"))
    around = F.transform(F.sequence(F.lit(1), F.length("cell")), lambda n: F.substr("cell", F.lit(1), n))
    return own.select("minute", F.explode(around).alias("cell"), "sure").groupBy("minute", "cell").agg(F.sum("sure").alias("sure"))


def _within_reach(found: DataFrame, k: int) -> DataFrame:
    """Drop the cells that begin beyond the distance within which ``k`` vehicles surely are."""
    centre = great_circle_m(F.col("lat"), F.col("lon"), F.col("box.lat"), F.col("box.lon"))
    # No place in a cell is further from its centre than half its width plus half its height.
    half = F.lit(EARTH_RADIUS_M) * (F.radians("box.lat_err") + F.radians("box.lon_err") * F.cos(F.radians("box.lat")))
    by_far_edge = Window.partitionBy("probe_id").orderBy("far").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumns({"near": centre - half, "far": centre + half}).withColumn("held", F.sum("sure").over(by_far_edge))
    reach = F.min(F.when(F.col("held") >= k, F.col("far"))).over(Window.partitionBy("probe_id"))
    # Distances are compared in whole metres, so one metre more may still be a tie.
    return found.withColumn("reach", reach).where(F.col("reach").isNull() | (F.col("near") <= F.col("reach") + 1))


def nearest(spark: SparkSession, probes: DataFrame, pings: DataFrame, k: int, max_age: str = "1 hour") -> DataFrame:
    """The ``k`` vehicles closest to each probe (probe_id, requested_at, lat, lon) when it was requested.

    Vehicles are ranked by distance in whole metres, then agency and vehicle
    id. Pings need published_at; those observed over ``max_age`` before the
    request, or not before it, don't count.
    """
    asked = F.unix_micros("requested_at")
    points = geohash.with_cell12(probes, "lat", "lon", "cell12").where(F.col("cell12").isNotNull()).select(
        "probe_id", "lat", wrap_lon(F.col("lon")).alias("lon"), asked.alias("asked"), F.floor(asked / MINUTE_US).alias("minute"))
    placed = by_minute(standing(geohash.with_cell12(pings, "lat", "lon", "cell12"), max_age)).join(
        points.select("minute").distinct(), "minute", "left_semi")
    placed = stored(spark, placed.select("minute", "since", "until", *VEHICLE, "msg_id", "lat", "lon", "cell12"), "standing")
    counts = stored(spark, geohash.with_bounds(cell_counts(placed), "cell", "box"), "cell-counts")

    found = points.withColumn("parent", F.lit(""))
    for length in range(1, FINEST + 1):
        cells = counts.where(F.length("cell") == length).withColumn("parent", F.substring("cell", 1, length - 1))
        found = _within_reach(found.join(cells, ["minute", "parent"]), k).select(*points.columns, F.col("cell").alias("parent"))
    places = placed.select("minute", "since", "until", *VEHICLE, "msg_id", F.col("lat").alias("vlat"), F.col("lon").alias("vlon"),
                           F.substring("cell12", 1, FINEST).alias("parent"))
    near = found.join(places, ["minute", "parent"]).where((F.col("since") <= F.col("asked")) & (F.col("asked") < F.col("until")))
    metres = F.round(great_circle_m(F.col("lat"), F.col("lon"), F.col("vlat"), F.col("vlon"))).cast("bigint")
    order = Window.partitionBy("probe_id").orderBy("distance_m", *VEHICLE)
    return (near.select("probe_id", *VEHICLE, "msg_id", metres.alias("distance_m")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("probe_id", "rank", *VEHICLE, "msg_id", "distance_m"))
