"""How vehicles move: traffic speed, and how regularly a route is served.

Each ping is compared with the one before it from the same vehicle, by
observation time and then message id. ``ordered.earlier_max`` finds that ping
hour by hour, so a vehicle that sends a large share of all messages is
never ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions import geohash
from fleetgrid.functions import grid_sql as gsql
from fleetgrid.functions.distance import EARTH_RADIUS_M, great_circle_m
from fleetgrid.operators.common import distinct_vehicles, hour_of
from fleetgrid.operators.ordered import earlier_max
from fleetgrid.plans.density_jobs import PINGS12_SQL_CTE
from fleetgrid.sources.feed import read_pings

ORDER = ("observed_at", "msg_id")


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def with_previous(rows: DataFrame, group: list[str], fields: list[str]) -> DataFrame:
    """The ``group``, observed_at, msg_id and ``fields`` of each row, and as ``previous`` those of the row before in its group.

    ``previous`` is NULL for the first row of a group.
    """
    value = "__fg_row"
    packed = rows.select(*group, F.struct(*ORDER, *fields).alias(value))
    order = [f"{value}.{c}" for c in ORDER]
    found = earlier_max(packed, group, F.date_trunc("hour", order[0]), order, value, "previous")
    return found.select(*group, f"{value}.*", "previous")


def vehicle_steps(spark: SparkSession, data_dir: str, cell_len: int, *fields: str) -> DataFrame:
    """Pings of named vehicles with their ``cell`` and the ``previous`` ping of the vehicle."""
    pings = geohash.with_cell12(read_pings(spark, data_dir).where(F.col("vehicle_id").isNotNull()), "lat", "lon", "cell12")
    pings = pings.select("agency", "vehicle_id", *ORDER, *fields, geohash.prefix(F.col("cell12"), cell_len).alias("cell"))
    return with_previous(pings, ["agency", "vehicle_id"], [*fields, "cell"])


def traffic_speed_map(spark: SparkSession, data_dir: str, max_gap: str = "10 minutes", cell_len: int = 6) -> DataFrame:
    """Average speed per UTC hour and cell, from the legs between successive pings of a vehicle.

    A leg counts where and when it begins. Pings of the same moment, such as
    re-published copies, and pings further apart than ``max_gap`` form no leg.
    """
    steps = vehicle_steps(spark, data_dir, cell_len, "lat", "lon")
    start = F.col("previous")
    legs = steps.where((F.col("observed_at") > start["observed_at"])
                       & (F.col("observed_at") <= start["observed_at"] + F.expr(f"INTERVAL {max_gap}")))
    legs = legs.select("agency", "vehicle_id", hour_of(start["observed_at"]).alias("hour"), start["cell"].alias("cell"),
                       great_circle_m(start["lat"], start["lon"], F.col("lat"), F.col("lon")).alias("metres"),
                       _seconds(F.col("observed_at"), start["observed_at"]).alias("seconds"))
    return legs.groupBy("hour", "cell").agg(
        F.count(F.lit(1)).alias("legs"), distinct_vehicles(F.col("agency"), F.col("vehicle_id")).alias("vehicles"),
        (F.sum("metres") / F.sum("seconds") * F.lit(3.6)).alias("speed_kmh"))


def route_headways(spark: SparkSession, data_dir: str, cell_len: int = 7) -> DataFrame:
    """Time between successive vehicles of a route and direction at the same place, per UTC hour.

    A vehicle arrives with its first ping and whenever its cell, route or
    direction changes. ``mean_wait_s`` is how long riders wait on average if
    they come at random: long gaps catch more of them than short ones.
    """
    steps = vehicle_steps(spark, data_dir, cell_len, "route_tag", "direction_tag")
    same = [F.col(c).eqNullSafe(F.col("previous")[c]) for c in ("cell", "route_tag", "direction_tag")]
    arrived = F.col("previous").isNull() | ~(same[0] & same[1] & same[2])
    place = ["agency", "route_tag", "direction_tag", "cell"]
    arrivals = steps.where(arrived & F.col("route_tag").isNotNull() & F.col("direction_tag").isNotNull()).select(*place, *ORDER)
    gaps = with_previous(arrivals, place, []).where(F.col("previous").isNotNull())
    gaps = gaps.withColumn("gap", _seconds(F.col("observed_at"), F.col("previous.observed_at")))
    return gaps.groupBy("agency", "route_tag", "direction_tag", hour_of(F.col("observed_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("headways"), F.avg("gap").alias("mean_headway_s"),
        F.try_divide(F.sum(F.col("gap") * F.col("gap")), 2 * F.sum("gap")).alias("mean_wait_s"))


# DuckDB statements of these jobs, used as independent checks in tests.
TRAFFIC_SPEED_MAP_SQL = f"""
WITH {PINGS12_SQL_CTE}, o AS (
  SELECT agency, vehicle_id, lat, lon, observed_at, substr(cell12, 1, 6) AS cell,
         lead(observed_at) OVER w AS t2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
  FROM pings12 WHERE vehicle_id IS NOT NULL
  WINDOW w AS (PARTITION BY agency, vehicle_id ORDER BY observed_at, msg_id)
), legs AS (
  SELECT *, (epoch_us(t2) - epoch_us(observed_at)) / 1e6 AS seconds, {gsql.great_circle_m('lat', 'lon', 'lat2', 'lon2', EARTH_RADIUS_M)} AS metres
  FROM o WHERE t2 > observed_at AND t2 <= observed_at + INTERVAL 10 MINUTE
)
SELECT date_trunc('hour', observed_at) AS hour, cell, count(*) AS legs, count(DISTINCT (agency, vehicle_id)) AS vehicles,
       sum(metres) / sum(seconds) * 3.6 AS speed_kmh
FROM legs GROUP BY 1, 2
"""

ROUTE_HEADWAYS_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS (
  SELECT agency, vehicle_id, route_tag, direction_tag, observed_at, msg_id, substr(cell12, 1, 7) AS cell
  FROM pings12 WHERE vehicle_id IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w = 1 OR lag(cell) OVER w IS DISTINCT FROM cell OR lag(route_tag) OVER w IS DISTINCT FROM route_tag
         OR lag(direction_tag) OVER w IS DISTINCT FROM direction_tag AS arrived
  FROM c WINDOW w AS (PARTITION BY agency, vehicle_id ORDER BY observed_at, msg_id)
), g AS (
  SELECT *, (epoch_us(observed_at) - epoch_us(lag(observed_at) OVER (
           PARTITION BY agency, route_tag, direction_tag, cell ORDER BY observed_at, msg_id))) / 1e6 AS gap
  FROM o WHERE arrived AND route_tag IS NOT NULL AND direction_tag IS NOT NULL
)
SELECT agency, route_tag, direction_tag, date_trunc('hour', observed_at) AS hour, count(*) AS headways,
       avg(gap) AS mean_headway_s, CASE WHEN sum(gap) > 0 THEN sum(gap * gap) / (2 * sum(gap)) END AS mean_wait_s
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2, 3, 4
"""
