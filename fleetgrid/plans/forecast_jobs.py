"""Forecast of the hourly density map.

A cell's pings follow the daily rhythm of its region, some more than others: a
shopping street falls silent at night, a depot hardly changes. So each cell has
two figures, its mean pings an hour and how strongly it follows the rhythm.
The second is fitted by least squares and drawn towards 1 where there are few
pings, as their rise and fall is mostly chance. Regions with few pings are
drawn towards the rhythm of the whole feed in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions import geohash
from fleetgrid.operators.common import ts_literal
from fleetgrid.sources.feed import read_pings
from fleetgrid.sources.tables import stored

REGION_LEN = 2  # At most 1,024 regions, so their rhythms can be broadcast.
# Pings that count as much as the data in a region's rhythm, and the same for the strength of a cell's.
REGION_PRIOR = 300.0
CELL_PRIOR = 5.0
DAY = range(24)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _per_slot(count: Column) -> Column:
    """The sums of ``count`` in each of the 24 hours of a day, as an array."""
    return F.array(*[F.coalesce(F.sum(F.when(F.col("slot") == h, count)), F.lit(0)).cast("double") for h in DAY])


def density_forecast(spark: SparkSession, data_dir: str, cut: str = "2026-03-04 00:00:00", days: int = 28,
                     cell_len: int = 6) -> DataFrame:
    """Expected pings per cell in each of the 24 hours from ``cut`` on.

    Only pings observed and published before ``cut`` are used, and rates only
    come from the last ``days`` days. Hours in which the whole feed was silent
    are left out of the averages, as an outage doesn't mean quiet streets.
    """
    known = read_pings(spark, data_dir, "published_at").where(
        (F.col("observed_at") < ts_literal(cut)) & (F.col("published_at") < ts_literal(cut)))
    hours_ago = F.floor((F.unix_micros(ts_literal(cut)) - 1 - F.unix_micros("observed_at")) / F.lit(3_600_000_000)) + 1
    cells = geohash.with_cell12(known, "lat", "lon", "cell12").groupBy(
        geohash.prefix(F.col("cell12"), cell_len).alias("cell"), hours_ago.alias("hours_ago")).agg(F.count(F.lit(1)).alias("n"))
    cells = stored(spark, cells.withColumn("slot", F.pmod(-F.col("hours_ago"), F.lit(24))), "known-density")
    recent = F.col("hours_ago") <= days * 24

    # How often each hour of the day was seen: at most one row per hour of the last ``days`` days.
    seen = [0] * 24
    for row in cells.where(recent).select("hours_ago", "slot").distinct().collect():
        seen[row["slot"]] += 1
    times = F.array(*[F.lit(float(max(n, 1))) for n in seen])
    weight = F.lit(max(sum(seen) / 24, 1.0))

    def hourly(df: DataFrame, *keys: str) -> DataFrame:
        """``rate``: mean pings in each hour of the day, and ``mean``, that of the whole day."""
        sums = df.groupBy(*keys).agg(_per_slot(F.when(recent, F.col("n"))).alias("sums"))
        rates = sums.withColumn("rate", F.zip_with("sums", times, lambda n, t: n / t)).drop("sums")
        return rates.withColumn("mean", _total(F.col("rate")) / 24)

    # The rhythm of the whole feed, 24 numbers. Without recent pings there is none, and all hours are alike.
    rate, mean = hourly(cells).select("rate", "mean").first()
    world = F.array(*[F.lit(r / mean if mean else 1.0) for r in rate])
    regions = hourly(cells.withColumn("region", F.substring("cell", 1, REGION_LEN)), "region")
    # Relative to the mean of the day, so that 0 is an average hour.
    rhythm = F.zip_with("rate", world, lambda r, w: (r * weight * 24 + w * REGION_PRIOR)
                        / (F.col("mean") * weight * 24 + REGION_PRIOR) - 1)
    regions = regions.select("region", rhythm.alias("rhythm"))

    found = hourly(cells, "cell").withColumn("region", F.substring("cell", 1, REGION_LEN)).join(F.broadcast(regions), "region")
    follows = _total(F.zip_with("rate", "rhythm", lambda r, p: (r - F.col("mean")) * p))
    varies = _total(F.transform("rhythm", lambda p: p * p))
    found = found.withColumn("strength", (follows * weight + CELL_PRIOR) / (F.col("mean") * varies * weight + CELL_PRIOR))
    expected = F.transform("rhythm", lambda p: F.greatest(F.col("mean") * (1 + F.col("strength") * p), F.lit(0.0)))
    hour = ts_literal(cut) + F.make_dt_interval(hours=F.col("slot"))
    return found.select("cell", F.posexplode(expected).alias("slot", "expected_pings")).select("cell", hour.alias("hour"), "expected_pings")
