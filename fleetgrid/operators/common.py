"""Small shared expressions: hours, distinct vehicles, time parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def hour_of(ts: Column) -> Column:
    """The UTC hour a timestamp falls in (session time zone is UTC)."""
    return F.date_trunc("hour", ts)


def in_hours(pings: DataFrame, hours: DataFrame) -> DataFrame:
    """The ``pings`` observed in one of the UTC hours that hold a time of ``hours`` (hour).

    The distinct hours are broadcast: a year has 8,784 at most, however many
    rows ask for them.
    """
    asked = hours.select(hour_of(F.col("hour")).alias("asked")).distinct()
    return pings.join(F.broadcast(asked), hour_of(pings["observed_at"]) == asked["asked"], "left_semi")


def vehicle_key(agency: Column, vehicle_id: Column) -> Column:
    """A (agency, vehicle_id) pair for distinct counts; NULL when the id is NULL.

    A NULL agency is a group of its own, so the pair is a struct (never NULL
    itself) rather than two separate columns that count_distinct would skip.
    """
    return F.when(vehicle_id.isNotNull(), F.struct(agency.alias("a"), vehicle_id.alias("v")))


def distinct_vehicles(agency: Column, vehicle_id: Column) -> Column:
    """Exact number of distinct non-null (agency, vehicle_id) pairs."""
    return F.count_distinct(vehicle_key(agency, vehicle_id))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")
