"""Readers that turn the stored feed into pings.

``feed_messages`` holds one row per message on the position topic:
msg_id, topic_partition, topic_offset, published_at and the JSON ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.session import prepare
from fleetgrid.sources import messages
from fleetgrid.sources.catalog import read_table
from fleetgrid.sources.tables import read_locations


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def read_pings(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Typed pings from the stored messages, keeping the named message columns.

    ``extra`` may name published_at, topic_partition or topic_offset.
    """
    raw = read_messages(spark, data_dir).select("msg_id", "value", *extra)
    return messages.pings(raw)


def read_pings_between(spark: SparkSession, data_dir: str, start: Column, end: Column, include_end: bool = False,
                       locations_path: str | None = None) -> DataFrame:
    """Pings observed in [start, end), or [start, end] with ``include_end``.

    With ``locations_path`` they come from the location table that the ingest
    stores there, and days outside the range are not read. Without it, every
    stored message is parsed.
    """
    t = F.col("observed_at")
    if locations_path:
        days = F.col("day").between(F.to_date(start), F.to_date(end))
        found = read_locations(prepare(spark), locations_path).where(days)
    else:
        found = read_pings(spark, data_dir)
    return found.where((t >= start) & ((t <= end) if include_end else (t < end)))
