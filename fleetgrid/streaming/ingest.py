"""Stream ingest: validate messages, tag pings with cells, store the location history.

One query parses each message once and writes every outcome to the location
table, which is partitioned by UTC day. Rejected messages have no day, so they
lie in a partition of their own with the reason. The file sink commits each
micro-batch through its log: a replayed batch is never stored twice, and
readers see a batch's pings and rejects together or not at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgrid.functions import geohash
from fleetgrid.session import prepare, scratch_path
from fleetgrid.sources import messages
from fleetgrid.sources.tables import read_locations
from fleetgrid.streaming.source import data_dir_stream, message_stream

LOCATION_COLUMNS = ("msg_id", "agency", "vehicle_id", "route_tag", "direction_tag", "lat", "lon", "loc",
                    "heading", "geohash5", "geohash6", "geohash7", "geohash8", "observed_at", "day")


def location_records(pings: DataFrame, *more: str) -> DataFrame:
    """Stored location rows: point as [lat, lon], cells of lengths 5-8, UTC day; then the columns ``more``."""
    p = geohash.with_cell12(pings, "lat", "lon", "__fg_c12")
    return p.select(
        "msg_id", "agency", "vehicle_id", "route_tag", "direction_tag", "lat", "lon",
        F.struct(F.lit("Point").alias("type"), F.array("lat", "lon").alias("coordinates")).alias("loc"),
        "heading", *[geohash.prefix(F.col("__fg_c12"), n).alias(f"geohash{n}") for n in (5, 6, 7, 8)],
        "observed_at", F.to_date("observed_at").alias("day"), *more)


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Start the ingest. ``trigger=None`` processes what is there and stops."""
    rows = location_records(messages.with_parsed(stream.select("msg_id", "value")), "reason")
    rows = rows.withColumn("day", F.when(F.col("reason").isNull(), F.col("day")))
    writer = (rows.writeStream.format("parquet").partitionBy("day").option("path", table_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run_ingest_once(spark: SparkSession, source_folder: str, table_path: str, checkpoint: str,
                    glob: str = "*.parquet") -> None:
    """Process every message file now in ``source_folder`` and stop (resumable)."""
    start_ingest(message_stream(spark, source_folder, glob), table_path, checkpoint, trigger=None).awaitTermination()


def message_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the stored messages as a stream and return the locations it wrote."""
    prepare(spark)
    base = out_dir or scratch_path(spark, "ingest")
    table, checkpoint = (os.path.join(base, n) for n in ("locations", "checkpoint"))
    start_ingest(data_dir_stream(spark, data_dir), table, checkpoint, trigger=None).awaitTermination()
    return read_locations(spark, table).select(*LOCATION_COLUMNS)
