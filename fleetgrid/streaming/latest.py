"""Streaming latest position per vehicle.

The state holds one entry per (agency, vehicle_id) ever seen: the max of
struct(observed_at, msg_id, lat, lon), so a late message never replaces a
newer position. In update mode each micro-batch emits the vehicles whose
entry changed; the batch is written under its own batch id (overwritten if
replayed), and the current map is each vehicle's row from its latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgrid.operators import positions
from fleetgrid.session import prepare, scratch_path
from fleetgrid.sources import messages
from fleetgrid.streaming.source import data_dir_stream

UPDATES_SCHEMA = ("agency string, vehicle_id string, lat double, lon double, observed_at timestamp, "
                  "msg_id bigint, batch_id bigint")


def latest_updates(stream: DataFrame) -> DataFrame:
    pings = messages.pings(stream.select("msg_id", "value"))
    return positions.latest(pings)


def start_latest(stream: DataFrame, updates_path: str, checkpoint: str,
                 trigger: str | None = "5 seconds") -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(updates_path, f"batch_id={batch_id}")))

    writer = (latest_updates(stream).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def current_positions(spark: SparkSession, updates_path: str) -> DataFrame:
    """The live map: each vehicle's row from the latest batch that changed it."""
    u = spark.read.schema(UPDATES_SCHEMA).option("basePath", updates_path).parquet(updates_path)
    g = u.groupBy("agency", "vehicle_id").agg(F.max_by(F.struct("lat", "lon", "observed_at", "msg_id"),
                                                       "batch_id").alias("s"))
    return g.select("agency", "vehicle_id", "s.lat", "s.lon", "s.observed_at", "s.msg_id")


def stream_latest_position(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming latest-position job over the stored messages; return the final map."""
    prepare(spark)
    base = out_dir or scratch_path(spark, "stream-latest")
    path, checkpoint = os.path.join(base, "updates"), os.path.join(base, "checkpoint")
    start_latest(data_dir_stream(spark, data_dir), path, checkpoint, trigger=None).awaitTermination()
    return current_positions(spark, path)
