"""A heat map of the fleet as it stands now, each vehicle counted once.

The stream keeps every vehicle's latest place. After each micro-batch the map
is counted anew from these, one row per vehicle, so a vehicle that moved leaves
its old cell and one that fell silent leaves the map. Each map is written under
its batch's number, and readers take the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgrid.functions import geohash
from fleetgrid.operators.density import with_centres
from fleetgrid.session import prepare, scratch_path
from fleetgrid.sources import messages
from fleetgrid.streaming import vehicle_state
from fleetgrid.streaming.source import data_dir_stream

STATE = "struct<observed_at:timestamp,msg_id:bigint,cell:string>"
MAP_SCHEMA = "cell string, lat double, lon double, vehicles bigint"


def active_cells(states: DataFrame, active_for: str = "1 hour") -> DataFrame:
    """Vehicles per cell among those seen within ``active_for`` of the newest ping."""
    now = states.agg(F.max("state.observed_at")).first()[0]
    active = F.col("state.observed_at") > F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {active_for}")
    # The newest ping may come from an unnamed vehicle, which sets the clock but has no place on the map.
    standing = states.where(active & F.col("vehicle_id").isNotNull())
    return with_centres(standing.groupBy(F.col("state.cell").alias("cell")).agg(F.count(F.lit(1)).alias("vehicles"))).select(
        "cell", "lat", "lon", "vehicles")


def start_fleet_map(spark: SparkSession, stream: DataFrame, path: str, active_for: str = "1 hour", cell_len: int = 7,
                    trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep the map in ``path`` up to date; ``trigger=None`` processes what is there and stops."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        states = os.path.join(path, "vehicles")
        pings = geohash.with_cell12(messages.pings(batch.select("msg_id", "value")), "lat", "lon", "cell12")
        latest = pings.select("agency", "vehicle_id", F.struct(
            "observed_at", "msg_id", geohash.prefix(F.col("cell12"), cell_len).alias("cell")).alias("state"))
        vehicle_state.store_changes(spark, latest, states, batch_id)
        everyone = vehicle_state.state_before(spark, states, batch_id + 1, STATE)
        active_cells(everyone, active_for).write.mode("overwrite").parquet(os.path.join(path, "map", f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(path, "checkpoint"))
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def read_fleet_map(spark: SparkSession, path: str) -> DataFrame:
    """The map after the last micro-batch."""
    last = vehicle_state.last_batch(spark, os.path.join(path, "vehicles"))
    return spark.read.schema(MAP_SCHEMA).parquet(os.path.join(path, "map", f"batch_id={last}"))


def live_vehicle_density(spark: SparkSession, data_dir: str, active_for: str = "1 hour", out_dir: str | None = None) -> DataFrame:
    """Run the map over the stored messages as a stream; return it as it stands at their end."""
    prepare(spark)
    path = out_dir or scratch_path(spark, "fleet-map")
    start_fleet_map(spark, data_dir_stream(spark, data_dir), path, active_for, trigger=None).awaitTermination()
    return read_fleet_map(spark, path)
