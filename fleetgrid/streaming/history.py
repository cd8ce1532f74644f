"""The feed from end to end, and the archive of its topic.

Polled snapshots are published as records of a topic, and the topic is
ingested into the location history. Each of the two jobs is a stream with its
own checkpoint. Files of the topic count only once the publisher has committed
them, so either job can stop at any point and go on later without losing or
repeating a record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.session import prepare, scratch_path
from fleetgrid.sources import snapshots as snap
from fleetgrid.sources.broker import RECORD_SCHEMA, messages_from_records, record
from fleetgrid.sources.catalog import read_table
from fleetgrid.sources.tables import read_locations
from fleetgrid.streaming.ingest import LOCATION_COLUMNS, start_ingest

POSITIONS = "positions"
REJECTED = "positions-rejected"
SNAPSHOT_SCHEMA = "snapshot_id bigint, agency string, fetched_at timestamp, http_status int, xml string"


def snapshot_records(snapshots: DataFrame, polled: DataFrame) -> DataFrame:
    """A record of the positions topic for each vehicle, and one of the rejects topic for all that can't be published."""
    found = snap.publishing_outcomes(snapshots, polled)
    rejected = F.col("reason").isNotNull()
    value = F.when(rejected, F.to_json(F.struct("snapshot_id", "pos", "reason"))).otherwise(snap.to_wire_json(found))
    # A body of 2 GB has fewer than 2^28 elements, so offsets never meet; 0 is the snapshot itself.
    offset = F.shiftleft("snapshot_id", 28).bitwiseOR(F.coalesce(F.col("pos") + 1, F.lit(0)).cast("long"))
    return found.select(record(F.when(rejected, REJECTED).otherwise(POSITIONS), value, F.lit(0), offset, F.col("observed_at")))


def publish_once(spark: SparkSession, snapshots_path: str, polled: DataFrame, topics: str, checkpoint: str) -> None:
    """Publish every snapshot stored since the last run."""
    stored = spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(snapshots_path)
    (snapshot_records(stored, polled).writeStream.format("parquet").partitionBy("topic").option("path", topics)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def topic_records(spark: SparkSession, topics: str, topic: str = POSITIONS) -> DataFrame:
    """Stream a topic's records from the earliest one."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(topics).where(F.col("topic") == topic)


def snapshots_to_location_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the stored snapshots, ingest the topic, and return the location history.

    With the same ``out_dir``, a further call goes on where the last one ended.
    Unreadable snapshots and vehicles are records of the ``positions-rejected``
    topic, ``tables.read_rejected`` lists unreadable messages, each with a reason.
    """
    prepare(spark)
    base = out_dir or scratch_path(spark, "history")
    topics, table, publisher, ingest = (os.path.join(base, name) for name in ("topics", "locations", "publisher", "ingest"))
    polled = read_table(spark, data_dir, "agencies").where("polled").select("agency_tag").distinct()
    # As a pattern, the path may name a single file or a folder of part files.
    publish_once(spark, os.path.join(data_dir, "feed_snapshots.parque[t]"), polled, topics, publisher)
    start_ingest(messages_from_records(topic_records(spark, topics)), table, ingest, trigger=None).awaitTermination()
    return read_locations(spark, table).select(*LOCATION_COLUMNS)


def archive_topic(records: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Append all new records of a topic to the message table at ``table_path``, by day; returns the table.

    Every record is kept as it is, whatever it holds. ``missing_offsets`` tells
    which ones the topic had already dropped.
    """
    spark = prepare(records.sparkSession)
    rows = messages_from_records(records).withColumn("day", F.to_date("published_at"))
    (rows.writeStream.format("parquet").partitionBy("day").option("path", table_path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(rows.schema).parquet(table_path)
