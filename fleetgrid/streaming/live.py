"""The live position feed: a second, independent subscriber of the topic.

It has its own checkpoint and starts from the earliest message when it has
none. A client that only wants new positions connects instead at the latest
message of every partition; its place is kept with the connection, so a
restarted query goes on from there, while a new connection starts afresh.

Each micro-batch numbers its qualifying messages in topic order after those
already sent (a distributed running count, not one task) and writes them under
its batch id, overwritten if the batch is replayed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgrid.operators.common import ts_literal
from fleetgrid.operators.ordered import running_sum
from fleetgrid.plans.position_jobs import live_feed_rows
from fleetgrid.session import prepare, scratch_path
from fleetgrid.sources import messages
from fleetgrid.sources.feed import read_messages
from fleetgrid.streaming.source import data_dir_stream

FEED_SCHEMA = ("msg_id bigint, feed_no bigint, agency string, vehicle_id string, lat double, lon double, "
               "label string")


def topic_order_key():
    """A number that grows with (topic_partition, topic_offset), for bucketing only."""
    return F.col("topic_partition").cast("double") * F.lit(1e15) + F.col("topic_offset").cast("double")


def number_feed(rows: DataFrame, already_sent: int) -> DataFrame:
    """feed_no = already_sent + 1-based rank in (topic_partition, topic_offset) order."""
    numbered = running_sum(rows, ["topic_partition", "topic_offset", "msg_id"], F.lit(1).cast("bigint"),
                           "rank", topic_order_key())
    return numbered.select("msg_id", (F.col("rank") + F.lit(already_sent)).alias("feed_no"),
                           "agency", "vehicle_id", "lat", "lon", "label")


def start_live_feed(spark: SparkSession, stream: DataFrame, feed_path: str, checkpoint: str,
                    trigger: str | None = "1 second") -> StreamingQuery:
    sent = {"n": None}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(feed_path, f"batch_id={batch_id}")
        if sent["n"] is None:
            sent["n"] = _already_sent(spark, feed_path, below=batch_id)
        rows = live_feed_rows(messages.with_parsed(batch)).persist()  # numbering reads them several times
        number_feed(rows, sent["n"]).write.mode("overwrite").parquet(target)
        sent["n"] += rows.count()
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def _already_sent(spark: SparkSession, feed_path: str, below: int) -> int:
    """Messages numbered by batches before ``below`` (after a restart)."""
    try:
        feed = read_feed(spark, feed_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return 0
    value = feed.where(F.col("batch_id") < below).agg(F.max("feed_no")).first()[0]
    return int(value or 0)


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    return (spark.read.schema(FEED_SCHEMA + ", batch_id bigint").option("basePath", feed_path)
            .parquet(feed_path))


def live_position_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the live feed subscriber over the stored messages; return every row it sent."""
    prepare(spark)
    base = out_dir or scratch_path(spark, "live-feed")
    path, checkpoint = os.path.join(base, "feed"), os.path.join(base, "checkpoint")
    start_live_feed(spark, data_dir_stream(spark, data_dir), path, checkpoint, trigger=None).awaitTermination()
    return read_feed(spark, path).drop("batch_id")


def latest_offsets(held: DataFrame) -> DataFrame:
    """The last offset of each partition of the messages that the topic holds now."""
    return held.groupBy("topic_partition").agg(F.max("topic_offset").alias("last_offset"))


def connect_at_latest(spark: SparkSession, stream: DataFrame, held: DataFrame, connection: str,
                      trigger: str | None = "1 second") -> StreamingQuery:
    """Serve a client from the messages after those ``held`` by the topic when it connects.

    ``connection`` is a new folder for each connection. It keeps the offsets
    found first, and the query reads them from there when it is started again.
    """
    start = os.path.join(connection, "start")
    try:
        seen = spark.read.schema("topic_partition int, last_offset bigint").parquet(start)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        latest_offsets(held).write.parquet(start)
        seen = spark.read.schema("topic_partition int, last_offset bigint").parquet(start)
    # One row per partition of the topic, a number fixed by the broker's settings.
    new = (stream.join(F.broadcast(seen), "topic_partition", "left")
           .where(F.col("last_offset").isNull() | (F.col("topic_offset") > F.col("last_offset"))).drop("last_offset"))
    return start_live_feed(spark, new, os.path.join(connection, "feed"), os.path.join(connection, "checkpoint"), trigger)


def live_feed_from_latest(spark: SparkSession, data_dir: str, connected_at: str = "2026-03-03 12:00:00",
                          out_dir: str | None = None) -> DataFrame:
    """What a client that connects at ``connected_at`` is sent of the stored messages."""
    prepare(spark)
    connection = out_dir or scratch_path(spark, "connection")
    held = read_messages(spark, data_dir).where(F.col("published_at") < ts_literal(connected_at))
    connect_at_latest(spark, data_dir_stream(spark, data_dir), held, connection, trigger=None).awaitTermination()
    return read_feed(spark, os.path.join(connection, "feed")).drop("batch_id")
