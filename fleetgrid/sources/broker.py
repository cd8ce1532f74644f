"""Records of a message broker, in the columns that Spark's Kafka source delivers.

A record has a topic, key, value, partition, offset and timestamp. Topics kept
in files have the same columns, one folder for each topic, so a job that reads
them works unchanged on ``spark.readStream.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.operators.ordered import earlier_max

RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp, topic string"
OFFSET_BITS = 48
OFFSETS_AT_ONCE = 1_000_000


def record(topic: Column, value: Column, partition: Column, offset: Column, timestamp: Column) -> list[Column]:
    """The columns of an unkeyed record whose value is text."""
    return [F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), partition.alias("partition"),
            offset.alias("offset"), timestamp.alias("timestamp"), topic.alias("topic")]


def messages_from_records(records: DataFrame) -> DataFrame:
    """Broker records as rows of the message table.

    ``msg_id`` follows from partition and offset alone, so reading a record
    again gives the same id. No two are equal among 32,768 partitions of 2^48
    records, and a single partition 0 may use all 63 bits.
    """
    msg_id = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS).bitwiseXOR(F.col("offset"))
    return records.select(msg_id.alias("msg_id"), F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                          F.col("timestamp").alias("published_at"), F.col("value").cast("string").alias("value"))


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Ranges of offsets between archived messages, or before the first, that the topic no longer held.

    Returns topic_partition, first_offset and last_offset, both included. A
    partition is ordered a million offsets at a time.
    """
    offsets = messages.select("topic_partition", "topic_offset")
    chunk = F.floor(F.col("topic_offset") / OFFSETS_AT_ONCE)
    known = earlier_max(offsets, ["topic_partition"], chunk, ["topic_offset"], "topic_offset", "before")
    first = F.coalesce(F.col("before") + 1, F.lit(0).cast("long"))
    return known.where(F.col("topic_offset") > first).select(
        "topic_partition", first.alias("first_offset"), (F.col("topic_offset") - 1).alias("last_offset"))
