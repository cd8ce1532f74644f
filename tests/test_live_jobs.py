"""Streams that keep state: alerts, feeds of new positions, and the map of the fleet now."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from fleetgrid.streaming import live


def grown(spark, data_dir, folder, parts):
    """Append the stored messages to ``folder`` in ``parts``, each partition in order; yield after each."""
    table = spark.read.parquet(f"{data_dir}/feed_messages.parquet").toPandas().sort_values(["topic_offset", "topic_partition"])
    step = len(table) // parts + 1
    schema = spark.read.parquet(f"{data_dir}/feed_messages.parquet").schema
    for at in range(0, len(table), step):
        spark.createDataFrame(table.iloc[at:at + step], schema).coalesce(1).write.mode("append").parquet(folder)
        yield


def test_a_new_client_gets_new_messages_only(spark, tiny, scratch):
    at = "2026-03-03 12:00:00"
    everything = live.live_position_feed(spark, tiny).toPandas()
    table = spark.read.parquet(f"{tiny}/feed_messages.parquet")
    later = table.where(F.col("published_at") >= F.lit(at).cast("timestamp")).toPandas()
    got = live.live_feed_from_latest(spark, tiny, at).toPandas()
    assert set(got["msg_id"]) == set(everything["msg_id"]) & set(later["msg_id"]) and len(got)
    order = got.merge(later, on="msg_id").sort_values(["topic_partition", "topic_offset"])
    assert list(order["feed_no"]) == list(range(1, len(got) + 1))
