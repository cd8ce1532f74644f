"""Streaming jobs: results equal the batch results, also across restarts."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from fleetgrid.operators.density import DENSITY_COLUMNS
from fleetgrid.plans import feed_jobs
from fleetgrid.sources import tables
from fleetgrid.streaming import ingest, latest


def _grow(spark, data_dir, src, parts):
    """Cut the stored messages into ``parts`` in topic order; yield after appending each."""
    m = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    n = m.count()
    step = n // parts + 1
    ranked = m.withColumn("k", F.floor(F.col("topic_offset") / F.lit(step)))
    for k in range(parts):
        ranked.where(F.col("k") == k).drop("k").coalesce(1).write.mode("append").parquet(src)
        yield k


def test_ingest_equals_batch_and_survives_restarts(spark, tiny, scratch):
    once = ingest.message_stream_ingest(spark, tiny, os.path.join(scratch, "once"))
    pings = feed_jobs.pings_from_messages(spark, tiny)
    assert once.count() == pings.count()
    assert once.select("msg_id").distinct().count() == once.count()
    row = once.where("geohash8 is not null").first()
    assert row.geohash8.startswith(row.geohash7) and row.loc.coordinates == [row.lat, row.lon]
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "t", "c"))
    for _ in _grow(spark, tiny, src, 3):
        ingest.run_ingest_once(spark, src, table, ckpt)
    again = ingest.read_locations(spark, table)
    assert again.count() == pings.count()
    assert again.exceptAll(once.select(*again.columns)).count() == 0
    rejected, want = tables.read_rejected(spark, table), feed_jobs.message_quarantine(spark, tiny).select("msg_id", "reason")
    assert rejected.count() == want.count() > 0
    assert rejected.exceptAll(want).isEmpty()
