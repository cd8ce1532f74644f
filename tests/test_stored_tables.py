"""Jobs that write tables others read: published snapshots, stored locations and the clustered history."""

from __future__ import annotations

import glob
import math
import os
import re
from collections import Counter
from xml.etree import ElementTree

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetgrid.plans import density_jobs, feed_jobs
from fleetgrid.sources.tables import discard, stored
from fleetgrid.streaming import ingest

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def usable_vehicles(data_dir: str) -> dict[tuple[int, int], tuple]:
    """(snapshot_id, pos) to fetch time, latitude and longitude, read with another XML parser."""
    polled = set(pd.read_parquet(f"{data_dir}/agencies.parquet").query("polled")["agency_tag"])
    found = {}
    for s in pd.read_parquet(f"{data_dir}/feed_snapshots.parquet").itertuples():
        try:
            vehicles = ElementTree.fromstring(s.xml).findall("vehicle") if s.agency in polled and s.xml else []
        except ElementTree.ParseError:
            continue
        for pos, v in enumerate(vehicles):
            numbers = [v.get(k, "") for k in ("lat", "lon", "heading")]
            if (all(NUMBER.fullmatch(x) and math.isfinite(float(x)) for x in numbers)
                    and re.fullmatch(r"[+-]?\d+", v.get("secsSinceReport", ""))):
                found[s.snapshot_id, pos] = (s.fetched_at, float(numbers[0]), float(numbers[1]))
    return found


def test_range_jobs_read_stored_days_only(spark, tiny, scratch):
    ingest.message_stream_ingest(spark, tiny, scratch)
    path = os.path.join(scratch, "locations")
    for job in (feed_jobs.time_range_filter, feed_jobs.previous_hour_slice, density_jobs.multi_length_density,
                density_jobs.hourly_density_job):
        from_messages, from_table = (sorted(map(str, job(spark, tiny, locations_path=p).collect())) for p in (None, path))
        assert from_table and from_messages == from_table
    plan = feed_jobs.time_range_filter(spark, tiny, locations_path=path)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day", plan)


def test_discarded_table_leaves_no_files(spark):
    table = stored(spark, spark.range(5), "kept-briefly")
    folder = table.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    assert table.count() == 5 and os.path.isdir(folder)
    discard(table)
    assert not os.path.exists(folder)
