"""Busy zones compared with a flood fill, also across the antimeridian, and nearest vehicles far away."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetgrid.functions import geohash
from fleetgrid.operators.nearest import MINUTE_US, cell_counts, nearest
from fleetgrid.plans import density_jobs
from fleetgrid.sources import feed


def flood_fill(spark, counts):
    """(hour, cell) to zone, count, cells and pings, by walking from cell to cell."""
    cells = spark.createDataFrame([(c,) for c in sorted({c for _, c in counts})], "cell string")
    near = {r.cell: [m.member for m in r.near] for r in geohash.with_neighbors(cells, "cell", "near").collect()}
    want = {}
    for hour in {h for h, _ in counts}:
        here = {c: n for (h, c), n in counts.items() if h == hour}
        busy = {c for c, n in here.items() if n * len(here) > sum(here.values())}
        while busy:
            zone, todo = set(), [busy.pop()]
            while todo:
                cell = todo.pop()
                zone.add(cell)
                todo += [c for c in near[cell] if c in busy]
                busy -= set(near[cell])
            for c in zone:
                want[hour, c] = (min(zone), here[c], len(zone), sum(here[z] for z in zone))
    return want


@pytest.mark.parametrize("folder, length", [("sf0.01", 7), ("sf0.01", 5), ("odd", 7)])
def test_zones_equal_a_flood_fill(spark, data_root, folder, length):
    data_dir = os.path.join(data_root, folder)
    pings = geohash.with_cell12(feed.read_pings(spark, data_dir), "lat", "lon", "c")
    counted = pings.groupBy(F.date_trunc("hour", "observed_at").alias("h"), F.substring("c", 1, length).alias("c")).count().collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in density_jobs.busy_zones_per_hour(spark, data_dir, length).collect()}
    want = flood_fill(spark, {(r.h, r.c): r["count"] for r in counted})
    assert {k: (v[0], *v[1:]) for k, v in got.items()} == want


def test_zones_join_across_the_antimeridian(spark, scratch):
    # Made-up messages: a corridor on both sides of 180 degrees, and one quiet cell elsewhere.
    places = [(0.0001, lon) for lon in (179.9975, 179.9990, -179.9999, -179.9985)] * 3 + [(50.0, 10.0)]
    value = '{"a_tag":"a","id":"%d","latitude":%f,"longitude":%f,"heading":1,"timestamp":"2026-03-02 08:00:%02d"}'
    now = dt.datetime(2026, 3, 2, 8)
    rows = [(i, 0, i, now, value % (i, lat, lon, i)) for i, (lat, lon) in enumerate(places)]
    spark.createDataFrame(rows, "msg_id bigint, topic_partition int, topic_offset bigint, published_at timestamp, value string"
                          ).write.parquet(os.path.join(scratch, "feed_messages.parquet"))
    got = density_jobs.busy_zones_per_hour(spark, scratch).collect()
    assert len({r.zone for r in got}) == 1 and {r.cell[0] for r in got} == {"8", "x"} and {r.zone_pings for r in got} == {12}


def metres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return round(2 * 6371008.8 * math.asin(min(1, math.sqrt(half))))


def test_nearest_vehicles_equal_a_full_search(spark):
    """Crowds of vehicles, some late or replaced, with points inside, far out at sea, near a pole and across 180 degrees."""
    rng, now = random.Random(5), dt.datetime(2026, 3, 2, 8)
    towns = [(37.7, -122.4, .05), (-17.0, 179.99, .05), (89.0, 0.0, 1.0), (37.7, -122.4, 0.0)]
    pings = []
    for i in range(3000):
        lat, lon, spread = towns[i % 4]
        seen = now + dt.timedelta(seconds=rng.randrange(7200))
        pings.append((i, rng.choice([None, "a", "b"]), str(rng.randrange(300)), min(lat + rng.uniform(-spread, spread), 89.9),
                      (lon + rng.uniform(-spread, spread) + 180) % 360 - 180, seen, seen + dt.timedelta(seconds=rng.choice([0, 5, 2000]))))
    asked = now + dt.timedelta(hours=1)
    points = [(37.7, -122.4), (37.0, -150.0), (-17.0, -179.99), (-89.9, 5.0), (89.9, 170.0), (0.0, 0.0), (37.7, 237.6)]
    probes = [(n, asked + dt.timedelta(minutes=n % 3 * 30), *p) for n, p in enumerate(points * 3)]
    got = nearest(spark, spark.createDataFrame(probes, "probe_id bigint, requested_at timestamp, lat double, lon double"),
                  spark.createDataFrame(pings, "msg_id bigint, agency string, vehicle_id string, lat double, lon double, "
                                               "observed_at timestamp, published_at timestamp"), 7).collect()
    want = []
    for probe, t, lat, lon in probes:
        last = {}
        for m, agency, vehicle, vlat, vlon, seen, published in sorted(pings, key=lambda p: (p[5], p[0])):
            if published <= t and t - dt.timedelta(hours=1) <= seen < t:
                last[agency or "", vehicle] = (metres(lat, lon, vlat, vlon), agency or "", vehicle, m)
        want += [(probe, rank, *row) for rank, row in enumerate(sorted(last.values())[:7], 1)]
    assert sorted((r.probe_id, r.rank, r.distance_m, r.agency or "", r.vehicle_id, r.msg_id) for r in got) == want


def test_cells_are_counted_before_the_cells_around_them_are_listed(spark):
    """One vehicle stands still, one moves within 9q8yy, one leaves 9q8, and one is not known all through the minute."""
    minute, half = MINUTE_US, MINUTE_US // 2
    rows = [("still", -5, 3 * minute, "9q8yyk000000"), ("moves", 0, half, "9q8yyk000000"), ("moves", half, minute, "9q8yym000000"),
            ("leaves", 0, half, "9q8yyk000000"), ("leaves", half, minute, "9q5000000000"), ("late", half, minute, "9q8yyk000000")]
    placed = spark.createDataFrame([(0, None, *r) for r in rows],
                                   "minute long, agency string, vehicle_id string, since long, until long, cell12 string")
    counts = cell_counts(placed)
    assert {r.cell: r.sure for r in counts.collect()} == {
        "9": 3, "9q": 3, "9q8": 2, "9q8y": 2, "9q8yy": 2, "9q8yyk": 1, "9q8yym": 0, "9q5": 0, "9q50": 0, "9q500": 0, "9q5000": 0}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Union")  # upper steps come first in the text
