"""Calendar-bucket range aggregates and in-group ordering against brute force on built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgrid.operators import calendar

US = dt.timedelta(microseconds=1)

# Instants around the edges the calendar levels meet: year ends, a leap day,
# month, day, hour and minute boundaries, and times one microsecond apart.
EDGES = [
    dt.datetime(2023, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1),
    dt.datetime(2024, 2, 28, 23, 59), dt.datetime(2024, 2, 29, 12, 30, 15), dt.datetime(2024, 3, 1),
    dt.datetime(2024, 3, 1, 0, 59, 59, 999999), dt.datetime(2024, 3, 1, 1), dt.datetime(2024, 3, 1, 1, 0, 30),
    dt.datetime(2024, 3, 1, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(2025, 6, 15, 8, 7, 6, 5),
    dt.datetime(2026, 3, 3, 9, 0), dt.datetime(2026, 3, 3, 9, 59, 59, 999999),
]


def _pings(rng: random.Random) -> list[tuple]:
    rows = [(k, t) for t in EDGES for k in ("a", "b")]
    start = dt.datetime(2023, 11, 1)
    span = int((dt.datetime(2026, 4, 1) - start).total_seconds())
    rows += [(rng.choice("abc"), start + dt.timedelta(seconds=rng.randrange(span), microseconds=rng.randrange(10**6)))
             for _ in range(400)]
    rows += [("a", EDGES[4])] * 3
    return rows


def _ranges(rng: random.Random) -> list[tuple]:
    points = EDGES + [e + US for e in EDGES] + [e - US for e in EDGES]
    out = [(i, rng.choice("abcd"), rng.choice(points), rng.choice(points)) for i in range(60)]
    out += [(100, "a", EDGES[0], EDGES[0]), (101, "a", EDGES[5], EDGES[1]),
            (102, "b", dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)),
            (103, "a", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 1)),
            (104, "c", dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))]
    return out


PING_SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("pt", T.TimestampType())])
RANGE_SCHEMA = T.StructType([T.StructField("probe_id", T.IntegerType()), T.StructField("k", T.StringType()),
                             T.StructField("lo", T.TimestampType()), T.StructField("hi", T.TimestampType())])


def _folded(spark, pings):
    base = spark.createDataFrame(pings, PING_SCHEMA).withColumn("v", F.lit(1).cast("bigint"))
    return calendar.fold(base, ["k"], F.sum)


def test_join_range_counts_match_brute_force(spark):
    rng = random.Random(7)
    pings, ranges = _pings(rng), _ranges(rng)
    probes = spark.createDataFrame(ranges, RANGE_SCHEMA)
    joined = calendar.join_range(probes, _folded(spark, pings), ["k"], F.col("lo"), F.col("hi"))
    got = {r["probe_id"]: r["n"] for r in joined.groupBy("probe_id").agg(F.sum("v").alias("n")).collect()}
    for probe_id, k, lo, hi in ranges:
        want = sum(1 for pk, t in pings if pk == k and lo <= t < hi)
        assert got.get(probe_id, 0) == want, (probe_id, lo, hi)


def test_short_ranges_need_no_level_above_hours(spark):
    """Ranges of an hour at most, over rows folded to minutes and hours only."""
    pings = _pings(random.Random(8))
    hour = dt.timedelta(hours=1)
    ranges = [(n, k, t + shift, t + shift + hour) for n, (k, t, shift) in enumerate(
        (k, t, shift) for k in "ab" for t in EDGES for shift in (dt.timedelta(0), US, -US, -hour / 2))]
    base = spark.createDataFrame(pings, PING_SCHEMA).withColumn("v", F.lit(1).cast("bigint"))
    joined = calendar.join_range(spark.createDataFrame(ranges, RANGE_SCHEMA),
                                 calendar.fold(base, ["k"], F.sum, calendar.HOUR), ["k"], F.col("lo"), F.col("hi"),
                                 calendar.HOUR)
    got = {r["probe_id"]: r["n"] for r in joined.groupBy("probe_id").agg(F.sum("v").alias("n")).collect()}
    for probe_id, k, lo, hi in ranges:
        assert got.get(probe_id, 0) == sum(1 for pk, t in pings if pk == k and lo <= t < hi), (probe_id, lo, hi)


def test_each_instant_is_read_once(spark):
    """No bucket is read twice: the tiling's buckets are disjoint."""
    rng = random.Random(11)
    pings, ranges = _pings(rng), _ranges(rng)
    probes = spark.createDataFrame(ranges, RANGE_SCHEMA)
    joined = calendar.join_range(probes, _folded(spark, pings), ["k"], F.col("lo"), F.col("hi"))
    spans = joined.select("probe_id", "bucket", "bucket_end").collect()
    by_probe: dict[int, list] = {}
    for r in spans:
        by_probe.setdefault(r["probe_id"], []).append((r["bucket"], r["bucket_end"]))
    for probe_spans in by_probe.values():
        probe_spans.sort()
        for (_, end), (start, _) in zip(probe_spans, probe_spans[1:]):
            assert end <= start


def test_upto_max_matches_brute_force(spark):
    rng = random.Random(3)
    pings = _pings(rng)
    points = EDGES + [e + US for e in EDGES] + [e - US for e in EDGES] + [dt.datetime(2020, 1, 1)]
    probes_rows = [(i, k, t) for i, (k, t) in enumerate((k, t) for t in points for k in "abcd")]
    probes = spark.createDataFrame(probes_rows, "probe_id int, k string, t timestamp")
    base = spark.createDataFrame(pings, PING_SCHEMA).withColumn("v", F.col("pt"))
    folded = calendar.fold(base, ["k"], F.max)
    got = {r["probe_id"]: r["m"] for r in calendar.upto(probes, folded, ["k"]).groupBy("probe_id")
           .agg(F.max("v").alias("m")).collect()}
    for probe_id, k, t in probes_rows:
        seen = [pt for pk, pt in pings if pk == k and pt <= t]
        assert got.get(probe_id) == (max(seen) if seen else None), (probe_id, k, t)


# None keeps the default; 3 cuts nearly every bucket at time quantiles, as a flooding unit would.
CROWDING = [None, 3]


def _crowding(crowded_rows):
    return {} if crowded_rows is None else {"crowded_rows": crowded_rows}


def _brute_runs(rows):
    """Run identity of each row: the (t, k, v) of its run's first row, by a plain sort per group."""
    got = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[3], r[0], r[4] is not None, r[4] or ""))
        start, prev = None, object()
        for r in members:
            if start is None or r[4] != prev:
                start = (r[3], r[0], r[4])
            prev = r[4]
            got.setdefault(r[0], set()).add(start)
    return got
