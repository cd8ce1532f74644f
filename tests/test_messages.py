"""Parsing position messages into pings and reasons."""

from __future__ import annotations

from fleetgrid.plans import feed_jobs
from fleetgrid.sources import messages
from tests.helpers import assert_frames_match, duck, naive_utc

# Made-up messages, one per rule.
CASES = [
    (1, '{"id": "0417", "route_tag": "null", "direction_tag": null, "latitude": 37.775, "longitude": -122.434, '
        '"seconds_since_report": 12, "predictable": true, "heading": 90.0, "leading_vehicle_id": null, '
        '"a_tag": "sf", "timestamp": "2026-03-02 21:05:00.000000"}', None),
    (2, '{"id": 417, "latitude": "37.5", "longitude": "540.5", "seconds_since_report": "7", '
        '"predictable": "true", "heading": "-1", "a_tag": null, "timestamp": "2026-03-02 21:05:00"}', None),
    (3, '{"latitude": 90, "longitude": 1, "heading": 1, "timestamp": "2026-03-02 21:05:00"}', "bad_latitude"),
    (4, '{"latitude": 1, "longitude": NaN, "heading": 1, "timestamp": "2026-03-02 21:05:00"}', "bad_longitude"),
    (5, '{"latitude": 1, "longitude": 1, "heading": "n/a", "timestamp": "2026-03-02 21:05:00"}', "bad_heading"),
    (6, '{"latitude": 1, "longitude": 1, "heading": 1, "timestamp": null}', "bad_time"),
    (7, '{"latitude": 1, "longitude": 1, "heading": 1, "timestamp": "2026-03-02T21:05:00"}', "bad_time"),
    (8, '{"id": "1", "latitude": 1, "longitude', "not_json"),
    (9, "", "not_json"),
    (10, "ping", "not_json"),
    (11, "{}", "bad_time"),
    (12, "[1,2]", "not_json"),
    (13, '{"latitude": Infinity, "longitude": 1, "heading": 1, "timestamp": "2026-03-02 21:05:00"}', "bad_latitude"),
    (14, '{"latitude": -90, "longitude": 180, "heading": 0, "seconds_since_report": 1.5, '
         '"timestamp": "2026-03-02 21:05:00.5"}', None),
]


def test_reasons_and_fields(spark):
    df = spark.createDataFrame([(i, v) for i, v, _ in CASES], "msg_id bigint, value string")
    got = {r["msg_id"]: r for r in messages.with_parsed(df).collect()}
    for i, _, reason in CASES:
        assert got[i]["reason"] == reason, i
    one = got[1]
    assert (one.vehicle_id, one.route_tag, one.direction_tag, one.predictable, one.seconds_since_report) == (
        "0417", "null", None, True, 12)
    two = got[2]
    assert (two.vehicle_id, two.lat, two.lon, two.predictable, two.seconds_since_report, two.heading,
            two.agency) == ("417", 37.5, -179.5, False, 7, -1.0, None)
    assert got[14].lon == -180.0 and got[14].seconds_since_report is None
    assert str(got[14].observed_at) == "2026-03-02 21:05:00.500000"


def test_pings_and_rejects_partition_the_table(spark, small):
    p = feed_jobs.pings_from_messages(spark, small).select("msg_id")
    q = feed_jobs.message_quarantine(spark, small).select("msg_id")
    total = spark.read.parquet(f"{small}/feed_messages.parquet").count()
    assert p.count() + q.count() == total
    assert p.union(q).distinct().count() == total


def test_pings_match_duckdb(spark, small):
    got = feed_jobs.pings_from_messages(spark, small).toPandas()
    want = duck(small, feed_jobs.PINGS_FROM_MESSAGES_SQL, ["feed_messages"])
    got["observed_at"] = naive_utc(got["observed_at"])
    want["observed_at"] = naive_utc(want["observed_at"])
    assert_frames_match(got, want, ["msg_id"])


def test_odd_table_parses(spark, data_root):
    odd = f"{data_root}/odd"
    got = feed_jobs.pings_from_messages(spark, odd).toPandas()
    want = duck(odd, feed_jobs.PINGS_FROM_MESSAGES_SQL, ["feed_messages"])
    assert sorted(got["msg_id"]) == sorted(want["msg_id"])


def test_fields_nobody_reads_are_not_computed(spark):
    df = spark.range(3).selectExpr("id AS msg_id", "concat('{\"id\": ', id, '}') AS value")
    plan = messages.pings(df).select("lat", "lon", "observed_at")._jdf.queryExecution().executedPlan().toString()
    assert "from_json" in plan and "variant_get" not in plan and "to_json" not in plan
