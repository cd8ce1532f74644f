"""Jobs over the position messages: parsing, quarantine and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions import geohash
from fleetgrid.functions import grid_sql as gsql
from fleetgrid.operators.common import hour_of, seconds_between, ts_literal
from fleetgrid.sources import messages
from fleetgrid.sources.catalog import read_table
from fleetgrid.sources.feed import read_messages, read_pings, read_pings_between

LATE_AFTER_MINUTES = 70
STALE_AFTER_SECONDS = 120


def pings_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable position message as a typed ping."""
    return read_pings(spark, data_dir)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that is not a ping, with the first reason it fails."""
    return messages.rejects(read_messages(spark, data_dir).select("msg_id", "value"))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per publication hour and reason, next to that hour's volume.

    One pass: every message is classified once, then counted per (hour,
    reason) and per hour; the two small aggregates are joined on the hour.
    """
    parsed = messages.with_parsed(read_messages(spark, data_dir).select("msg_id", "value", "published_at"))
    per_reason = (parsed.select(hour_of(F.col("published_at")).alias("hour"), "reason")
                  .groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("n")))
    published = per_reason.groupBy("hour").agg(F.sum("n").alias("published"))
    rejected = per_reason.where(F.col("reason").isNotNull())
    return (rejected.join(published, "hour")
            .select("hour", "reason", F.col("n").alias("rejected"),
                    F.col("published").cast("bigint").alias("published")))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts published more than once (producer retries), compared byte for byte.

    Partial aggregation folds the copies of a text map-side, so a text
    repeated many times costs one shuffled row per task.
    """
    raw = read_messages(spark, data_dir).select("msg_id", "published_at", "value")
    grouped = (raw.groupBy("value")
               .agg(F.min("msg_id").alias("first_msg_id"), F.count(F.lit(1)).alias("copies"),
                    F.min("published_at").alias("first_published_at"),
                    F.max("published_at").alias("last_published_at")))
    return grouped.where(F.col("copies") >= 2).select(
        "first_msg_id", "copies", "first_published_at", "last_published_at")


def polled_agency_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings from agencies on the polling list (exact tag match).

    The agency list is a fixed small table, so it is broadcast.
    """
    polled = (read_table(spark, data_dir, "agencies").where(F.col("polled"))
              .select(F.col("agency_tag").alias("agency")).distinct())
    return (read_pings(spark, data_dir).select("msg_id", "agency")
            .join(F.broadcast(polled), "agency", "left_semi").select("msg_id", "agency"))


def time_range_filter(spark: SparkSession, data_dir: str, start: str = "2026-03-03 09:00:00",
                      end: str = "2026-03-03 10:00:00", include_end: bool = False,
                      locations_path: str | None = None) -> DataFrame:
    """Pings observed in [start, end), or [start, end] with ``include_end``."""
    found = read_pings_between(spark, data_dir, ts_literal(start), ts_literal(end), include_end, locations_path)
    return found.select("msg_id", "observed_at")


def previous_hour_bounds(as_of: str):
    """(start, end) columns of the last complete UTC hour before ``as_of``."""
    start = F.date_trunc("hour", ts_literal(as_of)) - F.expr("INTERVAL 1 HOUR")
    return start, start + F.expr("INTERVAL 1 HOUR")


def previous_hour_slice(spark: SparkSession, data_dir: str, as_of: str = "2026-03-03 10:20:00",
                        locations_path: str | None = None) -> DataFrame:
    """Pings of the last complete UTC hour before ``as_of``, labelled with its bounds."""
    start, end = previous_hour_bounds(as_of)
    return (read_pings_between(spark, data_dir, start, end, locations_path=locations_path)
            .select("msg_id", start.alias("window_start"), end.alias("window_end")))


def location_records_single(spark: SparkSession, data_dir: str, length: int = 7) -> DataFrame:
    """Location records carrying one grid cell (default length 7) instead of four."""
    p = geohash.with_cell12(read_pings(spark, data_dir), "lat", "lon", "cell12")
    return p.select("msg_id", "vehicle_id", "route_tag", "direction_tag", "lat", "lon", "heading",
                    geohash.prefix(F.col("cell12"), length).alias("geohash"), "observed_at")


def late_ping_audit(spark: SparkSession, data_dir: str, lateness_minutes: int = 10) -> DataFrame:
    """Per observation hour: pings, pings too late for a streaming count, worst delay."""
    p = read_pings(spark, data_dir, "published_at").withColumn("hour", hour_of(F.col("observed_at")))
    cutoff = F.col("hour") + F.expr(f"INTERVAL {60 + lateness_minutes} MINUTES")
    return p.groupBy("hour").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(F.col("published_at") >= cutoff, True)).alias("late_pings"),
        F.max(seconds_between(F.col("published_at"), F.col("observed_at"))).alias("max_delay_seconds"))


def agency_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings, active vehicles and stale reports per agency and UTC hour."""
    p = read_pings(spark, data_dir).withColumn("hour", hour_of(F.col("observed_at")))
    return p.groupBy("agency", "hour").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count(F.when(F.col("seconds_since_report") > STALE_AFTER_SECONDS, True)).alias("stale_pings"))


def route_hourly_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and vehicles per agency, route and UTC hour; tags compare exactly."""
    p = read_pings(spark, data_dir).withColumn("hour", hour_of(F.col("observed_at")))
    return p.groupBy("agency", "route_tag", "hour").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("vehicle_id").alias("vehicles"))


def stationary_vehicle_hours(spark: SparkSession, data_dir: str, min_pings: int = 3) -> DataFrame:
    """Vehicle-hours with at least ``min_pings`` pings, all from one exact position."""
    p = (read_pings(spark, data_dir).where(F.col("vehicle_id").isNotNull())
         .withColumn("hour", hour_of(F.col("observed_at"))))
    g = p.groupBy("agency", "vehicle_id", "hour").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("lat").alias("lat"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon"), F.max("lon").alias("lon_max"))
    return (g.where((F.col("pings") >= min_pings) & (F.col("lat") == F.col("lat_max"))
                    & (F.col("lon") == F.col("lon_max")))
            .select("agency", "vehicle_id", "hour", "pings", "lat", "lon"))


# DuckDB statements of the feed jobs, used as independent checks in tests.
# Every feed_messages row with its typed fields and the first reason it is
# not a ping (NULL for a ping); times are naive UTC there.
CLASSIFIED_MESSAGES_SQL = r"""
WITH m AS (
  SELECT msg_id, published_at, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM feed_messages
), f AS (
  SELECT msg_id, published_at,
    CASE WHEN is_object THEN json_type(value, '$.latitude') END AS lat_t,
    CASE WHEN is_object THEN json_extract_string(value, '$.latitude') END AS lat_s,
    CASE WHEN is_object THEN json_type(value, '$.longitude') END AS lon_t,
    CASE WHEN is_object THEN json_extract_string(value, '$.longitude') END AS lon_s,
    CASE WHEN is_object THEN json_type(value, '$.heading') END AS hd_t,
    CASE WHEN is_object THEN json_extract_string(value, '$.heading') END AS hd_s,
    CASE WHEN is_object THEN json_type(value, '$.seconds_since_report') END AS ssr_t,
    CASE WHEN is_object THEN json_extract_string(value, '$.seconds_since_report') END AS ssr_s,
    CASE WHEN is_object THEN json_extract_string(value, '$.timestamp') END AS ts_s,
    CASE WHEN is_object THEN json_type(value, '$.timestamp') END AS ts_t,
    CASE WHEN is_object THEN json_extract_string(value, '$.a_tag') END AS agency,
    CASE WHEN is_object THEN json_extract_string(value, '$.id') END AS vehicle_id,
    CASE WHEN is_object THEN json_extract_string(value, '$.route_tag') END AS route_tag,
    CASE WHEN is_object THEN json_extract_string(value, '$.direction_tag') END AS direction_tag,
    CASE WHEN is_object THEN json_extract_string(value, '$.leading_vehicle_id') END AS leading_vehicle_id,
    CASE WHEN is_object THEN json_type(value, '$.predictable') = 'BOOLEAN'
         AND json_extract(value, '$.predictable')::VARCHAR = 'true' ELSE false END AS predictable,
    is_object
  FROM m
), n AS (
  SELECT *,
    CASE WHEN lat_t IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(lat_s AS DOUBLE)
         WHEN lat_t = 'VARCHAR' AND regexp_full_match(lat_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(lat_s AS DOUBLE) END AS lat,
    CASE WHEN lon_t IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(lon_s AS DOUBLE)
         WHEN lon_t = 'VARCHAR' AND regexp_full_match(lon_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(lon_s AS DOUBLE) END AS lon_raw,
    CASE WHEN hd_t IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(hd_s AS DOUBLE)
         WHEN hd_t = 'VARCHAR' AND regexp_full_match(hd_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(hd_s AS DOUBLE) END AS heading,
    CASE WHEN ssr_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ssr_s AS INTEGER)
         WHEN ssr_t = 'VARCHAR' AND regexp_full_match(ssr_s, '[+-]?[0-9]+') THEN TRY_CAST(ssr_s AS INTEGER)
    END AS seconds_since_report,
    CASE WHEN ts_t = 'VARCHAR'
          AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST(ts_s AS TIMESTAMP) END AS observed_at
  FROM f
)
SELECT msg_id, published_at, agency, vehicle_id, route_tag, direction_tag, lat,
       CASE WHEN lon_raw >= -180 AND lon_raw < 180 THEN lon_raw
            ELSE lon_raw - 360 * floor((lon_raw + 180) / 360) END AS lon,
       heading, seconds_since_report, predictable, leading_vehicle_id, observed_at,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN observed_at IS NULL THEN 'bad_time'
            WHEN lat IS NULL OR NOT isfinite(lat) OR lat < -90 OR lat >= 90 THEN 'bad_latitude'
            WHEN lon_raw IS NULL OR NOT isfinite(lon_raw) THEN 'bad_longitude'
            WHEN heading IS NULL THEN 'bad_heading' END AS reason
FROM n
"""

# The typed pings: classified messages without a reason.
PINGS_SQL_CTE = f"pings AS (SELECT * FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NULL)"

PINGS_FROM_MESSAGES_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT msg_id, agency, vehicle_id, route_tag, direction_tag, lat, lon, heading, seconds_since_report,
       predictable, leading_vehicle_id, observed_at
FROM pings
"""

MESSAGE_QUARANTINE_SQL = f"""
SELECT msg_id, reason FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH c AS (SELECT date_trunc('hour', published_at) AS hour, reason FROM ({CLASSIFIED_MESSAGES_SQL})),
published AS (SELECT hour, count(*) AS published FROM c GROUP BY hour)
SELECT hour, reason, count(*) AS rejected, any_value(published) AS published
FROM c JOIN published USING (hour)
WHERE reason IS NOT NULL
GROUP BY hour, reason
"""

DUPLICATE_MESSAGES_SQL = """
SELECT min(msg_id) AS first_msg_id, count(*) AS copies, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at
FROM feed_messages GROUP BY value HAVING count(*) >= 2
"""

POLLED_AGENCY_PINGS_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT msg_id, agency FROM pings
WHERE agency IN (SELECT agency_tag FROM agencies WHERE polled)
"""

TIME_RANGE_FILTER_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT msg_id, observed_at FROM pings
WHERE observed_at >= TIMESTAMP '2026-03-03 09:00:00' AND observed_at < TIMESTAMP '2026-03-03 10:00:00'
"""

PREVIOUS_HOUR_SLICE_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT msg_id, TIMESTAMP '2026-03-03 09:00:00' AS window_start, TIMESTAMP '2026-03-03 10:00:00' AS window_end
FROM pings
WHERE observed_at >= TIMESTAMP '2026-03-03 09:00:00' AND observed_at < TIMESTAMP '2026-03-03 10:00:00'
"""

LATE_PING_AUDIT_SQL = f"""
WITH {PINGS_SQL_CTE}, h AS (SELECT *, date_trunc('hour', observed_at) AS hour FROM pings)
SELECT hour, count(*) AS pings,
       count(*) FILTER (WHERE published_at >= hour + INTERVAL 70 MINUTE) AS late_pings,
       max(CAST(floor((epoch_us(published_at) - epoch_us(observed_at)) / 1e6) AS BIGINT)) AS max_delay_seconds
FROM h GROUP BY hour
"""

AGENCY_HOURLY_ACTIVITY_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT agency, date_trunc('hour', observed_at) AS hour, count(*) AS pings,
       count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (WHERE seconds_since_report > 120) AS stale_pings
FROM pings GROUP BY agency, hour
"""

ROUTE_HOURLY_PINGS_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT agency, route_tag, date_trunc('hour', observed_at) AS hour, count(*) AS pings,
       count(DISTINCT vehicle_id) AS vehicles
FROM pings GROUP BY agency, route_tag, hour
"""

STATIONARY_VEHICLE_HOURS_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT agency, vehicle_id, date_trunc('hour', observed_at) AS hour, count(*) AS pings,
       min(lat) AS lat, min(lon) AS lon
FROM pings WHERE vehicle_id IS NOT NULL
GROUP BY agency, vehicle_id, hour
HAVING count(*) >= 3 AND count(DISTINCT lat) = 1 AND count(DISTINCT lon) = 1
"""

LOCATION_RECORDS_SINGLE_SQL = f"""
WITH {PINGS_SQL_CTE}
SELECT msg_id, vehicle_id, route_tag, direction_tag, lat, lon, heading,
       substr({gsql.cell12(gsql.x30('lon'), gsql.y30('lat'))}, 1, 7) AS geohash, observed_at
FROM pings
"""
