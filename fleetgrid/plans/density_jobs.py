"""Density, heat-map and hot-cell jobs over the pings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.functions import geohash
from fleetgrid.functions import grid_sql as gsql
from fleetgrid.operators import density as dens
from fleetgrid.operators import ordered
from fleetgrid.operators.common import distinct_vehicles, hour_of, in_hours, ts_literal
from fleetgrid.operators.components import connected_components
from fleetgrid.plans.docs_jobs import LOCATION_DOCS_TYPED_SQL
from fleetgrid.plans.feed_jobs import LATE_AFTER_MINUTES, PINGS_SQL_CTE, previous_hour_bounds
from fleetgrid.session import scratch_path
from fleetgrid.sources import tables
from fleetgrid.sources.feed import read_pings, read_pings_between
from fleetgrid.streaming.ingest import message_stream_ingest


def _pings12(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return dens.with_cells(read_pings(spark, data_dir, *extra))


def cell_counts(spark: SparkSession, data_dir: str, cell_len: int = 7) -> DataFrame:
    """Pings per cell of one length (1-12) over the whole history."""
    if not 1 <= cell_len <= geohash.MAX_LEN:
        raise ValueError("cell_len must be 1 to 12")
    counts = dens.counts_by_cell(_pings12(spark, data_dir), None, [cell_len])
    return counts.select("cell", "ping_count")


def multi_length_density(spark: SparkSession, data_dir: str, start: str = "2026-03-02 06:00:00",
                         end: str = "2026-03-04 06:00:00", lengths=(7, 8),
                         locations_path: str | None = None) -> DataFrame:
    """Counts per cell at lengths 7 and 8 for one range [start, end) of any size, one bucket."""
    found = read_pings_between(spark, data_dir, ts_literal(start), ts_literal(end), locations_path=locations_path)
    return dens.density_rows(dens.with_cells(found), ts_literal(start), lengths)


def hourly_density(pings12: DataFrame, lengths=(7, 8)) -> DataFrame:
    """Density rows for every UTC hour with pings."""
    return dens.density_rows(pings12, hour_of(F.col("observed_at")), lengths)


def density_backfill(spark: SparkSession, data_dir: str, density_path: str | None = None) -> DataFrame:
    """Rebuild the hourly density table (lengths 7 and 8) for every hour with pings.

    The table at ``density_path`` (a new folder under the shared checkpoint
    folder when not given) is partitioned by hour; hours that are rewritten
    are replaced, others are left alone. Returns the table as stored.
    """
    path = density_path or scratch_path(spark, "density")
    tables.overwrite_density_windows(hourly_density(_pings12(spark, data_dir)), path)
    return tables.read_density(spark, path).select(*dens.DENSITY_COLUMNS)


def hourly_density_job(spark: SparkSession, data_dir: str, as_of: str = "2026-03-03 10:20:00",
                       density_path: str | None = None, locations_path: str | None = None) -> DataFrame:
    """Hourly entry point: replace the density rows of the last complete hour before ``as_of``.

    The hour's folder is overwritten, so a rerun leaves one copy and an hour
    without pings ends up empty. Returns the hour's rows as stored.
    """
    path = density_path or scratch_path(spark, "density")
    start, end = previous_hour_bounds(as_of)
    window_us = spark.range(1).select(F.unix_micros(start)).first()[0]
    found = read_pings_between(spark, data_dir, start, end, locations_path=locations_path)
    tables.replace_density_window(dens.density_rows(dens.with_cells(found), start), path, window_us)
    return (tables.read_density(spark, path).where(F.col(tables.DENSITY_PARTITION) == window_us)
            .select(*dens.DENSITY_COLUMNS))


def density_refresh_late_hours(spark: SparkSession, data_dir: str, density_path: str | None = None,
                               late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Recount every hour that received pings after its hourly run, replacing its stored rows.

    The hourly job counts an hour once, ``late_after_minutes`` after the hour
    starts; pings published later are stored but missing from that count.
    This job finds the hours holding such late pings and rewrites their
    density rows (lengths 7 and 8) from all of their pings; other hours are
    left as they are. Returns the refreshed hours' rows as stored.

    The late hours are one row per calendar hour at most (a bound set by the
    length of the history, not by the volume of pings), are written once to
    the shared folder, broadcast to pick the pings to recount, and read as a
    list of partition keys so that only the refreshed folders are read back.
    """
    path = density_path or scratch_path(spark, "density")
    t, hour = F.col("observed_at"), hour_of(F.col("observed_at"))
    late = (read_pings(spark, data_dir, "published_at")
            .where(F.col("published_at") >= hour + F.make_dt_interval(mins=F.lit(late_after_minutes)))
            .select(hour.alias("hour")).distinct())
    hours = tables.stored(spark, late, "late-hours")
    p = _pings12(spark, data_dir).join(F.broadcast(hours), hour_of(t) == F.col("hour"), "left_semi")
    tables.overwrite_density_windows(hourly_density(p), path)
    keys = [r[0] for r in hours.select(F.unix_micros("hour")).collect()]
    return (tables.read_density(spark, path).where(F.col(tables.DENSITY_PARTITION).isin(keys))
            .select(*dens.DENSITY_COLUMNS))


def docs_range_density(spark: SparkSession, data_dir: str, start: str = "2026-03-03 09:00:00",
                       end: str = "2026-03-03 10:00:00", include_end: bool = False,
                       density_path: str | None = None) -> DataFrame:
    """Counts of stored location documents per length-7 and length-8 cell in one range.

    Rows are labelled with ``start`` and replace earlier rows with the same
    label in the density table. Returns the rows as stored.
    """
    from fleetgrid.sources.location_docs import read_typed_docs

    path = density_path or scratch_path(spark, "density")
    t = F.col("observed_at")
    upper = t <= ts_literal(end) if include_end else t < ts_literal(end)
    docs = dens.with_cells(read_typed_docs(spark, data_dir).where((t >= ts_literal(start)) & upper))
    window_us = spark.range(1).select(F.unix_micros(ts_literal(start))).first()[0]
    tables.replace_density_window(dens.density_rows(docs, ts_literal(start)), path, window_us)
    return (tables.read_density(spark, path).where(F.col(tables.DENSITY_PARTITION) == window_us)
            .select(*dens.DENSITY_COLUMNS))


def densest_cells_per_hour(spark: SparkSession, data_dir: str, top: int = 10, cell_len: int = 7) -> DataFrame:
    """For every UTC hour, the ``top`` cells with the most pings (ties by cell text).

    The ranking window is partitioned by hour over already-counted cells, so
    each window partition holds at most one row per cell of that hour.
    """
    counts = dens.counts_by_cell(_pings12(spark, data_dir), hour_of(F.col("observed_at")), [cell_len],
                                 bucket_name="hour")
    w = Window.partitionBy("hour").orderBy(F.col("ping_count").desc(), F.col("cell").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return dens.with_centres(ranked).select("hour", F.col("rank").cast("int"), "cell", "ping_count", "lat", "lon")


def multi_resolution_heatmap(spark: SparkSession, data_dir: str, lengths=(5, 6, 7, 8)) -> DataFrame:
    """Heat-map points for every UTC hour at several cell lengths, one shuffle."""
    counts = dens.counts_by_cell(_pings12(spark, data_dir), hour_of(F.col("observed_at")), lengths,
                                 bucket_name="hour")
    return dens.heat_points(counts).select("hour", "cell_len", "cell", "lat", "lon", "weight")


def adaptive_density_cells(spark: SparkSession, data_dir: str, threshold: int = 500,
                           min_len: int = 4, max_len: int = 8) -> DataFrame:
    """Variable-resolution density: busy cells split into children until each holds at most ``threshold``.

    All lengths are counted in one aggregation. Counts never grow from parent
    to child, so a cell is reached exactly when its parent was split (count
    over the threshold). A reached cell is final unless it is split itself;
    only cells of ``max_len`` may stay over the threshold. The self-join runs
    on the counted cells, which are far fewer than the pings.
    """
    lengths = list(range(min_len, max_len + 1))
    counts = dens.counts_by_cell(_pings12(spark, data_dir), None, lengths)
    parents = counts.select(F.col("cell").alias("parent"), (F.col("cell_len") + 1).alias("cell_len"),
                            F.col("ping_count").alias("parent_count"))
    with_parent = counts.withColumn("parent", F.substr(F.col("cell"), F.lit(1), F.col("cell_len") - 1))
    joined = with_parent.join(parents, ["parent", "cell_len"], "left")
    reached = (F.col("cell_len") == min_len) | (F.col("parent_count") > threshold)
    split = (F.col("ping_count") > threshold) & (F.col("cell_len") < max_len)
    return (joined.where(reached & ~split)
            .select("cell", F.col("cell_len").cast("int"), "ping_count"))


def cell_flows_per_hour(spark: SparkSession, data_dir: str, cell_len: int = 6) -> DataFrame:
    """Per UTC hour, vehicle moves from one cell to another, for flow maps.

    A move is a pair of consecutive pings of one vehicle (in observation
    order, message id then cell breaking ties) that lie in different cells
    of length ``cell_len``; it counts in the hour of the later ping.
    ``vehicles`` is the number of distinct vehicles making that move in the
    hour. Each ping's predecessor comes from ``ordered.runs_in_group``, so a
    busy vehicle is never sorted whole in one task, and the counts fold
    map-side before the shuffle on (hour, from, to).
    """
    p = dens.with_cells(read_pings(spark, data_dir).where(F.col("vehicle_id").isNotNull()))
    p = p.select("agency", "vehicle_id", "msg_id", "observed_at",
                 geohash.prefix(F.col("cell12"), cell_len).alias("cell"))
    steps = ordered.runs_in_group(p, ["agency", "vehicle_id"], "observed_at", "msg_id", "cell", "run",
                                  previous="from_cell")
    moves = steps.where(F.col("from_cell").isNotNull() & (F.col("from_cell") != F.col("cell")))
    return moves.groupBy(hour_of(F.col("observed_at")).alias("hour"), "from_cell",
                         F.col("cell").alias("to_cell")).agg(
        F.count(F.lit(1)).alias("moves"), distinct_vehicles(F.col("agency"), F.col("vehicle_id")).alias("vehicles"))


def density_period_comparison(spark: SparkSession, data_dir: str, base_start: str = "2026-03-02 06:00:00",
                              base_end: str = "2026-03-02 10:00:00", start: str = "2026-03-03 06:00:00",
                              end: str = "2026-03-03 10:00:00", locations_path: str | None = None) -> DataFrame:
    """Positions per length-7 cell in two time ranges, and how many more an hour the second one has.

    Both ranges are counted in one pass over the stored location table, which
    reads only their days. Without ``locations_path``, the stored messages are
    ingested first.
    """
    if locations_path is None:
        locations_path = scratch_path(spark, "compared")
        message_stream_ingest(spark, data_dir, locations_path)
        locations_path = os.path.join(locations_path, "locations")

    def counted(lo: str, hi: str) -> tuple[Column, Column, Column]:
        low, high = ts_literal(lo), ts_literal(hi)
        inside = (F.col("observed_at") >= low) & (F.col("observed_at") < high)
        hours = (F.unix_micros(high) - F.unix_micros(low)) / F.lit(3.6e9)
        return inside, F.col("day").between(F.to_date(low), F.to_date(high)), hours

    (in_base, base_days, base_hours), (in_range, days, hours) = counted(base_start, base_end), counted(start, end)
    found = tables.read_locations(spark, locations_path).where((base_days & in_base) | (days & in_range))
    cells = found.groupBy(F.col("geohash7").alias("cell")).agg(F.count_if(in_base).alias("base_count"), F.count_if(in_range).alias("ping_count"))
    # A range without length holds no positions, and so no change.
    per_hour = [F.coalesce(F.try_divide(c, h), F.lit(0.0)) for c, h in (("ping_count", hours), ("base_count", base_hours))]
    return dens.with_centres(cells).select("cell", "lat", "lon", "base_count", "ping_count",
                                           (per_hour[0] - per_hour[1]).alias("change_per_hour"))


def busy_zones_per_hour(spark: SparkSession, data_dir: str, cell_len: int = 7) -> DataFrame:
    """Cells with more pings than the hour's average cell, joined with their busy neighbours into zones.

    A zone is named after its smallest cell.
    """
    counts = dens.counts_by_cell(_pings12(spark, data_dir), hour_of(F.col("observed_at")), [cell_len])
    # The totals of an hour come from a table of one row per hour, so no task holds all cells of an hour.
    counts = tables.stored(spark, counts, "hourly-cells")
    totals = counts.groupBy("window_start").agg(F.sum("ping_count").alias("pings"), F.count(F.lit(1)).alias("cells"))
    busy = counts.join(totals, "window_start").where(F.col("ping_count") * F.col("cells") > F.col("pings"))
    busy = busy.select(F.struct("window_start", "cell").alias("node"), "cell", "ping_count")
    beside = geohash.with_neighbors(busy, "cell", "near").select(F.col("node").alias("a"), F.explode("near.member").alias("cell"))
    links = beside.select("a", F.struct(F.col("a.window_start"), F.col("cell")).alias("b")).where(F.col("a") < F.col("b"))
    roots = connected_components(spark, links.join(busy.select(F.col("node").alias("b")), "b", "left_semi"))
    zoned = busy.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = zoned.groupBy("root").agg(F.count(F.lit(1)).alias("zone_cells"), F.sum("ping_count").alias("zone_pings"))
    return zoned.join(sizes, "root").select("node.window_start", "cell", F.col("root.cell").alias("zone"), "ping_count",
                                            "zone_cells", "zone_pings")


def heavy_hitter_cells(spark: SparkSession, data_dir: str, share: float = 0.01, cell_len: int = 8) -> DataFrame:
    """Cells holding at least ``share`` of all pings, with their exact counts.

    Exact counting with map-side partial aggregation is already a heavy-hitter
    sketch: each task ships one row per distinct cell it saw, never one per
    ping. The total comes from the same counts.
    """
    counts = dens.counts_by_cell(_pings12(spark, data_dir), None, [cell_len])
    total = counts.agg(F.sum("ping_count")).first()[0] or 0
    return (counts.where(F.col("ping_count") >= F.lit(float(total) * share))
            .select("cell", F.col("ping_count").alias("count_est")))


def approx_distinct_vehicles_per_cell_hour(spark: SparkSession, data_dir: str, cell_len: int = 6,
                                           rsd: float = 0.01) -> DataFrame:
    """Pings and an estimate of distinct vehicles per cell and UTC hour (HyperLogLog++)."""
    p = _pings12(spark, data_dir).where(F.col("vehicle_id").isNotNull() & F.col("cell12").isNotNull())
    p = p.select(hour_of(F.col("observed_at")).alias("hour"),
                 geohash.prefix(F.col("cell12"), cell_len).alias("cell"),
                 F.xxhash64(F.col("agency"), F.lit("/"), F.col("vehicle_id")).alias("vk"))
    return p.groupBy("hour", "cell").agg(
        F.count(F.lit(1)).alias("pings"),
        F.approx_count_distinct("vk", rsd).alias("vehicles_est"))


def approx_report_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of report age per agency."""
    p = read_pings(spark, data_dir).where(F.col("seconds_since_report").isNotNull())
    q = F.percentile_approx("seconds_since_report", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("agency").agg(F.count(F.lit(1)).alias("pings"), q.alias("q"))
            .select("agency", "pings", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def heatmap_for_hour(spark: SparkSession, data_dir: str, density_path: str | None = None,
                     cell_len: int = 7) -> DataFrame:
    """Answer heat-map requests from the stored density table.

    When no path is given, a table of the requested hours is built first. Each
    request's ``datetime_param`` must read as ``yyyy-M-d H:m:s`` (one space, four-digit
    year, one or two digits elsewhere, nothing around it); the request then
    matches the stored rows whose bucket starts exactly then.
    """
    from fleetgrid.sources.catalog import read_table

    pattern = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
    req = read_table(spark, data_dir, "heatmap_requests").select("request_id", "datetime_param")
    param = F.col("datetime_param")
    req = req.select("request_id", F.when(param.rlike(pattern),
                                          F.try_to_timestamp(param, F.lit("yyyy-M-d H:m:s"))).alias("h"))
    req = req.where(F.col("h").isNotNull()).select("request_id", F.unix_micros("h").alias(tables.DENSITY_PARTITION), "h")
    path = density_path
    if path is None:
        path = scratch_path(spark, "density")
        asked = in_hours(_pings12(spark, data_dir), req.select(F.col("h").alias("hour")))
        tables.overwrite_density_windows(hourly_density(asked, (cell_len,)), path)
    dens_rows = tables.read_density(spark, path).where(F.col("cell_len") == cell_len)
    return (req.join(dens_rows, tables.DENSITY_PARTITION)
            .select("request_id", "cell", "lat", "lon",
                    (F.col("ping_count") * F.lit(dens.HEAT_SCALE)).cast("bigint").alias("weight")))


# DuckDB statements of the density jobs, used as independent checks in tests.
# ``pings12`` adds each ping's 30-bit grid coordinates (gx, gy) and its
# length-12 cell; a cell's centre is computed from the coordinates of any
# ping in it, since all share the same leading bits.
PINGS12_SQL_CTE = f"""{PINGS_SQL_CTE}, pings12 AS (
  SELECT *, {gsql.cell12('gx', 'gy')} AS cell12
  FROM (SELECT *, {gsql.x30('lon')} AS gx, {gsql.y30('lat')} AS gy FROM pings)
)"""


def counted_cells_sql(bucket: str, where: str, lengths) -> str:
    """SELECT bucket, cell_len, cell, ping_count, gx, gy over pings12 rows matching ``where``."""
    parts = " UNION ALL ".join(
        f"SELECT {bucket} AS bucket, {n} AS cell_len, substr(cell12, 1, {n}) AS cell, gx, gy "
        f"FROM pings12 WHERE {where}" for n in lengths)
    return (f"SELECT bucket, cell_len, cell, count(*) AS ping_count, any_value(gx) AS gx, any_value(gy) AS gy "
            f"FROM ({parts}) GROUP BY bucket, cell_len, cell")


def centre_sql(*names: str) -> str:
    b = gsql.bounds("gx", "gy", "cell_len")
    return ", ".join(f"{b[n]} AS {n}" for n in names)


def _density_sql(bucket: str, where: str) -> str:
    return f"""
WITH {PINGS12_SQL_CTE}, c AS ({counted_cells_sql(bucket, where, (7, 8))})
SELECT bucket AS window_start, cell_len, cell, ping_count, {centre_sql('lat', 'lon', 'lat_err', 'lon_err')}
FROM c
"""


CELL_COUNTS_SQL = f"""
WITH {PINGS12_SQL_CTE}
SELECT substr(cell12, 1, 7) AS cell, count(*) AS ping_count FROM pings12 GROUP BY 1
"""

MULTI_LENGTH_DENSITY_SQL = _density_sql(
    "TIMESTAMP '2026-03-02 06:00:00'",
    "observed_at >= TIMESTAMP '2026-03-02 06:00:00' AND observed_at < TIMESTAMP '2026-03-04 06:00:00'")

DENSITY_BACKFILL_SQL = _density_sql("date_trunc('hour', observed_at)", "true")

DENSITY_REFRESH_LATE_HOURS_SQL = _density_sql(
    "date_trunc('hour', observed_at)",
    "date_trunc('hour', observed_at) IN (SELECT date_trunc('hour', observed_at) FROM pings "
    "WHERE published_at >= date_trunc('hour', observed_at) + INTERVAL 70 MINUTE)")

HOURLY_DENSITY_JOB_SQL = _density_sql(
    "TIMESTAMP '2026-03-03 09:00:00'",
    "observed_at >= TIMESTAMP '2026-03-03 09:00:00' AND observed_at < TIMESTAMP '2026-03-03 10:00:00'")

CELL_FLOWS_PER_HOUR_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS (
  SELECT agency, vehicle_id, msg_id, observed_at, substr(cell12, 1, 6) AS cell FROM pings12 WHERE vehicle_id IS NOT NULL
), o AS (
  SELECT *, lag(cell) OVER (PARTITION BY agency, vehicle_id ORDER BY observed_at, msg_id, cell) AS from_cell FROM c
)
SELECT date_trunc('hour', observed_at) AS hour, from_cell, cell AS to_cell, count(*) AS moves,
       count(DISTINCT (agency, vehicle_id)) AS vehicles
FROM o WHERE from_cell IS NOT NULL AND from_cell <> cell
GROUP BY 1, 2, 3
"""

DENSEST_CELLS_PER_HOUR_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS ({counted_cells_sql("date_trunc('hour', observed_at)", "true", (7,))}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket ORDER BY ping_count DESC, cell ASC) AS INTEGER) AS rank
  FROM c
)
SELECT bucket AS hour, rank, cell, ping_count, {centre_sql('lat', 'lon')}
FROM ranked WHERE rank <= 10
"""

MULTI_RESOLUTION_HEATMAP_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS ({counted_cells_sql("date_trunc('hour', observed_at)", "true", (5, 6, 7, 8))})
SELECT bucket AS hour, cell_len, cell, {centre_sql('lat', 'lon')}, ping_count * 20 AS weight
FROM c
"""

HEAVY_HITTER_CELLS_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS (SELECT substr(cell12, 1, 8) AS cell, count(*) AS n FROM pings12 GROUP BY 1)
SELECT cell, n AS count_est FROM c WHERE n >= 0.01 * (SELECT count(*) FROM pings12)
"""

HEATMAP_FOR_HOUR_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS ({counted_cells_sql("date_trunc('hour', observed_at)", "true", (7,))}),
req AS (
  SELECT request_id, try_strptime(datetime_param, '%Y-%m-%d %H:%M:%S') AS h
  FROM heatmap_requests
  WHERE regexp_full_match(datetime_param, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
)
SELECT request_id, cell, {centre_sql('lat', 'lon')}, ping_count * 20 AS weight
FROM req JOIN c ON c.bucket = req.h
"""

# A cell is final when it is reached (length 4, or its parent holds more
# than 500 pings) and not split (500 or fewer pings, or length 8).
ADAPTIVE_DENSITY_CELLS_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS ({counted_cells_sql("0", "true", (4, 5, 6, 7, 8))})
SELECT c.cell, c.cell_len, c.ping_count
FROM c LEFT JOIN c AS parent ON parent.cell = substr(c.cell, 1, c.cell_len - 1)
WHERE (c.cell_len = 4 OR parent.ping_count > 500) AND (c.ping_count <= 500 OR c.cell_len = 8)
"""

DOCS_RANGE_DENSITY_SQL = f"""
WITH typed AS ({LOCATION_DOCS_TYPED_SQL}),
pings12 AS (
  SELECT *, {gsql.cell12('gx', 'gy')} AS cell12
  FROM (SELECT *, {gsql.x30('lon')} AS gx, {gsql.y30('lat')} AS gy FROM typed)
),
c AS ({counted_cells_sql("TIMESTAMP '2026-03-03 09:00:00'",
                         "observed_at >= TIMESTAMP '2026-03-03 09:00:00' AND observed_at < TIMESTAMP '2026-03-03 10:00:00'",
                         (7, 8))})
SELECT bucket AS window_start, cell_len, cell, ping_count, {centre_sql('lat', 'lon', 'lat_err', 'lon_err')}
FROM c
"""

# The location history the stream ingest stores: every ping with its cells of
# lengths 5 to 8, a point document (latitude first) and its UTC day.
LOCATION_HISTORY_SQL = f"""
WITH {PINGS12_SQL_CTE}
SELECT msg_id, agency, vehicle_id, route_tag, direction_tag, lat, lon,
       {{'type': 'Point', 'coordinates': [lat, lon]}} AS loc, heading,
       substr(cell12, 1, 5) AS geohash5, substr(cell12, 1, 6) AS geohash6,
       substr(cell12, 1, 7) AS geohash7, substr(cell12, 1, 8) AS geohash8,
       observed_at, CAST(observed_at AS DATE) AS day
FROM pings12
"""

DENSITY_PERIOD_COMPARISON_SQL = f"""
WITH {PINGS12_SQL_CTE}, c AS (
  SELECT substr(cell12, 1, 7) AS cell, 7 AS cell_len, any_value(gx) AS gx, any_value(gy) AS gy,
         count(*) FILTER (observed_at >= '2026-03-02 06:00:00' AND observed_at < '2026-03-02 10:00:00') AS base_count,
         count(*) FILTER (observed_at >= '2026-03-03 06:00:00' AND observed_at < '2026-03-03 10:00:00') AS ping_count
  FROM pings12 GROUP BY 1
)
SELECT cell, {centre_sql('lat', 'lon')}, base_count, ping_count, ping_count / 4.0 - base_count / 4.0 AS change_per_hour
FROM c WHERE base_count + ping_count > 0
"""
