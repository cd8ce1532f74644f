"""Cell counts and density tables against brute-force counts."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgrid.plans import density_jobs, feed_jobs
from fleetgrid.sources import tables
from tests import reference as ref


@pytest.fixture(scope="module")
def pings(spark, small):
    p = feed_jobs.pings_from_messages(spark, small).toPandas()
    p["observed_at"] = pd.to_datetime(p["observed_at"]).dt.tz_localize(None) if p["observed_at"].dt.tz else p["observed_at"]
    p["cell12"] = [ref.encode(a, b) for a, b in zip(p["lat"], p["lon"])]
    p["hour"] = p["observed_at"].dt.floor("h")
    return p


def _naive(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts


def test_cell_counts(spark, small, pings):
    got = {r["cell"]: r["ping_count"] for r in density_jobs.cell_counts(spark, small, 7).collect()}
    want = collections.Counter(c[:7] for c in pings["cell12"])
    assert got == dict(want)
    assert sum(got.values()) == len(pings)


def test_hourly_density_matches_brute_force(spark, small, pings, scratch):
    got = density_jobs.density_backfill(spark, small, os.path.join(scratch, "density")).toPandas()
    want = collections.Counter()
    for h, c in zip(pings["hour"], pings["cell12"]):
        want[(h, 7, c[:7])] += 1
        want[(h, 8, c[:8])] += 1
    have = {(_naive(r.window_start), r.cell_len, r.cell): r.ping_count for r in got.itertuples()}
    assert have == dict(want)
    one = got.iloc[0]
    x, y, nx, ny = ref.decode_xy(one.cell)
    assert one.lat == y * 180 / 2 ** ny - 90 + 90 / 2 ** ny
    assert one.lon_err == 180 / 2 ** nx


def test_hourly_job_replaces_its_hour(spark, small, pings, scratch):
    path = os.path.join(scratch, "density")
    backfill = density_jobs.density_backfill(spark, small, path).count()
    first = density_jobs.hourly_density_job(spark, small, "2026-03-03 10:20:00", path).count()
    again = density_jobs.hourly_density_job(spark, small, "2026-03-03 10:20:00", path).count()
    assert first == again
    assert tables.read_density(spark, path).count() == backfill
    hour = pings[pings["hour"] == pd.Timestamp("2026-03-03 09:00:00")]
    assert first == len({c[:7] for c in hour["cell12"]}) + len({c[:8] for c in hour["cell12"]})
    # An hour without pings is left empty, even over rows written before.
    empty = density_jobs.hourly_density_job(spark, small, "2030-01-01 00:10:00", path)
    assert empty.count() == 0


def test_multi_length_density_single_bucket(spark, small, pings):
    got = density_jobs.multi_length_density(spark, small).toPandas()
    lo, hi = pd.Timestamp("2026-03-02 06:00:00"), pd.Timestamp("2026-03-04 06:00:00")
    inside = pings[(pings["observed_at"] >= lo) & (pings["observed_at"] < hi)]
    assert got[got.cell_len == 7].ping_count.sum() == len(inside)
    assert got[got.cell_len == 8].ping_count.sum() == len(inside)
    assert got.window_start.nunique() == 1
    l8 = got[got.cell_len == 8].assign(parent=lambda d: d.cell.str[:7]).groupby("parent").ping_count.sum()
    l7 = got[got.cell_len == 7].set_index("cell").ping_count
    assert l8.sort_index().to_dict() == l7.sort_index().to_dict()


def test_densest_cells_per_hour(spark, small, pings):
    got = density_jobs.densest_cells_per_hour(spark, small).toPandas()
    counts = pings.assign(c=pings.cell12.str[:7]).groupby(["hour", "c"]).size().reset_index(name="n")
    counts = counts.sort_values(["hour", "n", "c"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("hour").cumcount() + 1
    want = counts[counts["rank"] <= 10]
    have = {(_naive(r.hour), r.rank): (r.cell, r.ping_count) for r in got.itertuples()}
    assert have == {(r.hour, r.rank): (r.c, r.n) for r in want.itertuples()}


def test_multi_resolution_weights_add_up(spark, small):
    got = density_jobs.multi_resolution_heatmap(spark, small).toPandas()
    for n in (5, 6, 7):
        child = got[got.cell_len == n + 1].assign(p=lambda d: d.cell.str[:n]).groupby(["hour", "p"]).weight.sum()
        parent = got[got.cell_len == n].set_index(["hour", "cell"]).weight
        assert child.sort_index().to_dict() == parent.sort_index().to_dict()


def test_adaptive_cells(spark, small, pings):
    threshold = 50
    got = density_jobs.adaptive_density_cells(spark, small, threshold=threshold).toPandas()
    # Brute force: split recursively.
    want = {}

    def split(prefix):
        members = [c for c in pings.cell12 if c.startswith(prefix)]
        if len(members) > threshold and len(prefix) < 8:
            for child in sorted({c[:len(prefix) + 1] for c in members}):
                split(child)
        else:
            want[prefix] = len(members)

    for root in sorted({c[:4] for c in pings.cell12}):
        split(root)
    assert dict(zip(got.cell, got.ping_count)) == want
    assert got.ping_count.sum() == len(pings)


def test_heavy_hitters(spark, small, pings):
    got = dict((r["cell"], r["count_est"]) for r in density_jobs.heavy_hitter_cells(spark, small).collect())
    counts = collections.Counter(c[:8] for c in pings.cell12)
    n = len(pings)
    for cell, c in counts.items():
        if c >= 0.01 * n:
            assert cell in got
        if c < 0.009 * n:
            assert cell not in got
    for cell, est in got.items():
        assert abs(est - counts[cell]) <= 0.001 * n


def test_approximate_aggregates(spark, small, pings):
    got = density_jobs.approx_distinct_vehicles_per_cell_hour(spark, small).toPandas()
    p = pings[pings.vehicle_id.notna()].assign(c=lambda d: d.cell12.str[:6])
    exact = p.groupby(["hour", "c"]).apply(lambda g: len(set(zip(g.agency, g.vehicle_id))), include_groups=False)
    for r in got.itertuples():
        e = exact[(_naive(r.hour), r.cell)]
        assert abs(r.vehicles_est - e) <= max(1, 0.05 * e) and r.vehicles_est >= 1
    q = density_jobs.approx_report_age_quantiles(spark, small).toPandas()
    for r in q.itertuples():
        sel = pings[(pings.agency == r.agency) if r.agency is not None else pings.agency.isna()]
        vals = sorted(sel.seconds_since_report.dropna())
        n = len(vals)
        assert n == r.pings
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - qq * n) <= 0.01 * n + 1 for k in ranks)


def test_heatmap_requests_read_stored_density(spark, small, pings, scratch):
    path = os.path.join(scratch, "density")
    density_jobs.density_backfill(spark, small, path)
    got = density_jobs.heatmap_for_hour(spark, small, path).toPandas()
    req = spark.read.parquet(f"{small}/heatmap_requests.parquet").toPandas()
    import re
    want = {}
    counts = pings.assign(c=pings.cell12.str[:7]).groupby(["hour", "c"]).size()
    for r in req.itertuples():
        text = r.datetime_param
        if text is None or not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", text):
            continue
        try:
            h = dt.datetime(*map(int, re.split("[- :]", text)))
        except ValueError:
            continue
        if h.minute or h.second:
            continue
        if pd.Timestamp(h) in counts.index.get_level_values(0):
            for cell, n in counts.loc[pd.Timestamp(h)].items():
                want[(r.request_id, cell)] = 20 * n
    assert dict(((r.request_id, r.cell), r.weight) for r in got.itertuples()) == want


def test_refresh_late_hours_repairs_only_late_hours(spark, small, pings, scratch):
    from fleetgrid.sources.feed import read_pings
    path = os.path.join(scratch, "density")
    density_jobs.density_backfill(spark, small, path).count()
    timed = read_pings(spark, small, "published_at").select("observed_at", "published_at").toPandas()
    for c in timed.columns:
        timed[c] = pd.to_datetime(timed[c]).dt.tz_localize(None) if timed[c].dt.tz else timed[c]
    hour = timed["observed_at"].dt.floor("h")
    late = set(hour[timed["published_at"] >= hour + pd.Timedelta(minutes=70)])
    on_time = sorted(set(hour) - late)
    assert late and on_time
    # Made-up stale rows: one late hour counted before its late pings came, one on-time hour.
    stale_hour, kept_hour = min(late), on_time[0]
    fake = spark.createDataFrame(
        [(stale_hour.to_pydatetime(), 7, "zzzzzzz", 1, 0.0, 0.0, 0.0, 0.0),
         (kept_hour.to_pydatetime(), 7, "zzzzzzz", 1, 0.0, 0.0, 0.0, 0.0)],
        "window_start timestamp, cell_len int, cell string, ping_count bigint, lat double, lon double, "
        "lat_err double, lon_err double")
    tables.overwrite_density_windows(fake, path)

    got = density_jobs.density_refresh_late_hours(spark, small, path).toPandas()
    want = collections.Counter()
    for h, c in zip(pings["hour"], pings["cell12"]):
        if h in late:
            want[(h, 7, c[:7])] += 1
            want[(h, 8, c[:8])] += 1
    have = {(_naive(r.window_start), r.cell_len, r.cell): r.ping_count for r in got.itertuples()}
    assert have == dict(want)
    kept = tables.read_density(spark, path).where(
        F.col(tables.DENSITY_PARTITION) == int(kept_hour.value // 1000)).collect()
    assert [(r["cell"], r["ping_count"]) for r in kept] == [("zzzzzzz", 1)]
    again = density_jobs.density_refresh_late_hours(spark, small, path).count()
    assert again == len(got)
