"""Cell counts and density tables.

Counts are taken once per (bucket, cell length, cell) in a single shuffle:
each ping's cells at all requested lengths are exploded into rows first, so
both lengths of the hourly table share one scan and one exchange. Partial
aggregation combines rows map-side, so a hot cell (a depot or a stuck unit)
never sends its rows through the shuffle one by one. Cells are decoded after
counting, once per output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgrid.functions import geohash

HEAT_SCALE = 20
DENSITY_COLUMNS = ("window_start", "cell_len", "cell", "ping_count", "lat", "lon", "lat_err", "lon_err")


def with_cells(pings: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "cell12") -> DataFrame:
    """Add the length-12 cell of each ping; shorter cells are its prefixes."""
    return geohash.with_cell12(pings, lat, lon, out)


def exploded_cells(lengths: Sequence[int], cell12: str = "cell12") -> Column:
    """array<struct<cell_len, cell>> of a ping's cells at the given lengths."""
    return F.array(*[F.struct(F.lit(n).alias("cell_len"), geohash.prefix(F.col(cell12), n).alias("cell"))
                     for n in lengths])


def counts_by_cell(pings12: DataFrame, bucket: Column | None, lengths: Sequence[int],
                   bucket_name: str = "window_start") -> DataFrame:
    """(bucket, cell_len, cell, ping_count) for pings that carry ``cell12``.

    Pings without a cell (unusable position) are not counted.
    """
    keyed = pings12.where(F.col("cell12").isNotNull())
    cols = [F.inline(exploded_cells(lengths))]
    if bucket is not None:
        cols.insert(0, bucket.alias(bucket_name))
    rows = keyed.select(*cols)
    keys = ([bucket_name] if bucket is not None else []) + ["cell_len", "cell"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("ping_count"))


def with_centres(counts: DataFrame, cell: str = "cell") -> DataFrame:
    """Add lat, lon (cell centre) and lat_err, lon_err (half height and width)."""
    b = "__fg_bounds"
    df = geohash.with_bounds(counts, cell, b)
    return df.withColumns({
        "lat": F.col(b)["lat"], "lon": F.col(b)["lon"],
        "lat_err": F.col(b)["lat_err"], "lon_err": F.col(b)["lon_err"],
    }).drop(b)


def density_rows(pings12: DataFrame, bucket: Column, lengths: Sequence[int] = (7, 8)) -> DataFrame:
    """Density rows (window_start, cell_len, cell, ping_count, lat, lon, lat_err, lon_err)."""
    counts = counts_by_cell(pings12, bucket, lengths)
    return with_centres(counts).select(*DENSITY_COLUMNS)


def heat_points(counts: DataFrame, scale: int = HEAT_SCALE) -> DataFrame:
    """Weight each counted cell by ``scale`` pings and place it at its centre."""
    return with_centres(counts).withColumn("weight", (F.col("ping_count") * F.lit(scale)).cast("bigint"))
