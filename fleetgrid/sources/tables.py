"""Writers for the stored tables: location history and hourly density.

The density table is partitioned by ``window_us`` (the bucket start in UTC
microseconds), so one bucket is one folder: a lookup prunes to it and a
refresh replaces it without touching other buckets. The location table is
partitioned by UTC day. ``stored`` writes an intermediate table once to the
shared folder when several branches of a plan read it.
"""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.operators.density import DENSITY_COLUMNS
from fleetgrid.session import scratch_path

DENSITY_PARTITION = "window_us"


def _with_window_key(density: DataFrame) -> DataFrame:
    return density.withColumn(DENSITY_PARTITION, F.unix_micros(F.col("window_start")))


def replace_density_window(density: DataFrame, path: str, window_us: int) -> None:
    """Replace every row of one bucket (all cell lengths) with ``density``.

    Spark's overwrite of the bucket's own folder removes the old rows first,
    so a rerun leaves one copy and a bucket with no rows ends up empty.
    """
    rows = density.select(*DENSITY_COLUMNS)
    target = os.path.join(path, f"{DENSITY_PARTITION}={window_us}")
    rows.write.mode("overwrite").parquet(target)


def overwrite_density_windows(density: DataFrame, path: str) -> None:
    """Write ``density``, replacing exactly the buckets it holds rows for."""
    (_with_window_key(density.select(*DENSITY_COLUMNS)).hint("rebalance", DENSITY_PARTITION)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DENSITY_PARTITION).parquet(path))


DENSITY_SCHEMA = ("window_start timestamp, cell_len int, cell string, ping_count bigint, lat double, "
                  "lon double, lat_err double, lon_err double, window_us bigint")


def read_density(spark: SparkSession, path: str) -> DataFrame:
    """The density table; filter on ``window_us`` to prune to buckets.

    A table that has not been written yet reads as empty.
    """
    try:
        return spark.read.schema(DENSITY_SCHEMA).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], DENSITY_SCHEMA)


LOCATION_SCHEMA = ("msg_id bigint, agency string, vehicle_id string, route_tag string, direction_tag string, "
                   "lat double, lon double, loc struct<type:string,coordinates:array<double>>, heading double, "
                   "geohash5 string, geohash6 string, geohash7 string, geohash8 string, observed_at timestamp, "
                   "day date")


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """The location table without rejected messages; filter on ``day`` to prune to days."""
    return spark.read.schema(LOCATION_SCHEMA).parquet(path).where("day IS NOT NULL")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The messages that the ingest set aside in the location table, each with its reason."""
    rows = spark.read.schema("msg_id bigint, reason string, day date").parquet(path)
    return rows.where("day IS NULL").select("msg_id", "reason")


# The folders that ``stored`` has made in this process, by the table read from each.
_stored_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Branches that read the result share one computation of ``df`` (and its
    shuffles), and the lineage is cut, so a lost executor re-reads the table
    instead of recomputing it.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _stored_paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned, once everything that reads it has been written."""
    spark, path = table.sparkSession, table.sparkSession._jvm.org.apache.hadoop.fs.Path(_stored_paths.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
