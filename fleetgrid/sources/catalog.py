"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data
folder. Reads go through ``spark.read.parquet`` so that filters and column
selections reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.session import prepare

TABLES = ("agencies", "feed_messages", "feed_snapshots", "location_docs", "map_viewports",
          "probe_points", "heatmap_requests", "cell_watchlist")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Tables whose rows carry heavy per-row work (JSON, XML, documents).
HEAVY_TABLES = ("feed_messages", "feed_snapshots", "location_docs")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; a heavy table in too few splits is spread over all cores."""
    prepare(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(spark, df) if name in HEAVY_TABLES else df


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer splits than the cluster has cores.

    A large table arrives in many splits and is left alone; a file written as
    one row group would otherwise be parsed by a single task. Column pruning
    and filters on stored columns still reach the scan below the exchange.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
