"""Reading the corpus tables, and the word rule that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.session import prepare
from fleetgrid.sources.catalog import spread, table_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table; a table in fewer splits than the cluster has cores is spread over them."""
    prepare(spark)
    return spread(spark, spark.read.parquet(table_path(data_dir, name)))
