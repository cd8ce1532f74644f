"""Stored location documents, as an older loader wrote them.

A document holds ``bus_id, a_tag, route_tag, direction_tag``, a point
``loc = {type, coordinates: [lat, lon]}`` (latitude first) and the
observation time as text. A document is usable when its coordinates are
exactly two finite numbers with latitude in [-90, 90) and its time is
``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgrid.functions.coords import is_finite, valid_lat, wrap_lon
from fleetgrid.functions.text import to_timestamp_utc
from fleetgrid.sources.catalog import read_table

DOC_COLUMNS = ("doc_id", "vehicle_id", "agency", "route_tag", "direction_tag", "lat", "lon", "heading",
               "observed_at")


def typed_docs(docs: DataFrame) -> DataFrame:
    """Usable documents as typed location rows; replays stay separate rows."""
    coords = F.col("loc.coordinates")
    lat = F.element_at(coords, 1)
    lon = F.element_at(coords, 2)
    two = coords.isNotNull() & (F.size(coords) == 2)
    observed_at = to_timestamp_utc(F.col("datetime"))
    usable = two & F.coalesce(valid_lat(lat) & is_finite(lon), F.lit(False)) & observed_at.isNotNull()
    return docs.where(usable).select(
        "doc_id", F.col("bus_id").alias("vehicle_id"), F.col("a_tag").alias("agency"),
        "route_tag", "direction_tag", lat.alias("lat"), wrap_lon(lon).alias("lon"), "heading",
        observed_at.alias("observed_at"))


def read_typed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_docs(read_table(spark, data_dir, "location_docs"))


def replay_groups(docs: DataFrame) -> DataFrame:
    """(first_doc_id, copies) for documents stored more than once.

    Copies are equal in every column except doc_id, nulls equal to nulls;
    grouping treats NULLs as equal keys and compares arrays element by
    element.
    """
    keys = [c for c in docs.columns if c != "doc_id"]
    g = docs.groupBy(*keys).agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2).select("first_doc_id", "copies")


def first_copies(docs: DataFrame) -> DataFrame:
    """The raw documents with replayed copies removed (smallest doc_id kept)."""
    keys = [c for c in docs.columns if c != "doc_id"]
    return docs.groupBy(*keys).agg(F.min("doc_id").alias("doc_id")).select(*docs.columns)
