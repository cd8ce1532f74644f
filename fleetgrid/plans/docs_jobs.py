"""Jobs over the stored location documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgrid.functions import grid_sql as gsql
from fleetgrid.sources import location_docs as ld
from fleetgrid.sources.catalog import read_table


def location_docs_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents as a typed location table, unusable ones dropped."""
    return ld.read_typed_docs(spark, data_dir)


def replayed_location_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents stored more than once by replayed batches."""
    return ld.replay_groups(read_table(spark, data_dir, "location_docs"))


def location_docs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed history rebuilt with replayed copies removed.

    Copies are found on the raw documents (every column but doc_id), the
    smallest doc_id of each group is kept, then the survivors are typed.
    Distinct reports that merely share a vehicle and a position stay.
    """
    return ld.typed_docs(ld.first_copies(read_table(spark, data_dir, "location_docs")))


# DuckDB statements of the document jobs, used as independent checks in tests.
LOCATION_DOCS_TYPED_SQL = f"""
WITH d AS (
  SELECT *, loc.coordinates[1] AS lat, loc.coordinates[2] AS lon_raw,
         CASE WHEN regexp_full_match(datetime,
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
              THEN TRY_CAST(datetime AS TIMESTAMP) END AS observed_at
  FROM location_docs
  WHERE loc.coordinates IS NOT NULL AND len(loc.coordinates) = 2
)
SELECT doc_id, bus_id AS vehicle_id, a_tag AS agency, route_tag, direction_tag, lat,
       {gsql.wrap_lon('lon_raw')} AS lon, heading, observed_at
FROM d
WHERE {gsql.usable('lat', 'lon_raw')} AND observed_at IS NOT NULL
"""

REPLAYED_LOCATION_DOCS_SQL = """
SELECT min(doc_id) AS first_doc_id, count(*) AS copies
FROM location_docs
GROUP BY bus_id, a_tag, route_tag, direction_tag, loc, heading, datetime
HAVING count(*) >= 2
"""

LOCATION_DOCS_DEDUP_SQL = f"""
WITH typed AS ({LOCATION_DOCS_TYPED_SQL}),
firsts AS (
  SELECT min(doc_id) AS doc_id FROM location_docs
  GROUP BY bus_id, a_tag, route_tag, direction_tag, loc, heading, datetime
)
SELECT typed.* FROM typed JOIN firsts USING (doc_id)
"""
