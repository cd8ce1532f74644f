"""fleetgrid: vehicle-position analytics on Spark DataFrames.

The package turns transit feed data (XML fleet snapshots, JSON position
messages, stored location documents) into typed ping tables, indexes them by
geohash cell and Z-order key, and answers density, heat-map, live-map and
proximity questions with Spark SQL plans that scale with the input.

Layout:
  functions/  column expressions (grid codes, Z-order keys, strict parsing)
  sources/    readers and parsers for the feed tables, and table writers
  operators/  DataFrame -> DataFrame building blocks
  plans/      named jobs of (spark, data_dir) that read the input tables
  streaming/  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
