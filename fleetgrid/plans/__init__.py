"""Named jobs. Each takes a SparkSession and the folder holding the input
tables, plus keyword parameters, and returns the result DataFrame."""
