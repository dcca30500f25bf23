"""Batch jobs that compose the operators for the campus study.

Every job takes a Spark session and an input location, and returns a DataFrame. Jobs that write
data also take `output`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory holds reference DuckDB queries that the tests use to verify many of the results.
"""
