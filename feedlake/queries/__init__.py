"""Every job and report as a function that takes a SparkSession and a directory of Parquet tables.

See ``dataset`` for the directory layout. The input is read-only: a query that runs a job does so
in a scratch directory and returns the job's output. ``sql`` defines equivalent SQL queries for
the tests.
"""
