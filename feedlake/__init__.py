"""Incremental ingestion, enrichment, warehousing and analytics of news feeds on Spark.

The layers build on each other in this order:

``functions``  column expressions: timestamps, JSON, text, topics
``sources``    readers and writers for each storage layer
``operators``  DataFrame-to-DataFrame transformations
``models``     topic classification, theme discovery and volume forecasting
``plans``      batch jobs that move data between storage locations
``streaming``  file-based streaming versions of the same jobs
``queries``    every job and report, ready to run on a directory of Parquet tables
"""

__version__ = "0.1.0"
