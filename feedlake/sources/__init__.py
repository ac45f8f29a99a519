"""Readers and writers for each storage layer. A location is any path or URI that Spark can read."""
