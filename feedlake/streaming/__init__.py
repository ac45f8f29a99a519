"""File-source streaming jobs. None uses a watermark, so late data is never dropped.

Each ``start_`` function returns its active Structured Streaming queries. By default they process
all available data and stop; with an ``interval`` they keep running. Restarting a query with the
same checkpoint resumes it.
"""
