"""Exceptions raised by feedlake jobs."""


class FeedlakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(FeedlakeError):
    """A required argument or Spark setting is missing or invalid."""


class MissingInputError(FeedlakeError):
    """A required input table does not exist."""


class MissingColumnError(FeedlakeError):
    """An input table is missing a required column."""


class ConstraintError(FeedlakeError):
    """Loading the rows would violate a warehouse key constraint."""


class ConcurrentPublishError(FeedlakeError):
    """Another job published the same tables first; rerun against its version."""


class UnfinishedBatchError(FeedlakeError):
    """Another job failed while writing a batch, and only that job can complete it."""
