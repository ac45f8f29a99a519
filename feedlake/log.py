"""Structured progress logging to the ``feedlake`` logger, one JSON object per line."""

import json
import logging
from datetime import datetime, timezone

LOGGER = logging.getLogger("feedlake")


def log_event(event: str, **details: object) -> None:
    """Log a job progress event as JSON with a UTC timestamp."""
    now = datetime.now(timezone.utc).isoformat(timespec="seconds")
    LOGGER.info(json.dumps({"time": now, "event": event, **details}, default=str))
