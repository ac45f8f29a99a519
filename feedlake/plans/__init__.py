"""Batch jobs. Each reads one storage layer, writes the next, and is safe to rerun."""
