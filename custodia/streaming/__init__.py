"""Incremental versions of the per-person flags for records that arrive as a stream."""
