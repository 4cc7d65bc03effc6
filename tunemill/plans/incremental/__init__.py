"""Incremental jobs that update stored tables without a full refresh."""
