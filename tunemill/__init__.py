"""Tunemill: ingest, clean, enrich, publish and profile a music catalogue on Spark."""

__version__ = "0.1.0"
