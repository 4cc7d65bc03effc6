"""Data sources and sinks: files, stored tables, databases, CSV records and JSON responses."""
