"""The full refresh and its stages: extract, clean, enrich and publish."""
