"""Analytical reports on the catalogue's artists, awards and genres."""
