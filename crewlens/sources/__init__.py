"""Readers for the source tables, CSV exports and API responses."""
