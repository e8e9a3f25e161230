"""Sinks for versioned Parquet tables, monthly database tables, CSV exports and scratch storage."""
