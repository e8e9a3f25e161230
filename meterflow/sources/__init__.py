"""Readers for Parquet directories, databases and meter lists, each with an explicit schema."""
