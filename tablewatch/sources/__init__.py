"""Catalog tables, typed schemas and the Parquet sinks the jobs write to."""
