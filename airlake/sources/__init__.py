"""Readers and writers for the provider API, the raw zone, CSV exports, Parquet tables and databases."""
