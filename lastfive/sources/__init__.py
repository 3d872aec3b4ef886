"""Readers and writers for Parquet tables, CSV exports, raw data feeds and restartable outputs."""
