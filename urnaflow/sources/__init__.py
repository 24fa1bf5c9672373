"""Readers and sinks: delivered tables, staged Parquet tables and archives."""
