"""Readers and writers: Parquet tables, CSV exports, log lines, sinks."""
