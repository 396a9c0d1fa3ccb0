"""Readers and writers: Parquet tables, JSON-lines logs, profile history, JDBC."""
