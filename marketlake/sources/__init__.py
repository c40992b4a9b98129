"""Scans and writers: stored Parquet tables (single or by year), JDBC pulls split by year, landed
JSON pages and the append-only run log."""
