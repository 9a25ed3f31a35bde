"""Readers: Parquet tables, bronze CSV snapshots, the paged REST service."""
