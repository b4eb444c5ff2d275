"""Readers for the warehouse's inputs: Parquet extracts, paged REST feeds,
relational snapshots and incremental document reads."""
