"""Readers for external data sources: a paginated API, JSON Lines files and Parquet files."""
