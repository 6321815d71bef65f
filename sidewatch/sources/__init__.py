"""Readers for the report archive, the watched inbox, the feed and the Parquet tables."""
