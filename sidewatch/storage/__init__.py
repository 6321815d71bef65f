"""Storage layer: Parquet tables with atomic commits, scratch space and database connectors."""
