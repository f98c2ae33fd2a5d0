"""Storage layer for results: Parquet, ORC and text directories with retry-safe writes."""
