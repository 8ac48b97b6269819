"""Storage layer: atomic commits of Parquet directories, and shared scratch space."""
