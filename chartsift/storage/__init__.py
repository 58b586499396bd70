"""Result storage: shared scratch space, CSV and Parquet outputs, and incremental tables."""
