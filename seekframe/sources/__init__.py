"""Storage layer: Parquet folders, the commit log that tracks them, and declared schemas."""
