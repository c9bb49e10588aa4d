"""Input table readers and the Parquet stores that jobs write to."""
