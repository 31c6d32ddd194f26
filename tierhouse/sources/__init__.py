"""Data sources and sinks: drop directories, Parquet datasets and the warehouse directory."""
