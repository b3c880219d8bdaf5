"""Table sources and sinks: Parquet directories, databases and the store."""
