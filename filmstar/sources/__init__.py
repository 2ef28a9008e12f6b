"""Data sources and sinks: Parquet directories, delivered files and warehouse tables."""
