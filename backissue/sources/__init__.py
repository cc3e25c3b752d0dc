"""Data sources and sinks: Parquet directories, the content API and databases."""
