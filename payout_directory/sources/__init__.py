"""Data sources and sinks: Parquet folders, databases, sheets and the partner API."""
