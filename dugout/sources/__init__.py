"""Data sources and sinks: the REST API, response parsing and Parquet storage."""
