"""Data sources and sinks: schemas, Parquet and CSV tables, scratch space and data generators."""
