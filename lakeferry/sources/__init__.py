"""Data sources and sinks: Parquet tables, databases, topics, schemas and the catalog."""
