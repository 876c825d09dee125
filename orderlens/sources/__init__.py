"""Connectors: Parquet and JDBC sources, table and CSV sinks."""
