"""Readers and writers for Parquet datasets, CSV, JSON documents, JDBC and the session catalog."""
