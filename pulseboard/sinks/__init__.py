"""Sinks: CSV and Parquet folders, catalog tables and JDBC databases."""
