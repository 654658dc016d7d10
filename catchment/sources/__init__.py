"""Readers and writers for text files, Parquet tables, catalog tables and persisted state."""
