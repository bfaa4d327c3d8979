"""Readers for vendor files and Parquet tables, and writers for results."""
