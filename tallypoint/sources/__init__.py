"""Readers for text files and typed Parquet tables."""
