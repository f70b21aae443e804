"""Readers and writers for Parquet tables, raw CSV and commit-based tables."""
