"""Readers and writers for XML extracts, CSV exports, Parquet tables and shared scratch space."""
