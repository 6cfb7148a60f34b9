"""Batch jobs that publish files or tables: export, load, sample, ingest, update and tile."""
