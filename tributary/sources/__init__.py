"""Readers and writers: snapshot documents, Parquet tables, CSV masters."""
