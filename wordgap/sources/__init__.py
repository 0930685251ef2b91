"""Readers and writers: Parquet tables, text and key/count files, CSV, catalog tables, results."""
