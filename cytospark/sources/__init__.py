"""Readers and writers: CSV, OWL/XML, Parquet tables and job outputs."""
