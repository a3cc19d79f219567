"""Readers and writers: raw text files, Parquet tables, batch tables and reports."""
