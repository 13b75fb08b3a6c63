"""Readers and writers: Parquet tables, typed CSV, zipped feeds, ledgers, submissions."""
