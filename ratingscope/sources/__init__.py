"""Readers and writers: the Parquet tables, block-structured dump files, the Latin-1 catalog file and the stored ratings table."""
