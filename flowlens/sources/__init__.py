"""Readers and writers: stored tables, raw CSV text, write-once Parquet stages."""
