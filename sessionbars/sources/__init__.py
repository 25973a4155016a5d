"""Readers and writers: stored tables, vendor CSV records and the Parquet bar store."""
