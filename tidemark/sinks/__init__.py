"""Sinks: JSON topics/folders, keyed upserts, partitioned writes, nested Parquet."""
