"""Batch maintenance jobs for the warehouse and lake, such as backfill, compaction and retention."""
