"""Ingest raw messages into the warehouse, the data lake and the dead-letter queue."""
