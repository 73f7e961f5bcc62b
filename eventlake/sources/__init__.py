"""Readers for message feeds, text archives and table exports."""
