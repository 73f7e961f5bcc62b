"""Alerts and diagnostics for the message feed, the dead-letter queue and the warehouse."""
