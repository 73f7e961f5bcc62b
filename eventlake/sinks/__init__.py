"""Sinks for warehouse tables, the data lake and dead letters."""
