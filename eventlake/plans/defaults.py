"""Default timestamps for the predefined queries."""

from datetime import datetime, timezone


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# When the warehouse, the lake and the dead letters were exported. The feed covers the next day.
EXPORT_TIME = _utc("2026-03-31 18:00")
FEED_END = _utc("2026-04-01 18:00")

LAKE_START = _utc("2026-03-25 00:00")
DEAD_LETTERS_START = _utc("2026-03-21 18:00")
BACKFILL_CLOCK = _utc("2026-04-02 00:00")
REPLAY_FROM = _utc("2026-04-01 06:30")
LAST_REFRESH = _utc("2026-03-30 00:00")
SCAN_START = _utc("2026-03-10 06:00")
SCAN_END = _utc("2026-03-17 06:00")
MAINTENANCE_TIME = _utc("2026-04-01 03:00")
FAULT_START = _utc("2026-03-27 09:30")
FAULT_END = _utc("2026-03-28 02:00")
DORMANT_BEFORE = _utc("2026-03-01 00:00")
WINDOWS_START = _utc("2026-03-26 10:17")
WINDOWS_END = _utc("2026-03-31 13:00")
DASHBOARD_READINGS = (_utc("2026-03-24 06:30"), EXPORT_TIME, _utc("2026-04-05 09:15"))

# Models are trained only on data from before these cutoffs.
RECOMMENDATION_CUTOFF = _utc("2026-03-17 00:00")
FORECAST_CUTOFF = _utc("2026-03-24 00:00")

ARCHIVE_PATTERN = "data/*.json"
