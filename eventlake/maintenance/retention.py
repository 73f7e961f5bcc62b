"""Drop day partitions that are older than a table's retention period."""

from datetime import datetime, timedelta

from eventlake.functions.times import to_utc
from eventlake.sinks.tables import DayTable
from eventlake.storage import Location, RemoveFn

NEVER_EXPIRE = 0


def find_expired_partitions(
    table: DayTable, now: datetime, expiry_days: int = NEVER_EXPIRE
) -> dict[str, Location]:
    """Map each day more than ``expiry_days`` before today to its folder, without reading rows."""
    if expiry_days < 0:
        raise ValueError("expiry_days must not be negative; 0 keeps partitions forever")
    if expiry_days == NEVER_EXPIRE:
        return {}
    return table.partitions(before=to_utc(now).date() - timedelta(days=expiry_days))


def drop_expired_partitions(
    table: DayTable, now: datetime, remove: RemoveFn, expiry_days: int = NEVER_EXPIRE
) -> list[str]:
    """Drop expired partitions from the table and its journal, and return the table's dropped days."""
    table_partitions = find_expired_partitions(table, now, expiry_days)
    journal_partitions = find_expired_partitions(table.journal, now, expiry_days)
    for folder in (*journal_partitions.values(), *table_partitions.values()):
        remove(folder)
    return list(table_partitions)
