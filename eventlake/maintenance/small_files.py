"""Compact the small files that streaming writes leave in a table's closed day partitions."""

from datetime import datetime

from eventlake.functions.times import to_utc
from eventlake.sinks.tables import DayTable
from eventlake.storage import RemoveFn

SMALL_FILE_BYTES = 8 << 20


def compact_table(
    table: DayTable,
    now: datetime,
    remove: RemoveFn,
    small_bytes: int = SMALL_FILE_BYTES,
) -> list[str]:
    """Compact partitions before today that have multiple small files, and return their days.

    Rows are reclustered but otherwise unchanged. Larger files are not rewritten.
    """
    table.finish_rewrites(remove)
    days = [
        day
        for day, folder in table.partitions(before=to_utc(now).date()).items()
        if sum(size < small_bytes for size in table.data_files(folder).values()) > 1
    ]
    table.rewrite(lambda df: df, remove, days, smaller_than=small_bytes)
    return days
