"""Nightly warehouse maintenance, after which ingestion and downstream consumers can resume."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.maintenance.duplicates import deduplicate
from eventlake.maintenance.retention import NEVER_EXPIRE, drop_expired_partitions
from eventlake.maintenance.small_files import compact_table
from eventlake.schemas import KINDS, EventKind
from eventlake.session import run_in_parallel, materialise
from eventlake.sinks.tables import DayTable
from eventlake.sinks.warehouse import Warehouse
from eventlake.storage import RemoveFn


def run_maintenance(
    warehouse: Warehouse,
    now: datetime,
    remove: RemoveFn,
    expiry_days: int = NEVER_EXPIRE,
) -> DataFrame:
    """Drop expired partitions, deduplicate rows, and compact small files in closed partitions.

    Partitions that need no maintenance are not rewritten, and an interrupted run is safe to retry.
    Let downstream consumers catch up first, as expired days are also dropped from the journal.

    Returns ``n_expired`` and ``n_copies`` per table and day. These are differences between row
    counts before and after, so they are exact if maintenance runs between incremental loads.
    """

    def maintain_table(kind: EventKind) -> DataFrame:
        table = warehouse.table(kind)
        table.finish_rewrites(remove)
        initial_counts_df = _count_rows_per_day(table, "n_before")
        is_expired = (
            F.col("event_day")
            .cast("string")
            .isin(drop_expired_partitions(table, now, remove, expiry_days))
        )
        deduplicate(table, remove)
        compact_table(table, now, remove)
        n_removed = F.col("n_before") - F.zeroifnull("n_after")
        return initial_counts_df.join(
            _count_rows_per_day(table, "n_after"), "event_day", "left"
        ).select(
            F.lit(kind.table).alias("table_name"),
            "event_day",
            F.when(is_expired, n_removed).otherwise(0).alias("n_expired"),
            F.when(is_expired, 0).otherwise(n_removed).alias("n_copies"),
        )

    return reduce(
        DataFrame.unionByName, run_in_parallel(warehouse.spark, maintain_table, KINDS)
    )


def _count_rows_per_day(table: DayTable, count_column: str) -> DataFrame:
    grouped_by_day = table.read().groupBy(F.col(table.day_column).alias("event_day"))
    return materialise(grouped_by_day.agg(F.count("*").alias(count_column)))
