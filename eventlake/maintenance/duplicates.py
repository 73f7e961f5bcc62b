"""Remove duplicate rows caused by replays and retried inserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import INGESTION_TIME
from eventlake.sinks.tables import DayTable
from eventlake.storage import RemoveFn


def without_copies(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ingestion time, keeping the earliest ingestion time."""
    content_columns = [name for name in df.columns if name != INGESTION_TIME]
    return df.groupBy(*content_columns).agg(F.min(INGESTION_TIME).alias(INGESTION_TIME))


def deduplicate(
    table: DayTable, remove: RemoveFn, days: Sequence[str] | None = None
) -> list[str]:
    """Deduplicate the given day partitions (all by default) and return the days rewritten.

    Only partitions with duplicates are rewritten. Duplicates share a day and event time, so they
    are detected using those and a content hash instead of comparing full rows.
    """
    table.finish_rewrites(remove)
    day = F.col(table.day_column).cast("string").alias("day")
    df = table.read() if days is None else table.read().filter(day.isin(list(days)))
    content = F.struct(*(name for name in table.schema.names if name != INGESTION_TIME))
    counts_df = df.groupBy(
        day, table.time_field, F.xxhash64(F.to_json(content))
    ).count()
    affected_days = sorted(
        row.day
        for row in counts_df.filter("count > 1").select("day").distinct().collect()
    )
    table.rewrite(without_copies, remove, affected_days)
    return affected_days
