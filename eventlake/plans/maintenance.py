"""Maintenance jobs. Each creates and runs on its own scratch copy of the tables or the lake."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import matches_glob
from eventlake.functions.times import timestamp_lit
from eventlake.ingestion.streams import load_tables
from eventlake.maintenance import evolution, merging
from eventlake.maintenance.compaction import (
    DAY_KEY,
    TARGET_FILE_BYTES,
    compact,
    compute_daily_stats,
    is_day_closed,
    is_small_file,
)
from eventlake.maintenance.duplicates import deduplicate
from eventlake.maintenance.reconciliation import reconcile
from eventlake.maintenance.retention import drop_expired_partitions
from eventlake.maintenance.small_files import compact_table
from eventlake.maintenance.summaries import refresh_order_summary
from eventlake.plans import defaults
from eventlake.schemas import INGESTION_TIME, KINDS, ORDERS, EventKind
from eventlake.session import broadcast_if_small, run_in_parallel
from eventlake.sinks.dead_letters import DeadLetterFolder
from eventlake.sinks.keyed import KeyedTable
from eventlake.sinks.lake import Lake, with_window
from eventlake.sinks.warehouse import Warehouse
from eventlake.sources.archives import unpack
from eventlake.sources.exports import Exports
from eventlake.storage import Workspace
from eventlake.streaming.runner import Runner


def layout_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables partitioned by day and clustered, and return per-partition statistics."""
    _, warehouse = _create_scratch_warehouse(Exports(spark, data_dir))
    df = _union_tables(_stored(warehouse), "partition_day")
    return df.groupBy("table_name", "partition_day").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(time) AS first_time"),
        F.expr("max(time) AS last_time"),
        F.expr("min(key) AS min_key"),
        F.expr("max(key) AS max_key"),
    )


def scan_orders_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = defaults.SCAN_START,
    end: datetime | None = defaults.SCAN_END,
) -> DataFrame:
    """Read the stored orders in a time range, using partition pruning to skip other days."""
    warehouse = Warehouse(spark, Workspace.shared(spark) / "warehouse")
    warehouse.import_tables({ORDERS: Exports(spark, data_dir).table(ORDERS)})
    orders = warehouse.table(ORDERS).scan(start, end, strict=True)
    n_items = F.size("items.quantity").alias("n_items")
    return orders.select(
        "order_id", "customer_id", "order_date", "status", "total_amount", n_items
    )


def expire_partitions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.EXPORT_TIME,
    expiry_days: int = 45,
) -> DataFrame:
    """Drop partitions older than ``expiry_days``; return partition row counts before and after."""
    exports = Exports(spark, data_dir)
    workspace, warehouse = _create_scratch_warehouse(exports)
    for kind in KINDS:
        drop_expired_partitions(
            warehouse.table(kind), now, workspace.remove, expiry_days
        )
    return _compare_row_counts(exports, warehouse, "partition_day").selectExpr(
        "table_name", "partition_day", "n_after = 0 AS expired", "n_before", "n_after"
    )


def dedup_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tables and return daily row counts before and after."""
    exports = Exports(spark, data_dir)
    workspace, warehouse = _create_scratch_warehouse(exports)
    run_in_parallel(
        spark, lambda kind: deduplicate(warehouse.table(kind), workspace.remove), KINDS
    )
    return _compare_row_counts(
        exports,
        warehouse,
        "event_day",
        f"count_if(after AND {INGESTION_TIME} IS NULL) AS n_unstamped",
        f"max(if(after, {INGESTION_TIME}, NULL)) AS last_ingested",
    )


def merge_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into the tables with an insert-only merge and return daily insert counts."""
    exports = Exports(spark, data_dir)
    workspace, warehouse = _create_scratch_warehouse(exports)
    runner = Runner(workspace / "checkpoint")
    load_tables(
        exports.message_stream(), warehouse, runner, merge=True
    ).awaitTermination()
    return _compare_row_counts(exports, warehouse, "event_day").selectExpr(
        "table_name",
        "event_day",
        "n_before",
        "n_after - n_before AS n_inserted",
        "n_after",
    )


def merge_backfill_events(
    spark: SparkSession, data_dir: str, pattern: str = defaults.ARCHIVE_PATTERN
) -> DataFrame:
    """Backfill archived events missing from the tables and return the inserted events."""
    exports = Exports(spark, data_dir)
    _, warehouse = _create_scratch_warehouse(exports)
    lines = exports.archive_lines().filter(matches_glob("file_name", pattern))
    return merging.merge_archive(lines, warehouse).drop(INGESTION_TIME)


def restore_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert lake events missing from the tables and return them with ingestion timestamps."""
    exports = Exports(spark, data_dir)
    workspace, warehouse = _create_scratch_warehouse(exports)
    dead_letters = DeadLetterFolder(spark, workspace / "dead_letters")
    restored = merging.restore_from_lake(
        exports.lake_lines(), warehouse, dead_letters, "restore"
    )
    return restored.drop("n_lines")


def reconcile_lake_warehouse(
    spark: SparkSession, data_dir: str, since: datetime = defaults.LAKE_START
) -> DataFrame:
    """Count matched and missing records between the lake and the warehouse per table and hour."""
    exports = Exports(spark, data_dir)
    return reconcile(exports.lake_lines(), exports.tables(), since)


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, last_refresh: datetime = defaults.LAST_REFRESH
) -> DataFrame:
    """Build the order summary as of ``last_refresh``, then recompute only the changed days."""
    orders = Exports(spark, data_dir).table(ORDERS)
    since = timestamp_lit(last_refresh)
    summary = KeyedTable(spark, Workspace.shared(spark) / "order_summary")
    ingested_at = F.col(INGESTION_TIME)
    refresh_order_summary(
        orders.filter(ingested_at.isNull() | (ingested_at < since)), summary
    )
    refresh_order_summary(orders, summary, last_refresh)
    is_refreshed = F.coalesce(F.col("last_ingested") >= since, F.lit(False))
    return summary.read().withColumn("refreshed", is_refreshed).drop("last_ingested")


def compact_lake(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.EXPORT_TIME,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact lake files for closed days and return daily file counts before and after.

    Files too large to compact are counted but not copied, as each copy would run in a single task.
    """
    lines = Exports(spark, data_dir).lake_lines()
    workspace = Workspace.shared(spark)
    output_lines = with_window(lines.filter(matches_glob("file_name", "output/*/*")))
    file_sizes = output_lines.groupBy("file_name").agg(
        F.expr("sum(octet_length(line) + 1) AS file_bytes")
    )
    large_files = broadcast_if_small(file_sizes.filter(~is_small_file(target_bytes)))
    lake = Lake(spark, workspace / "lake")
    unpack(output_lines.join(large_files, "file_name", "left_anti"), lake.root)
    compact(lake, now, workspace.remove, target_bytes)

    large_file_lines = output_lines.join(large_files, "file_name", "left_semi")
    stats_before = compute_daily_stats(output_lines)
    stats_after = compute_daily_stats(
        lake.read().unionByName(large_file_lines, allowMissingColumns=True)
    )
    return (
        stats_before.select(*DAY_KEY, F.col("n_files").alias("n_files_before"))
        .join(stats_after.withColumnRenamed("n_files", "n_files_after"), DAY_KEY)
        .withColumn("closed", is_day_closed(now))
        .select(
            *DAY_KEY, "closed", "n_files_before", "n_lines", "n_bytes", "n_files_after"
        )
    )


def compact_warehouse_tables(
    spark: SparkSession, data_dir: str, now: datetime = defaults.FEED_END
) -> DataFrame:
    """Append the feed to the tables, then compact the resulting small files for closed days.

    Returns each partition's final row and file counts, and whether it was rewritten.
    """
    exports = Exports(spark, data_dir)
    workspace, warehouse = _create_scratch_warehouse(exports)
    runner = Runner(workspace / "checkpoint")
    load_tables(exports.message_stream(), warehouse, runner).awaitTermination()

    def compact_and_summarize(kind: EventKind) -> DataFrame:
        table = warehouse.table(kind)
        day = F.col(kind.day_column).alias("partition_day")
        rewritten_days = compact_table(table, now, workspace.remove)
        return (
            table.read()
            .select(F.lit(kind.table).alias("table_name"), day, "_metadata.file_name")
            .groupBy("table_name", "partition_day")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("file_name").alias("n_files"),
            )
            .withColumn(
                "rewritten", F.col("partition_day").cast("string").isin(rewritten_days)
            )
        )

    return reduce(
        DataFrame.unionByName, run_in_parallel(spark, compact_and_summarize, KINDS)
    )


def evolve_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new payload fields as table columns, backfill them from the lake, then load the feed.

    Returns one row per unknown field with the decision and counts of existing and new rows populated.
    """
    exports = Exports(spark, data_dir)
    workspace, warehouse = _create_scratch_warehouse(exports)
    lines = exports.lake_lines()
    payloads = exports.messages().select("data").union(lines.selectExpr("binary(line)"))
    proposals = evolution.propose_columns(payloads, warehouse.kinds())
    evolution.add_columns(warehouse, proposals)
    evolution.backfill_from_lake(warehouse, lines, workspace.remove)
    backfill_counts = evolution.count_populated_rows(warehouse, "n_past_rows")
    runner = Runner(workspace / "checkpoint")
    load_tables(exports.message_stream(), warehouse, runner).awaitTermination()
    return (
        proposals.join(backfill_counts, evolution.FIELD_KEY, "left")
        .join(
            evolution.count_populated_rows(warehouse, "n_rows"),
            evolution.FIELD_KEY,
            "left",
        )
        .withColumn("n_new_rows", F.expr("n_rows - n_past_rows"))
        .drop("n_rows")
        .fillna(0)
    )


def _create_scratch_warehouse(exports: Exports) -> tuple[Workspace, Warehouse]:
    workspace = Workspace.shared(exports.spark)
    warehouse = Warehouse(exports.spark, workspace / "warehouse")
    return workspace, warehouse.import_tables(exports.tables())


def _stored(warehouse: Warehouse) -> dict[EventKind, DataFrame]:
    tables = run_in_parallel(
        warehouse.spark, lambda kind: warehouse.table(kind).read(), KINDS
    )
    return dict(zip(KINDS, tables))


def _union_tables(tables: Mapping[EventKind, DataFrame], day_col: str) -> DataFrame:
    """Project all tables to a common schema and union them."""

    def select_common_columns(kind: EventKind, df: DataFrame) -> DataFrame:
        is_partitioned = kind.day_column in df.columns
        return df.select(
            F.lit(kind.table).alias("table_name"),
            F.to_date(kind.day_column if is_partitioned else kind.time_field).alias(
                day_col
            ),
            F.col(kind.time_field).alias("time"),
            F.col(kind.cluster_by[0]).alias("key"),
            INGESTION_TIME,
        )

    return reduce(
        DataFrame.unionByName,
        [select_common_columns(kind, df) for kind, df in tables.items()],
    )


def _compare_row_counts(
    exports: Exports, warehouse: Warehouse, day_col: str, *extra_aggs: str
) -> DataFrame:
    before = _union_tables(exports.tables(), day_col).withColumn("after", F.lit(False))
    after = _union_tables(_stored(warehouse), day_col).withColumn("after", F.lit(True))
    aggs = (
        "count_if(NOT after) AS n_before",
        "count_if(after) AS n_after",
        *extra_aggs,
    )
    return (
        before.unionByName(after).groupBy("table_name", day_col).agg(*map(F.expr, aggs))
    )
