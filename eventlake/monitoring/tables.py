"""Table health monitoring: data quality checks, ingestion latency and ingestion stalls."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import (
    HOUR,
    MINUTE,
    epoch_micros,
    timestamp_lit,
    to_micros,
    micros_between,
    window_start,
)
from eventlake.operators.ordering import exact_percentiles
from eventlake.schemas import (
    ACTIVITY,
    INGESTION_TIME,
    INVENTORY,
    ORDERS,
    EventKind,
    nested_fields,
)
from eventlake.session import materialise

TOTAL_TOLERANCE = 0.005
STALL_THRESHOLD = HOUR


def _any_null(struct_expr: str, order_field: str) -> str:
    fields = nested_fields(ORDERS.schema[order_field].dataType)
    return " OR ".join(f"{struct_expr}.{field.name} IS NULL" for field in fields)


_ITEMS_TOTAL = (
    "aggregate(items, 0D, (total, item) -> total + item.quantity * item.price)"
)

# Table-specific checks for data quality issues that validation does not catch.
_TABLE_CHECKS = {
    ORDERS.table: {
        "null_field": f"exists(items, item -> {_any_null('item', 'items')})"
        f" OR {_any_null('shipping_address', 'shipping_address')}",
        "total_mismatch": f"abs(total_amount - {_ITEMS_TOTAL}) > {TOTAL_TOLERANCE}D",
    },
    INVENTORY.table: {
        "wrong_sign": "quantity_change > 0 AND reason IN ('sale', 'damage')"
        " OR quantity_change < 0 AND reason IN ('restock', 'return')",
    },
    ACTIVITY.table: {"no_session": "coalesce(metadata.session_id, '') = ''"},
}


def audit_tables(tables: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Count total and failing rows per table and check, scanning each table once."""

    def audit_table(kind: EventKind) -> DataFrame:
        checks = {
            "unstamped": f"{INGESTION_TIME} IS NULL",
            "future_time": f"{kind.time_field} > {INGESTION_TIME}",
            **_TABLE_CHECKS[kind.table],
        }
        failure_counts = [
            f"count_if({condition}) AS {name}" for name, condition in checks.items()
        ]
        return (
            tables[kind]
            .selectExpr("count(*) AS n_rows", *failure_counts)
            .unpivot("n_rows", list(checks), "check_name", "n_failed")
            .selectExpr(
                f"'{kind.table}' AS table_name", "check_name", "n_rows", "n_failed"
            )
        )

    return reduce(DataFrame.unionByName, map(audit_table, tables))


def compute_ingestion_latency(tables: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Compute exact percentiles of event-to-warehouse latency per table and ingestion day.

    For orders, only pending events count, since later events repeat the original order date.
    """

    def get_latencies(kind: EventKind) -> DataFrame:
        df = tables[kind].filter(F.col(INGESTION_TIME).isNotNull())
        if kind.table == ORDERS.table:
            df = df.filter("status = 'pending'")
        return df.select(
            F.lit(kind.table).alias("table_name"),
            F.to_date(INGESTION_TIME).alias("ingestion_day"),
            micros_between(kind.time_field, INGESTION_TIME).alias("latency"),
        )

    keys = ["table_name", "ingestion_day"]
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    latencies = reduce(DataFrame.unionByName, map(get_latencies, tables))
    totals = latencies.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(latency < 0) AS n_negative"),
        F.expr("max(latency) AS max_us"),
    )
    stats = totals.join(
        exact_percentiles(latencies, keys, "latency", percentiles), keys
    )
    return stats.select(*keys, "n_rows", "n_negative", *percentiles, "max_us")


def find_ingestion_stalls(
    tables: Mapping[EventKind, DataFrame],
    now: datetime,
    start: datetime | None = None,
    max_gap: timedelta = STALL_THRESHOLD,
) -> DataFrame:
    """Find gaps longer than ``max_gap`` in which a table received no rows.

    Each table is monitored from ``start`` if given, otherwise from its first ingestion timestamp
    or, if it has none, the earliest one in any other table. This detects a failed job from its
    output even when its counters have stopped reporting. A stall cannot fit inside a time bucket of
    length ``max_gap``, so only the first and last timestamps of each bucket need sorting.
    """
    timestamp_dfs = [
        df.select(
            F.lit(kind.table).alias("table_name"), F.col(INGESTION_TIME).alias("stamp")
        )
        for kind, df in tables.items()
    ]
    ingested = reduce(DataFrame.unionByName, timestamp_dfs).filter(
        F.col("stamp") <= timestamp_lit(now)
    )
    if start is not None:
        ingested = ingested.filter(F.col("stamp") >= timestamp_lit(start))
    active_buckets = ingested.groupBy(
        "table_name", window_start("stamp", max_gap).alias("slot")
    ).agg(F.min("stamp").alias("silent_until"), F.max("stamp").alias("last"))
    active_buckets = materialise(active_buckets.drop("slot"))
    first_times = dict(
        active_buckets.groupBy("table_name")
        .agg(F.min(F.unix_micros("silent_until")))
        .collect()
    )
    start_micros = (
        epoch_micros(start)
        if start
        else min(first_times.values(), default=epoch_micros(now))
    )
    boundaries = [(kind.table, epoch_micros(now)) for kind in tables]
    boundaries += [
        (kind.table, start_micros)
        for kind in tables
        if start or kind.table not in first_times
    ]
    boundaries_df = active_buckets.sparkSession.createDataFrame(
        boundaries, "table_name string, at long"
    )
    buckets = active_buckets.union(
        boundaries_df.select("table_name", *[F.timestamp_micros("at")] * 2)
    )
    previous_time = F.lag("last").over(
        Window.partitionBy("table_name").orderBy("silent_until", "last")
    )
    gap_micros = micros_between("silent_from", "silent_until")
    stalls = buckets.withColumn("silent_from", previous_time).filter(
        gap_micros > to_micros(max_gap)
    )
    return stalls.select(
        *("table_name", "silent_from", "silent_until"),
        (gap_micros / to_micros(MINUTE)).alias("silent_minutes"),
        (F.col("silent_until") == timestamp_lit(now)).alias("ongoing"),
    )
