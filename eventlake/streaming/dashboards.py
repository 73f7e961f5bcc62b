"""Dashboards with a fixed as-of time, updated incrementally as rows are appended to the tables.

Rows can arrive days late or be dated years ahead, so no watermark is set and no late rows are
dropped. State holds one small entry per result row. For a sliding window, see ``rolling``.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.sketches import distinct_sketch
from eventlake.reports import dashboards
from eventlake.schemas import KINDS, EventKind
from eventlake.sinks.keyed import DELETED, KeyedTable
from eventlake.sinks.warehouse import Warehouse
from eventlake.streaming.runner import Runner


def track_daily_orders(
    orders: DataFrame, now: datetime, result: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Maintain daily row counts, revenue and status counts."""
    recent = dashboards.filter_recent(
        orders, "order_date", now, dashboards.ORDERS_LOOKBACK
    )
    by_day = recent.groupBy(dashboards.order_day())
    metrics = by_day.agg(F.count("*").alias("n_rows"), *dashboards.order_totals())
    return runner.keep_current(metrics, result, ["order_day"])


def track_low_stock(
    movements: DataFrame, now: datetime, result: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Maintain the low-stock list. Restocked products are removed from it but remain in state."""
    changes = dashboards.aggregate_stock_changes(movements, now).withColumn(
        DELETED, ~dashboards.has_stock_decreased()
    )
    return runner.keep_current(changes, result, ["product_id", "warehouse_id"])


def track_engagement(
    activity: DataFrame, now: datetime, result: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Maintain engagement metrics, estimating unique users with fixed-size HLL sketches."""
    unique_users = F.hll_sketch_estimate(distinct_sketch("user_id"))
    metrics = dashboards.aggregate_engagement(activity, now, unique_users)
    return runner.keep_current(
        metrics, result, ["activity_day", "activity_type", "platform"]
    )


def count_rows_per_day(tables: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Count rows (``n_rows``) per table and event date, for batch or streaming DataFrames."""
    event_days = [
        df.selectExpr(
            f"'{kind.table}' AS table_name", f"date({kind.time_field}) AS event_day"
        )
        for kind, df in tables.items()
    ]
    df = reduce(DataFrame.unionByName, event_days)
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))


def track_row_counts(
    warehouse: Warehouse, result: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Count every appended row exactly once. Table maintenance does not affect the counts."""
    counts = count_rows_per_day(
        {kind: warehouse.table(kind).follow() for kind in KINDS}
    )
    return runner.keep_current(counts, result, ["table_name", "event_day"])
