"""The three rolling dashboards. Row counts include duplicates and status events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import DAY, timestamp_lit
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS
from eventlake.sinks.warehouse import Warehouse

ORDERS_LOOKBACK = 30 * DAY
STOCK_LOOKBACK = 7 * DAY
ENGAGEMENT_LOOKBACK = 7 * DAY
COUNTED_STATUSES = ("pending", "shipped", "delivered")

# A fixed timestamp, or an expression that is re-evaluated each time the result is read.
Now = datetime | Column


def lookback_start(now: Now, lookback: timedelta) -> Column:
    return (now if isinstance(now, Column) else timestamp_lit(now)) - lookback


def filter_recent(
    df: DataFrame, time_col: str, now: Now, lookback: timedelta
) -> DataFrame:
    """Keep rows at or after ``now - lookback``. There is no upper bound, so future rows remain."""
    return df.filter(F.col(time_col) >= lookback_start(now, lookback))


def order_day() -> Column:
    return F.to_date("order_date").alias("order_day")


def order_totals() -> list[Column]:
    """Return the order aggregates that can be computed incrementally: revenue and status counts."""
    return [
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
        *[F.expr(f"count_if(status = '{s}') AS {s}_orders") for s in COUNTED_STATUSES],
    ]


def aggregate_daily_orders(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute distinct order and customer counts, totals and ``extra_aggs`` per ``order_day``."""
    return orders.groupBy(order_day()).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        *order_totals(),
        *extra_aggs,
    )


def daily_order_summary(orders: DataFrame, now: Now) -> DataFrame:
    """Return daily order metrics for the last 30 days, newest first."""
    metrics = aggregate_daily_orders(
        filter_recent(orders, "order_date", now, ORDERS_LOOKBACK)
    )
    return metrics.orderBy(F.desc("order_day"))


def stock_totals() -> list[Column]:
    return [
        F.sum("quantity_change").alias("net_quantity_change"),
        F.count("*").alias("transaction_count"),
        F.max("timestamp").alias("last_update"),
    ]


def aggregate_stock_changes(movements: DataFrame, now: Now) -> DataFrame:
    """Compute the net stock change per product and warehouse over the last 7 days."""
    recent = filter_recent(movements, "timestamp", now, STOCK_LOOKBACK)
    return recent.groupBy("product_id", "warehouse_id").agg(*stock_totals())


def has_stock_decreased() -> Column:
    return F.col("net_quantity_change") < 0


def low_stock(movements: DataFrame, now: Now) -> DataFrame:
    """Return net stock decreases per product and warehouse over the last 7 days, largest first."""
    return (
        aggregate_stock_changes(movements, now)
        .filter(has_stock_decreased())
        .orderBy("net_quantity_change")
    )


def aggregate_engagement(
    activity: DataFrame, now: Now, user_count: Column
) -> DataFrame:
    """Aggregate events and ``user_count`` by day, activity and platform over the last 7 days."""
    day = F.to_date("timestamp")
    platform = F.col("metadata.platform")
    return (
        filter_recent(activity, "timestamp", now, ENGAGEMENT_LOOKBACK)
        .groupBy(day.alias("activity_day"), "activity_type", platform.alias("platform"))
        .agg(user_count.alias("unique_users"), F.count("*").alias("total_events"))
    )


def engagement(activity: DataFrame, now: Now) -> DataFrame:
    """Return engagement metrics with exact user counts, by descending day and event count."""
    metrics = aggregate_engagement(activity, now, F.count_distinct("user_id"))
    return metrics.orderBy(F.desc("activity_day"), F.desc("total_events"))


# Dashboard name -> (report function, event kind, lookback period).
DASHBOARDS = {
    "orders_daily_summary": (daily_order_summary, ORDERS, ORDERS_LOOKBACK),
    "inventory_low_stock": (low_stock, INVENTORY, STOCK_LOOKBACK),
    "user_engagement": (engagement, ACTIVITY, ENGAGEMENT_LOOKBACK),
}


def view_name(dashboard: str, prefix: str = "") -> str:
    return f"{prefix}v_{dashboard}"


def register_views(
    warehouse: Warehouse, now: Now | None = None, prefix: str = ""
) -> dict[str, list[str]]:
    """Register the tables and dashboards as temp views and return the view names for each table.

    If ``now`` is omitted, the lookback is relative to each query's execution time. As with any
    file-based table, run ``REFRESH TABLE`` on a view to pick up newly added files.
    """
    now = F.current_timestamp() if now is None else now
    views_by_table = {}
    for dashboard, (report_fn, kind, lookback) in DASHBOARDS.items():
        df = warehouse.table(kind).read_refreshable()
        recent = df.filter(
            F.col(kind.day_column) >= F.to_date(lookback_start(now, lookback))
        )
        views = {
            prefix + kind.table: df,
            view_name(dashboard, prefix): report_fn(recent, now),
        }
        for name, view in views.items():
            view.createOrReplaceTempView(name)
        views_by_table[kind.table] = list(views)
    return views_by_table
