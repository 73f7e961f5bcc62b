"""Streaming queries. Each processes all available input, then returns its result table."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.monitoring import alerts, feed
from eventlake.plans.defaults import EXPORT_TIME, FEED_END
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS
from eventlake.sinks.keyed import KeyedTable
from eventlake.sources.exports import Exports
from eventlake.storage import Workspace
from eventlake.streaming.carts import track_conversions
from eventlake.streaming.dashboards import (
    track_daily_orders,
    track_engagement,
    track_low_stock,
)
from eventlake.streaming.order_state import track_orders
from eventlake.streaming.rolling import LOW_STOCK, RollingDashboard
from eventlake.streaming.runner import Runner
from eventlake.streaming.unique_events import (
    IDENTITY_COLUMNS,
    drop_resent,
    unique_events_table,
)
from eventlake.streaming.visits import track_visits


def route_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute ingestion counts for each route and for events with a fallback time."""
    return _run_streaming_aggregation(
        spark, data_dir, alerts.route_counters, "window_start"
    )


def alert_error_rate(
    spark: SparkSession, data_dir: str, threshold: int = alerts.MAX_ERRORS_PER_MINUTE
) -> DataFrame:
    """Count invalid messages per minute and flag counts above ``threshold``."""
    aggregate_fn = partial(alerts.error_rate, threshold=threshold)
    return _run_streaming_aggregation(spark, data_dir, aggregate_fn, "window_start")


def alert_insert_errors(
    spark: SparkSession, data_dir: str, threshold: int = alerts.MAX_FAILED_INSERTS
) -> DataFrame:
    """Count inserts per table and minute, and flag failure counts above ``threshold``."""
    aggregate_fn = partial(alerts.insert_errors, threshold=threshold)
    return _run_streaming_aggregation(
        spark, data_dir, aggregate_fn, "window_start", "table_name"
    )


def stream_events_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events per route and event-time minute, updating counts as late data arrives."""
    return _run_streaming_aggregation(
        spark, data_dir, feed.events_per_window, "route", "window_start"
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate event-to-publish latency percentiles per route and hour."""
    return _run_streaming_aggregation(
        spark, data_dir, feed.publication_delays, "route", "publish_hour"
    )


def stream_daily_orders(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute daily order metrics by streaming the orders table."""
    orders = Exports(spark, data_dir).table_stream(ORDERS)
    return _run_until_caught_up(spark, partial(track_daily_orders, orders, now))


def stream_low_stock(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Maintain the low-stock list, adding and removing products as stock movements arrive."""
    movements = Exports(spark, data_dir).table_stream(INVENTORY)
    return _run_until_caught_up(spark, partial(track_low_stock, movements, now))


def rolling_low_stock(
    spark: SparkSession, data_dir: str, now: datetime = FEED_END
) -> DataFrame:
    """Return the low-stock list as of ``now``, excluding movements before the rolling window."""
    workspace = Workspace.shared(spark)
    dashboard = RollingDashboard(
        spark, workspace / "minutes", LOW_STOCK, clock=lambda: now
    )
    movements = Exports(spark, data_dir).table_stream(INVENTORY)
    dashboard.track(movements, Runner(workspace / "checkpoint")).awaitTermination()
    return dashboard.read()


def stream_user_engagement(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute engagement metrics with approximate user counts by streaming the activity table."""
    activity = Exports(spark, data_dir).table_stream(ACTIVITY)
    return _run_until_caught_up(spark, partial(track_engagement, activity, now))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity, splitting on inactivity gaps of more than 30 minutes."""
    return _run_until_caught_up(
        spark, partial(track_visits, Exports(spark, data_dir).table_stream(ACTIVITY))
    )


def stream_cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart addition to an order within the next hour, or mark it as abandoned."""
    exports = Exports(spark, data_dir)
    activity = exports.table_stream(ACTIVITY)
    orders = exports.table_stream(ORDERS)
    return _run_until_caught_up(spark, partial(track_conversions, activity, orders))


def upsert_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each order's state from the orders table, then upsert changes from the feed."""
    exports = Exports(spark, data_dir)
    return _run_until_caught_up(
        spark, partial(track_orders, exports.table(ORDERS), exports.message_stream())
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and return each event's identity columns and message ID."""
    workspace = Workspace.shared(spark)
    events_table = unique_events_table(spark, workspace / "events")
    runner = Runner(workspace / "checkpoint")
    drop_resent(
        Exports(spark, data_dir).message_stream(), events_table, runner
    ).awaitTermination()
    return events_table.read().select(*IDENTITY_COLUMNS, "message_id")


def _run_until_caught_up(
    spark: SparkSession, start_query: Callable[[KeyedTable, Runner], StreamingQuery]
) -> DataFrame:
    workspace = Workspace.shared(spark)
    sink = KeyedTable(spark, workspace / "result")
    start_query(sink, Runner(workspace / "checkpoint")).awaitTermination()
    return sink.read()


def _run_streaming_aggregation(
    spark: SparkSession,
    data_dir: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    *key_cols: str
) -> DataFrame:
    aggregated = aggregate_fn(Exports(spark, data_dir).message_stream())
    return _run_until_caught_up(
        spark, lambda sink, runner: runner.keep_current(aggregated, sink, key_cols)
    )
