"""Batch alerts and diagnostics for the feed, the dead-letter queue and the tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlake.monitoring import alerts, dead_letters, drift, feed, tables
from eventlake.plans.defaults import DEAD_LETTERS_START, EXPORT_TIME, FEED_END
from eventlake.sources.exports import Exports


def alert_low_throughput(
    spark: SparkSession,
    data_dir: str,
    start: datetime = EXPORT_TIME,
    end: datetime = FEED_END,
    threshold: int = alerts.MIN_ORDERS_PER_WINDOW,
) -> DataFrame:
    """Return every five-minute window in the range, flagging those with too few valid orders."""
    return alerts.detect_low_throughput(
        Exports(spark, data_dir).messages(), start, end, threshold
    )


def alert_dlq_backlog(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEAD_LETTERS_START,
    end: datetime = EXPORT_TIME,
    threshold: int = alerts.MAX_BACKLOG,
    sustained_minutes: int = alerts.BACKLOG_MINUTES,
) -> DataFrame:
    """Return the dead-letter backlog per minute, flagging sustained breaches of ``threshold``."""
    dlq_messages = Exports(spark, data_dir).dead_letters()
    return alerts.detect_backlog(dlq_messages, start, end, threshold, sustained_minutes)


def alert_stalled_ingestion(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    start: datetime | None = None,
    max_gap: timedelta = tables.STALL_THRESHOLD,
) -> DataFrame:
    """Find each table's ingestion gaps longer than ``max_gap``, optionally since ``start``."""
    return tables.find_ingestion_stalls(
        Exports(spark, data_dir).tables(), now, start, max_gap
    )


def error_incidents(
    spark: SparkSession, data_dir: str, threshold: int = alerts.MAX_ERRORS_PER_MINUTE
) -> DataFrame:
    """Find periods of high error rate, with their size and the producer with the most errors."""
    return alerts.find_error_incidents(Exports(spark, data_dir).messages(), threshold)


def dlq_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters by error pattern, with an example of each."""
    return dead_letters.summarize_error_patterns(
        Exports(spark, data_dir).dead_letters()
    )


def dlq_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest unacknowledged dead letters for each error type."""
    return dead_letters.get_latest_samples(Exports(spark, data_dir).dead_letters())


def dlq_ageing(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Count dead letters that are handled, pending, about to expire or expired."""
    return dead_letters.summarize_ageing(Exports(spark, data_dir).dead_letters(), now)


def payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume and payload size percentiles per route and hour."""
    return feed.summarize_payload_sizes(Exports(spark, data_dir).messages())


def producer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, resent, invalid and schema-incompatible messages per producer and hour."""
    return feed.summarize_producer_quality(Exports(spark, data_dir).messages())


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long after their window events arrive, to help choose a watermark delay."""
    return feed.summarize_lateness(Exports(spark, data_dir).messages())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and products with at least 0.5% of all message deliveries."""
    return feed.find_hot_keys(Exports(spark, data_dir).messages())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each payload field and JSON type, when it was first seen, and whether a table has it."""
    return drift.detect_schema_drift(Exports(spark, data_dir).messages())


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily percentiles of the latency from event time to warehouse ingestion."""
    return tables.compute_ingestion_latency(Exports(spark, data_dir).tables())


def audit_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows for missing ingestion times, future times, null fields, wrong totals or signs."""
    return tables.audit_tables(Exports(spark, data_dir).tables())
