"""Metrics and alerts windowed by publish time, which is a proxy for processing time.

The per-minute metrics accept both batch and streaming DataFrames. On a stream they accept
arbitrarily late rows; set a watermark on ``publish_time`` to let Spark evict old window state.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import (
    DAY,
    MINUTE,
    epoch_micros,
    timestamp_lit,
    to_micros,
)
from eventlake.monitoring.dead_letters import RETENTION
from eventlake.operators.conformance import conform, is_nonconforming
from eventlake.operators.ordering import running_total
from eventlake.operators.routing import (
    is_valid,
    may_match_kinds,
    route_counts,
    route_messages,
    table_name,
    with_event_time,
)
from eventlake.schemas import ORDERS
from eventlake.session import materialise

# Alert thresholds.
MAX_ERRORS_PER_MINUTE = 10
MAX_FAILED_INSERTS = 0
MIN_ORDERS_PER_WINDOW = 1
THROUGHPUT_WINDOW = 5 * MINUTE
MAX_BACKLOG = 100
BACKLOG_MINUTES = 5
INCIDENT_QUIET_TIME = 30 * MINUTE


def route_counters(messages: DataFrame) -> DataFrame:
    """Count orders, stock movements, activity, errors and fallback event times per minute."""
    return _aggregate_per_minute(
        with_event_time(route_messages(messages)), [], *route_counts()
    )


def error_rate(
    messages: DataFrame, threshold: int = MAX_ERRORS_PER_MINUTE
) -> DataFrame:
    """Count total and invalid messages per minute, and flag threshold breaches."""
    counts = F.count("*").alias("n_messages"), F.count_if(~is_valid()).alias("n_errors")
    per_minute = _aggregate_per_minute(route_messages(messages), [], *counts)
    return per_minute.withColumn("breach", F.col("n_errors") > threshold)


def insert_errors(
    messages: DataFrame, threshold: int = MAX_FAILED_INSERTS
) -> DataFrame:
    """Count valid events and schema mismatches per minute and table, and flag threshold breaches."""
    inserts = (
        conform(messages).filter(is_valid()).withColumn("table_name", table_name())
    )
    counts = F.count("*").alias("n_inserts"), F.count_if(is_nonconforming()).alias(
        "n_failed"
    )
    per_minute = _aggregate_per_minute(inserts, ["table_name"], *counts)
    return per_minute.withColumn("breach", F.col("n_failed") > threshold)


def detect_low_throughput(
    messages: DataFrame,
    start: datetime,
    end: datetime,
    threshold: int = MIN_ORDERS_PER_WINDOW,
    size: timedelta = THROUGHPUT_WINDOW,
) -> DataFrame:
    """Count valid orders per window, including empty windows, and flag those below ``threshold``."""
    publish_time = F.col("publish_time")
    period_messages = messages.filter(
        (publish_time >= timestamp_lit(start)) & (publish_time < timestamp_lit(end))
    )
    orders = route_messages(period_messages.filter(may_match_kinds(ORDERS))).filter(
        F.col("route") == ORDERS.route
    )
    return (
        generate_windows(messages.sparkSession, start, end, size)
        .join(orders.groupBy(window_number(start, end, size)).count(), "number", "left")
        .selectExpr("window_start", "coalesce(count, 0) AS n_orders")
        .withColumn("breach", F.col("n_orders") < threshold)
    )


def detect_backlog(
    dead_letters: DataFrame,
    start: datetime,
    end: datetime,
    threshold: int = MAX_BACKLOG,
    consecutive_minutes: int = BACKLOG_MINUTES,
) -> DataFrame:
    """Return the mean dead-letter backlog and alert status for every minute of a period.

    The alert fires once the mean has exceeded ``threshold`` for ``consecutive_minutes``.
    """
    minute_us = to_micros(MINUTE)
    day_us = to_micros(DAY)
    deltas = (
        _backlog_deltas(dead_letters, start, end)
        .groupBy(F.expr(f"at div {minute_us} AS number"))
        .agg(
            F.sum("step").alias("net"),
            F.expr(f"sum(step * (at % {minute_us})) AS not_yet"),
        )
    )
    closing_backlog = running_total(
        "net", [F.expr(f"number div {day_us // minute_us}")], ["number"]
    )
    per_minute = (
        generate_windows(dead_letters.sparkSession, start, end, MINUTE)
        .join(deltas, "number", "left")
        .fillna(0)
        .withColumn("waited", closing_backlog * minute_us - F.col("not_yet"))
        .selectExpr(
            "window_start",
            f"waited / {minute_us} AS mean_backlog",
            f"waited > {threshold * minute_us} AS breach",
        )
    )
    # Replicate each minute into every sliding alert window that contains it.
    replicated = per_minute.withColumn(
        "age", F.explode(F.lit(list(range(consecutive_minutes))))
    )
    return (
        replicated.groupBy(
            F.expr("timestampadd(MINUTE, age, window_start) AS window_start")
        )
        .agg(
            F.min_by("mean_backlog", "age").alias("mean_backlog"),
            F.min_by("breach", "age").alias("breach"),
            (F.count_if("breach") == consecutive_minutes).alias("firing"),
        )
        .filter(F.col("window_start") < timestamp_lit(end))
    )


def find_error_incidents(
    messages: DataFrame,
    threshold: int = MAX_ERRORS_PER_MINUTE,
    quiet_time: timedelta = INCIDENT_QUIET_TIME,
) -> DataFrame:
    """Sessionise error rate breaches into incidents, which end after ``quiet_time`` without one."""
    errors = route_messages(messages).filter(~is_valid())
    by_producer = materialise(
        _aggregate_per_minute(errors, ["producer"], F.count("*").alias("n"))
    )
    per_minute = by_producer.groupBy("window_start").agg(F.sum("n").alias("n"))
    gap_duration = f"{(MINUTE + quiet_time).total_seconds() - 1} seconds"
    # From here on there is one row per breaching minute, regardless of message volume.
    incidents = (
        per_minute.filter(F.col("n") > threshold)
        .groupBy(F.session_window("window_start", gap_duration))
        .agg(
            F.min("window_start").alias("started_at"),
            (F.max("window_start") + MINUTE).alias("ended_at"),
            F.count("*").alias("n_minutes"),
            F.sum("n").alias("n_errors"),
            F.max("n").alias("peak_errors"),
            F.collect_list("window_start").alias("minutes"),
        )
    )
    incident_cols = ["started_at", "ended_at", "n_minutes", "n_errors", "peak_errors"]
    top_producer = F.expr(
        "min(if(producer IS NULL, NULL, struct(-n, producer))).producer"
    )
    return (
        incidents.select(*incident_cols, F.explode("minutes").alias("window_start"))
        .join(by_producer, "window_start")
        .groupBy(*incident_cols, "producer")
        .agg(F.sum("n").alias("n"))
        .groupBy(*incident_cols)
        .agg(top_producer.alias("top_producer"))
    )


def generate_windows(
    spark: SparkSession, start: datetime, end: datetime, size: timedelta
) -> DataFrame:
    """Generate every ``window_start`` from ``start`` up to ``end``, with a zero-based ``number``."""
    n_windows = len(range(epoch_micros(start), epoch_micros(end), to_micros(size)))
    window_start = f"timestamp_micros({epoch_micros(start)} + id * {to_micros(size)}) AS window_start"
    return spark.range(n_windows).selectExpr("id AS number", window_start)


def window_number(start: datetime, end: datetime, size: timedelta) -> Column:
    """Return the ``number`` of a message's publish-time window, or null outside the period."""
    publish_time = F.col("publish_time")
    number = F.expr(
        f"(unix_micros(publish_time) - {epoch_micros(start)}) div {to_micros(size)}"
    )
    in_period = (publish_time >= timestamp_lit(start)) & (
        publish_time < timestamp_lit(end)
    )
    return F.when(in_period, number).alias("number")


def _aggregate_per_minute(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    per_minute = df.groupBy(F.window("publish_time", "1 minute"), *keys).agg(
        *aggregates
    )
    return per_minute.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def _backlog_deltas(
    dead_letters: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return +1 per enqueue and -1 per ack or expiry, ``at`` microseconds into the period.

    A pending dead letter gets a new +1 on each day it spans, so days can be summed independently.
    """
    start_us = epoch_micros(start)
    period_us = epoch_micros(end) - epoch_micros(start)
    day_us = to_micros(DAY)
    dequeue_time = F.least("ack_time", F.col("timestamp") + RETENTION)
    intervals = dead_letters.select(
        "letter_id",
        F.greatest(F.unix_micros("timestamp") - start_us, F.lit(0)).alias("begins"),
        F.least(F.unix_micros(dequeue_time) - start_us, F.lit(period_us)).alias("ends"),
    ).filter("begins < ends")
    days = f"sequence(begins div {day_us}, (ends - 1) div {day_us})"
    increments = f"transform({days}, day -> struct(greatest(begins, day * {day_us}) AS at, 1L AS step))"
    decrement = f"struct(ends AS at, if(ends % {day_us} = 0, 0L, -1L) AS step)"
    return intervals.distinct().selectExpr(
        f"inline(array_append({increments}, {decrement}))"
    )
