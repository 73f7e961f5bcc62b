"""Profile the message feed: payload sizes, producer quality, latency and hot keys."""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.text import digest
from eventlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    window_start,
)
from eventlake.operators.conformance import conform, is_nonconforming
from eventlake.operators.ordering import running_total
from eventlake.operators.routing import (
    FALLBACK,
    is_valid,
    route_messages,
    with_event_time,
)

# An event is assigned to the first band whose upper limit exceeds its lateness.
LATENESS_BANDS = {"on_time": timedelta(), "minute": MINUTE, "hour": HOUR, "day": DAY}

# Gives a quantile rank error of about 0.07 percent, using at most 100 KB.
_QUANTILE_SKETCH_SIZE = 4096
_SKETCH_MERGE_GROUPS = 256


def publish_hour() -> Column:
    return window_start("publish_time", HOUR).alias("publish_hour")


def summarize_payload_sizes(messages: DataFrame) -> DataFrame:
    """Return volume, exact size percentiles and the largest message per hour and route."""
    keys = ["publish_hour", "route"]
    size = F.octet_length("data").cast("bigint").alias("size")
    # An hour has far fewer distinct sizes than messages, so aggregate by size before sorting.
    per_size = (
        route_messages(messages)
        .groupBy(publish_hour(), "route", size)
        .agg(
            F.count_distinct("message_id").alias("n"),
            F.min("message_id").alias("first_id"),
        )
        .withColumn("reached", running_total("n", keys, ["size"]))
        .withColumn("total", F.sum("n").over(Window.partitionBy(*keys)))
    )
    return per_size.groupBy(*keys).agg(
        F.expr("sum(n) AS n_messages"),
        F.expr("sum(n * size) AS total_bytes"),
        F.expr("min(size) AS min_bytes"),
        F.expr("min(if(100 * reached >= 50 * total, size, NULL)) AS p50_bytes"),
        F.expr("min(if(100 * reached >= 99 * total, size, NULL)) AS p99_bytes"),
        F.expr("max(size) AS max_bytes"),
        F.expr("max_by(first_id, size) AS largest_message_id"),
    )


def summarize_producer_quality(messages: DataFrame) -> DataFrame:
    """Count deliveries, payloads and total, invalid and nonconforming messages per producer-hour."""
    quality_flags = (~is_valid()).alias("invalid"), is_nonconforming().alias("unfit")
    per_payload = (
        conform(messages)
        .groupBy(
            "producer", publish_hour(), digest("data").alias("payload"), *quality_flags
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("message_id").alias("messages"),
        )
    )
    metrics = per_payload.groupBy("producer", "publish_hour").agg(
        F.expr("sum(deliveries) AS n_deliveries"),
        F.expr("sum(messages) AS n_messages"),
        F.expr("count(*) AS n_payloads"),
        F.expr("sum(if(invalid, messages, 0)) AS n_invalid"),
        F.expr("sum(if(unfit, messages, 0)) AS n_unfit"),
    )
    return metrics.withColumn("invalid_share", F.expr("n_invalid / n_messages"))


def summarize_lateness(messages: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Count events per route and lateness band, measured from window end to publish time."""
    window = window_start("event_time", size).alias("window")
    lateness = micros_between(window, "publish_time") - to_micros(size)
    band = F.when(F.col("time_source") == FALLBACK, "no_time")
    band = band.when(F.col("event_time") > F.col("publish_time"), "future")
    for name, limit in LATENESS_BANDS.items():
        band = band.when(lateness < to_micros(limit), name)
    band_counts = (
        _valid_events_with_time(messages)
        .groupBy("route", band.otherwise("older").alias("band"), window)
        .agg(F.count_distinct("message_id").alias("n"))
        .groupBy("route", "band")
        .agg(F.sum("n").alias("n_events"), F.count("*").alias("n_windows"))
    )
    route_total = F.sum("n_events").over(Window.partitionBy("route"))
    return band_counts.withColumn("share", F.col("n_events") / route_total)


def events_per_window(messages: DataFrame, size: timedelta = MINUTE) -> DataFrame:
    """Count valid events and late arrivals per route and event-time window.

    Event times can be years off in either direction, so no watermark closes windows on a stream.
    """
    start = window_start("event_time", size)
    bounds = {"window_start": start, "window_end": start + size}
    windowed = _valid_events_with_time(messages).withColumns(bounds)
    return windowed.groupBy("route", "window_start", "window_end").agg(
        F.expr("count(*) AS n_events"),
        F.expr("count_if(publish_time >= window_end) AS n_late"),
    )


def publication_delays(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from event time to publish time, per route and hour."""
    delay = micros_between("event_time", "publish_time")
    hourly = (
        _valid_events_with_time(messages)
        .filter(F.col("time_source") != FALLBACK)
        .groupBy("route", F.window("publish_time", "1 hour"))
        .agg(
            F.count("*").alias("n_events"),
            F.min(delay).alias("min_us"),
            F.max(delay).alias("max_us"),
            F.kll_sketch_agg_bigint(delay, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    percentiles = [
        f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}_us"
        for p in (50, 95, 99)
    ]
    return hourly.selectExpr(
        "route",
        "window.start AS publish_hour",
        "n_events",
        "min_us",
        "max_us",
        *percentiles,
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all ordering keys with at least ``min_share`` of deliveries, and none below half that.

    Merges fixed-size frequent-item sketches in two stages instead of counting every key. Their
    error stays below a fifth of ``min_share``, so a threshold at three quarters of it is safe.
    """
    max_tracked = ceil(20 / min_share)
    top_k = ceil(2 / min_share)
    sketches = (
        messages.filter("ordering_key IS NOT NULL")
        .select(
            "ordering_key",
            (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(ordering_key, {max_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        # Group by a constant: on empty input, a global aggregate would combine no sketches and fail.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(n) AS total_rows"),
        )
    )
    return (
        sketches.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_rows"))
        .selectExpr("item AS ordering_key", "count AS est_rows", "total_rows")
    )


def _valid_events_with_time(messages: DataFrame) -> DataFrame:
    return with_event_time(route_messages(messages).filter(is_valid()))
