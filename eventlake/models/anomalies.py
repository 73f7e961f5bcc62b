"""Detect hourly traffic and error anomalies against an hour-of-day and weekday baseline.

Static alerts use the same threshold day and night, so they miss a tripled error rate at four in
the morning, or an evening with half the usual orders.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import DAY, HOUR, MINUTE, timestamp_lit, window_start
from eventlake.monitoring.alerts import MAX_ERRORS_PER_MINUTE, THROUGHPUT_WINDOW
from eventlake.operators.routing import route_messages
from eventlake.schemas import ERROR_ROUTE, INGESTION_TIME, ORDERS, ROUTES, EventKind
from eventlake.session import materialise

ANOMALY_THRESHOLD = 3.5
# A smaller deviation is also an anomaly if it is sustained: the rolling mean score over this many
# hours, with each score clipped to twice the threshold, must exceed the threshold.
SUSTAINED_ANOMALY_HOURS = 12
SUSTAINED_ANOMALY_THRESHOLD = 1.25


def get_arrivals(
    tables: Mapping[EventKind, DataFrame],
    dead_letters: DataFrame,
    messages: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return each arrival's ``route`` and ``time``, from storage before ``now``, then the feed."""
    stored = [
        df.select(F.lit(kind.route).alias("route"), F.col(INGESTION_TIME).alias("time"))
        for kind, df in tables.items()
    ]
    failures = dead_letters.select("letter_id", "timestamp").distinct()
    stored.append(failures.selectExpr(f"'{ERROR_ROUTE}' AS route", "timestamp AS time"))
    history = reduce(DataFrame.unionByName, stored).filter(
        F.col("time") < timestamp_lit(now)
    )
    live = route_messages(messages.filter(F.col("publish_time") >= timestamp_lit(now)))
    return history.unionByName(live.selectExpr("route", "publish_time AS time"))


def score_hours(arrivals: DataFrame, now: datetime, end: datetime) -> DataFrame:
    """Compute an anomaly score per route and hour up to ``end``, including empty hours.

    The expected count is derived from the product of an hour-of-day median and a weekday median.
    Using medians and excluding days on which a route had no events keeps past incidents out of the
    baseline. The baseline is fitted on all history before the hour containing ``now``.

    ``score`` is a robust z-score of the square root of the count, which has the same variance day
    and night. ``level`` is the ratio of actual to expected events over the last 24 hours, and
    ``lasting`` flags a deviation that has been sustained for hours.
    """
    sqrt_count = F.sqrt(F.col("n_events") + 3 / 8)
    score = F.col("score")
    is_past = F.col("hour") < window_start(timestamp_lit(now), HOUR)
    day_window = Window.partitionBy("route", F.to_date("hour"))
    in_baseline = is_past & (
        F.sum(F.when(is_past, F.col("n_events"))).over(day_window) > 0
    )

    def baseline_median(value: Column, default: float, *keys: Column) -> Column:
        baseline_value = F.when(F.col("teaches"), value)
        return F.coalesce(
            F.median(baseline_value).over(Window.partitionBy("route", *keys)),
            F.lit(default),
        )

    def rolling_sum(value: Column | str, hours: int) -> Column:
        route_window = Window.partitionBy("route").orderBy("hour")
        return F.sum(value).over(route_window.rowsBetween(1 - hours, 0))

    clipped_score = F.signum(score) * F.least(
        F.abs(score), F.lit(2 * SUSTAINED_ANOMALY_THRESHOLD)
    )
    drift = (
        rolling_sum(clipped_score, SUSTAINED_ANOMALY_HOURS) / SUSTAINED_ANOMALY_HOURS
    )
    is_sustained = (F.signum(score) * drift > SUSTAINED_ANOMALY_THRESHOLD) & (
        F.abs(score) > SUSTAINED_ANOMALY_THRESHOLD / 2
    )
    level = F.try_divide(
        *(rolling_sum(name, DAY // HOUR) for name in ("n_events", "expected_events"))
    )
    # A route has one row per hour, so these windows stay small at any volume.
    scored = (
        _aggregate_hourly(arrivals, now, end)
        .withColumn("teaches", in_baseline)
        .withColumn(
            "usual", baseline_median(sqrt_count, (3 / 8) ** 0.5, F.hour("hour"))
        )
        .withColumn(
            "usual",
            F.col("usual")
            * baseline_median(sqrt_count / F.col("usual"), 1, F.weekday("hour")),
        )
        .withColumn(
            "expected_events", F.expr("greatest(round(usual * usual - 3 / 8, 9), 0)")
        )
        .withColumn("departure", 2 * (sqrt_count - F.col("usual")))
        .withColumn(
            "spread",
            F.greatest(1.4826 * baseline_median(F.abs("departure"), 0), F.lit(1.0)),
        )
        .withColumn("score", F.expr("departure / spread"))
        .withColumns({"level": level, "lasting": is_sustained})
    )
    is_anomaly = f"(abs(score) > {ANOMALY_THRESHOLD} OR lasting)"
    return scored.selectExpr(
        *("route", "hour", "n_events", "expected_events", "level", "score", "lasting"),
        f"if({is_anomaly}, if(score > 0, 'spike', 'drop'), NULL) AS anomaly",
        f"{is_anomaly} AND NOT fixed_alert AS missed_by_fixed_alerts",
    )


def _aggregate_hourly(arrivals: DataFrame, now: datetime, end: datetime) -> DataFrame:
    """Return event counts and static alert flags per route and hour, including empty hours.

    Each route starts at its first event or at ``now``, whichever is earlier.
    """
    counts = materialise(
        arrivals.filter(F.col("time") < timestamp_lit(end))
        .groupBy("route", window_start("time", MINUTE).alias("minute"))
        .count()
        .groupBy("route", window_start("minute", HOUR).alias("hour"))
        .agg(
            F.sum("count").alias("n_events"),
            F.max("count").alias("peak"),
            F.size(F.collect_set(window_start("minute", THROUGHPUT_WINDOW))).alias(
                "busy_windows"
            ),
        )
    )
    fallback_starts = arrivals.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit([*ROUTES, ERROR_ROUTE])), window_start(timestamp_lit(now), HOUR)
    )
    hour_sequence = F.sequence(
        F.least(F.min("hour"), timestamp_lit(end)), timestamp_lit(end), F.lit(HOUR)
    )
    time_spine = (
        counts.select("route", "hour")
        .union(fallback_starts)
        .groupBy("route")
        .agg(F.explode(hour_sequence).alias("hour"))
        .filter(F.col("hour") < timestamp_lit(end))
    )
    too_many_errors = f"route = '{ERROR_ROUTE}' AND peak > {MAX_ERRORS_PER_MINUTE}"
    too_few_orders = (
        f"route = '{ORDERS.route}' AND busy_windows < {HOUR // THROUGHPUT_WINDOW}"
    )
    hourly = time_spine.join(counts, ["route", "hour"], "left").fillna(0)
    return hourly.selectExpr(
        "route",
        "hour",
        "n_events",
        f"{too_many_errors} OR {too_few_orders} AS fixed_alert",
    )
