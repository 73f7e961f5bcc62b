"""Sessionize user activity by inactivity gap, accepting arbitrarily late events.

Spark's session windows need a watermark, which would drop late events and let a single future date
close every session. Instead, stored sessions are the state, and a micro-batch reopens nearby ones.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import MINUTE, window_start
from eventlake.operators.spans import TimeSpans
from eventlake.session import cached
from eventlake.sinks.keyed import DELETED, KeyedTable
from eventlake.streaming.runner import Runner

SESSION_GAP = 30 * MINUTE

_COUNTS = ("n_events", "n_views", "n_cart_adds")


def track_visits(
    activity: DataFrame,
    sessions: KeyedTable,
    runner: Runner,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Upsert one row per session into ``sessions``. A late event may extend one or merge two."""

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(_partial_sessions(batch_df, gap)) as new_df:
            lookup_spans = TimeSpans.covering(new_df, "started_at").widened(
                before=gap, after=2 * gap
            )
            nearby_df = sessions.read(
                lookup_spans.overlap("started_at", "ended_at"),
                among=new_df.select("user_id"),
            )
            sessions.upsert(_session_changes(nearby_df, new_df, gap), load_id)

    sessions.create(
        _partial_sessions(activity, gap).schema,
        ["user_id", "started_at"],
        ["started_at"],
    )
    return runner.start(
        activity.select("user_id", "activity_type", "timestamp"), upsert_batch
    )


def _partial_sessions(activity: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of length ``gap``.

    A user's events in one window always belong to the same session. This yields one row per user
    and window, however active the user is.
    """
    windowed_df = activity.groupBy(
        "user_id", window_start("timestamp", gap).alias("slot")
    ).agg(
        F.expr("min(timestamp) AS started_at"),
        F.expr("max(timestamp) AS ended_at"),
        F.expr("count(*) AS n_events"),
        F.expr("count_if(activity_type = 'view_product') AS n_views"),
        F.expr("count_if(activity_type = 'add_to_cart') AS n_cart_adds"),
    )
    return windowed_df.drop("slot")


def _session_changes(
    stored_df: DataFrame, new_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus delete markers for stored sessions merged into them."""
    combined_df = new_df.selectExpr("*", "true AS is_new").unionByName(
        stored_df.selectExpr("*", "false AS is_new")
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(F.col("started_at") > active_until + gap, F.lit(True))
    session_window = Window.partitionBy("user_id", "visit")
    aggregates = {name: F.sum(name).over(session_window) for name in _COUNTS}
    aggregates |= {
        "ended_at": F.max("ended_at").over(session_window),
        "changed": F.max("is_new").over(session_window),
    }
    return (
        combined_df.withColumn("opens", is_session_start)
        .withColumn("visit", F.count_if("opens").over(user_window))
        .withColumns(aggregates)
        .filter("changed AND (opens OR NOT is_new)")
        .withColumn(DELETED, ~F.col("opens"))
    )
