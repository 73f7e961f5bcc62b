"""As-of join of cart additions to the same user's next order, without generating all pairs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import HOUR, window_start

CONVERSION_WINDOW = HOUR


def get_placed_orders(orders: DataFrame) -> DataFrame:
    """Return one row per user and order timestamp, keeping the smallest order_id."""
    grouped = orders.groupBy(F.col("customer_id").alias("user_id"), "order_date")
    return grouped.agg(F.min("order_id").alias("order_id"))


def with_next_order(
    carts: DataFrame, placed_orders: DataFrame, max_delay: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Add order_id and order_date of the first order in ``[carted_at, carted_at + max_delay]``.

    Rows are grouped into time buckets of length ``max_delay``, and each order is replicated to its
    own bucket and the previous one. A descending window per user and bucket then backfills the next
    order onto each cart addition. The cost is linear, and bucketing limits skew from active users.
    """
    order_bucket = window_start("order_date", max_delay)
    bucketed_orders = placed_orders.select(
        "user_id",
        F.explode(F.array(order_bucket, order_bucket - max_delay)).alias("_slot"),
        F.col("order_date").alias("_time"),
        F.struct("order_date", "order_id").alias("_order"),
    )
    bucketed_carts = carts.withColumns(
        {"_slot": window_start("carted_at", max_delay), "_time": F.col("carted_at")}
    )
    lookahead_window = Window.partitionBy("user_id", "_slot").orderBy(F.desc("_time"))
    timeline = bucketed_carts.unionByName(
        bucketed_orders, allowMissingColumns=True
    ).withColumn("_next", F.min("_order").over(lookahead_window))
    next_order = F.when(
        F.col("_next.order_date") <= F.col("carted_at") + max_delay, F.col("_next")
    )
    return timeline.filter(F.col("_order").isNull()).select(
        *carts.columns,
        next_order["order_id"].alias("order_id"),
        next_order["order_date"].alias("order_date")
    )
