"""Track the conversion outcome of each cart addition from the activity and order streams.

Either side may arrive first, and arbitrarily late. A stream-stream join would need unbounded state
for both sides and could never retract an outcome. Instead, both sides are stored by event time,
and each micro-batch recomputes only the cart additions it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.operators.conversions import CONVERSION_WINDOW, with_next_order
from eventlake.operators.spans import TimeSpans
from eventlake.session import cached
from eventlake.sinks.keyed import KeyedTable
from eventlake.streaming.runner import Runner

_CART_KEY = ["user_id", "carted_at"]
_ORDER_KEY = ["order_date", "user_id", "order_id"]
_ORDER_SCHEMA = "user_id string, order_id string, order_date timestamp"
_OUTCOME_SCHEMA = "user_id string, carted_at timestamp, order_id string, order_date timestamp, abandoned boolean"


def track_conversions(
    activity: DataFrame,
    orders: DataFrame,
    outcomes: KeyedTable,
    runner: Runner,
    window: timedelta = CONVERSION_WINDOW,
) -> StreamingQuery:
    """Upsert each cart addition into ``outcomes`` with the user's next order, or as abandoned."""
    order_store = KeyedTable(
        outcomes.spark, runner.checkpoint / "orders", outcomes.small_bytes
    )
    order_store.create(StructType.fromDDL(_ORDER_SCHEMA), _ORDER_KEY)
    outcomes.create(StructType.fromDDL(_OUTCOME_SCHEMA), _CART_KEY, ["carted_at"])

    def update_outcomes(batch: DataFrame, load_id: str) -> None:
        with cached(batch.distinct()) as events:
            spans = TimeSpans.covering(events, "time")
            users = events.select("user_id").distinct()
            new_orders = events.filter("order_id IS NOT NULL").withColumnRenamed(
                "time", "order_date"
            )
            order_store.upsert(new_orders, load_id)
            affected = outcomes.read(
                spans.widened(before=window).hold("carted_at"), among=users
            )
            new_carts = events.filter("order_id IS NULL").withColumnRenamed(
                "time", "carted_at"
            )
            carts = (
                new_carts.select(_CART_KEY)
                .unionByName(affected.select(_CART_KEY))
                .distinct()
            )
            candidates = order_store.read(
                spans.widened(window, window).hold("order_date"), among=users
            )
            matched = with_next_order(carts, candidates, window)
            outcomes.upsert(
                matched.withColumn("abandoned", F.col("order_id").isNull()), load_id
            )

    cart_events = activity.filter("activity_type = 'add_to_cart'").selectExpr(
        "user_id", "timestamp AS time", "string(NULL) AS order_id"
    )
    order_events = orders.selectExpr(
        "customer_id AS user_id", "order_date AS time", "order_id"
    )
    return runner.start(cart_events.unionByName(order_events), update_outcomes)
