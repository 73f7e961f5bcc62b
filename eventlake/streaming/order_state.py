"""Maintain each order's current state from late, duplicate or out-of-order status events."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.conformance import conform_valid_events, to_table_rows
from eventlake.schemas import INGESTION_TIME, ORDER_STATUSES, ORDERS
from eventlake.session import cached
from eventlake.sinks.keyed import KeyedTable
from eventlake.streaming.runner import Runner

_STATE_COLUMNS = (
    "order_id",
    "status",
    "customer_id",
    "order_date",
    "total_amount",
    "arrived_at",
)
_TIE_BREAKS = ("arrived_at", "total_amount", "order_date", "customer_id", "status")
_ID_RANGES = 64


def get_most_advanced_states(states: DataFrame) -> DataFrame:
    """Return the state with the most advanced status per order, breaking ties by latest arrival.

    This is a max aggregation, so duplicates, event order and batching do not affect the result.
    """
    rank = F.array_position(F.lit(list(ORDER_STATUSES)), F.col("status")).alias(
        "progress"
    )
    max_states = states.groupBy("order_id").agg(
        F.max(F.struct(rank, *_TIE_BREAKS)).alias("best")
    )
    return max_states.select("order_id", "best.*").select(*_STATE_COLUMNS)


def id_range_filter(states: DataFrame) -> Column:
    """Build a pushdown predicate that covers every order ID in ``states``.

    IDs tend to increase over time and the state table is sorted by ID, so one range per order date
    lets the scan skip most of the table, even when some events refer to very old orders.
    """
    day_bucket = F.pmod(F.unix_date(F.to_date("order_date")), F.lit(_ID_RANGES))
    ranges = (
        states.groupBy(day_bucket).agg(F.min("order_id"), F.max("order_id")).collect()
    )
    predicates = [
        F.col("order_id").between(min_id, max_id) for _, min_id, max_id in ranges
    ]
    return reduce(or_, predicates, F.lit(False))


def track_orders(
    history: DataFrame, messages: DataFrame, state: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Bootstrap ``state`` from the orders table on first run, then upsert orders from the feed."""

    def upsert_batch(batch: DataFrame, load_id: str) -> None:
        with cached(get_most_advanced_states(batch)) as updates:
            existing = state.read(
                id_range_filter(updates), among=updates.select("order_id")
            )
            state.upsert(
                get_most_advanced_states(updates.unionByName(existing)), load_id
            )

    historical_states = _to_order_states(history)
    state.create(historical_states.schema, ["order_id"])
    if state.last_load is None:
        state.upsert(get_most_advanced_states(historical_states), "history")
    events = conform_valid_events(messages, [ORDERS]).withColumn(
        INGESTION_TIME, F.col("publish_time")
    )
    return runner.start(_to_order_states(to_table_rows(events, ORDERS)), upsert_batch)


def _to_order_states(orders: DataFrame) -> DataFrame:
    return orders.withColumnRenamed(INGESTION_TIME, "arrived_at").select(
        *_STATE_COLUMNS
    )
