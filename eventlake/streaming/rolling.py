"""Dashboards over a sliding window that advances with the clock, even when no rows arrive.

A stateless job aggregates each micro-batch by event-time minute and appends to a rollup table.
Reads merge the rollups in the current lookback window, scanning only the relevant day partitions.
The rollup table is compacted and expired like any other table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.sketches import distinct_sketch
from eventlake.functions.times import MINUTE, to_utc, window_start
from eventlake.reports import dashboards
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS, EventKind
from eventlake.sinks.tables import DayTable
from eventlake.storage import Location
from eventlake.streaming.runner import Runner

_STATUS_COUNTS = [f"{status}_orders" for status in dashboards.COUNTED_STATUSES]


@dataclass(frozen=True)
class RollupSpec:
    """Defines how a dashboard pre-aggregates rows by ``minute`` and merges the partial results."""

    kind: EventKind
    horizon: timedelta
    condense: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RollingDashboard:
    spark: SparkSession
    folder: Location
    figures: RollupSpec
    clock: Callable[[], datetime] = partial(datetime.now, timezone.utc)

    def track(self, stream: DataFrame, runner: Runner) -> StreamingQuery:
        """Append per-minute rollups of ``stream``, including arbitrarily late rows."""
        minutes = self.minutes
        return runner.start(
            stream,
            lambda batch, load_id: minutes.append(self._condensed(batch), load_id),
        )

    def read(self) -> DataFrame:
        """Return the dashboard as of the current clock time, truncated to the minute."""
        now = to_utc(self.clock()).replace(second=0, microsecond=0)
        return self.figures.merge(self.minutes.scan(start=now - self.figures.horizon))

    @property
    def minutes(self) -> DayTable:
        schema = self._condensed(
            self.spark.createDataFrame([], self.figures.kind.schema)
        ).schema
        return DayTable(
            self.spark, self.folder, schema, "minute", cluster_by=("minute",)
        )

    def _condensed(self, df: DataFrame) -> DataFrame:
        minute = window_start(self.figures.kind.time_field, MINUTE)
        return self.figures.condense(df.withColumn("minute", minute))


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _orders_per_minute(orders: DataFrame) -> DataFrame:
    totals = orders.groupBy("minute").agg(
        F.count("*").alias("n_rows"), *dashboards.order_totals()
    )
    return totals.drop("avg_order_value")


def _orders_per_day(minutes: DataFrame) -> DataFrame:
    avg_order_value = F.expr("sum(total_revenue) / sum(n_rows) AS avg_order_value")
    by_day = minutes.groupBy(F.col("day").alias("order_day"))
    return by_day.agg(
        *_sums("n_rows", "total_revenue"), avg_order_value, *_sums(*_STATUS_COUNTS)
    )


def _stock_per_minute(movements: DataFrame) -> DataFrame:
    return movements.groupBy("minute", "product_id", "warehouse_id").agg(
        *dashboards.stock_totals()
    )


def _decreased_stock(minutes: DataFrame) -> DataFrame:
    totals = _sums("net_quantity_change", "transaction_count")
    last_update = F.max("last_update").alias("last_update")
    changes = minutes.groupBy("product_id", "warehouse_id").agg(*totals, last_update)
    return changes.filter(dashboards.has_stock_decreased())


def _activity_per_minute(activity: DataFrame) -> DataFrame:
    grouped = activity.groupBy(
        "minute", "activity_type", F.expr("metadata.platform AS platform")
    )
    return grouped.agg(
        distinct_sketch("user_id").alias("users"), F.count("*").alias("total_events")
    )


def _activity_per_day(minutes: DataFrame) -> DataFrame:
    unique_users = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users")
    grouped = minutes.groupBy(
        F.col("day").alias("activity_day"), "activity_type", "platform"
    )
    return grouped.agg(unique_users, *_sums("total_events"))


DAILY_ORDERS = RollupSpec(
    ORDERS, dashboards.ORDERS_LOOKBACK, _orders_per_minute, _orders_per_day
)
LOW_STOCK = RollupSpec(
    INVENTORY, dashboards.STOCK_LOOKBACK, _stock_per_minute, _decreased_stock
)
ENGAGEMENT = RollupSpec(
    ACTIVITY, dashboards.ENGAGEMENT_LOOKBACK, _activity_per_minute, _activity_per_day
)
