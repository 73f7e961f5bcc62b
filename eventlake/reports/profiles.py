"""Per-account profiles for personalisation lookups."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import INGESTION_TIME
from eventlake.sinks.keyed import DELETED, KeyedTable
from eventlake.storage import unique_name


def build_account_profiles(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute first/last seen, sessions, orders, spend, last platform and top product per account.

    Each order's amount comes from its latest row. Ties resolve to the highest amount and to the
    platform or product that sorts first. Duplicate rows do not affect the result.

    Sessions, orders and products are pre-aggregated on their own keys, then unioned and grouped by
    account. This avoids joins and the skew of sending a hot account's raw rows to a single task.
    """
    partial_aggs = (
        _aggregate_sessions(activity),
        _aggregate_orders(orders),
        _aggregate_products(orders),
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_aggs
    )
    return combined.groupBy("account_id").agg(
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("count_if(session_id != '') AS n_sessions"),
        F.expr("count(order_id) AS n_orders"),
        F.expr("coalesce(sum(amount), 0D) AS total_spent"),
        F.expr("min(latest).platform AS last_platform"),
        F.expr("min(favourite).product_id AS top_product"),
    )


def store_profiles(profiles: DataFrame, table: KeyedTable) -> None:
    """Upsert ``profiles`` and delete all others. Rows are sorted for data skipping on lookups."""
    table.create(profiles.schema, ["account_id"])
    changes = profiles.withColumn(DELETED, F.lit(False))
    if table.last_load:
        existing_keys = table.read().select("account_id")
        changes = changes.join(existing_keys, "account_id", "full").fillna(
            {DELETED: True}
        )
    table.upsert(changes, unique_name())


def _first_and_last_seen(time_col: str) -> list[Column]:
    return [F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen")]


def _aggregate_sessions(activity: DataFrame) -> DataFrame:
    recency_key = (
        "struct(-unix_micros(timestamp) AS age, metadata.platform AS platform)"
    )
    latest_platform = F.expr(
        f"min(if(metadata.platform != '', {recency_key}, NULL)) AS latest"
    )
    key_cols = F.expr("user_id AS account_id"), F.expr(
        "metadata.session_id AS session_id"
    )
    return activity.groupBy(*key_cols).agg(
        *_first_and_last_seen("timestamp"), latest_platform
    )


def _aggregate_orders(orders: DataFrame) -> DataFrame:
    latest_amount = F.expr(
        f"max(struct({INGESTION_TIME}, total_amount)).total_amount AS amount"
    )
    key_cols = F.expr("customer_id AS account_id"), "order_id"
    return orders.groupBy(*key_cols).agg(
        *_first_and_last_seen("order_date"), latest_amount
    )


def _aggregate_products(orders: DataFrame) -> DataFrame:
    product_expr = "explode(items.product_id) AS product_id"
    order_lines = orders.selectExpr(
        "customer_id AS account_id", "order_id", product_expr
    )
    return (
        order_lines.filter("product_id IS NOT NULL")
        .distinct()
        .groupBy("account_id", "product_id")
        .agg(F.expr("struct(-count(*) AS rank, product_id) AS favourite"))
    )
