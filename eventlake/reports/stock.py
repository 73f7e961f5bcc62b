"""Stock reports based on inventory movements. With no opening stock, balances start at zero."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import HOUR, window_start
from eventlake.operators.ordering import running_total, with_running_total
from eventlake.reports.sales import explode_order_lines
from eventlake.schemas import INVENTORY, INVENTORY_REASONS

_STOCK_KEY = ["product_id", "warehouse_id"]


def deduplicate_movements(movements: DataFrame) -> DataFrame:
    """Deduplicate movements on their content columns, so repeated loads count once."""
    return movements.select(*INVENTORY.content).distinct()


def running_balance(movements: DataFrame) -> DataFrame:
    """Compute daily stock changes by reason and the running balance per product and warehouse."""
    reason_aggs = [
        F.expr(f"sum(if(reason = '{reason}', quantity_change, 0)) AS {reason}_change")
        for reason in INVENTORY_REASONS
    ]
    daily = (
        deduplicate_movements(movements)
        .groupBy(*_STOCK_KEY, F.to_date("timestamp").alias("event_day"))
        .agg(*reason_aggs, F.sum("quantity_change").alias("net_change"))
    )
    return daily.withColumn(
        "balance", running_total("net_change", _STOCK_KEY, ["event_day"])
    )


def find_stockout_periods(movements: DataFrame) -> DataFrame:
    """Find the periods in which a product's balance at a warehouse stayed below zero.

    Stockouts are detected per hour to spread a hot product across tasks and limit skew. Only
    segments that cross an hour boundary, at most two per hour, then need to be merged.
    """
    changes = (
        deduplicate_movements(movements)
        .withColumn("hour", window_start("timestamp", HOUR))
        .repartition(*_STOCK_KEY, "hour")
        .groupBy(*_STOCK_KEY, "hour", "timestamp")
        .agg(F.sum("quantity_change").alias("change"), F.count("*").alias("n"))
    )
    changes = with_running_total(
        changes, _STOCK_KEY, "hour", "timestamp", "change", "balance"
    )
    is_stockout = F.expr("balance < 0")
    was_stockout = F.expr("balance - change < 0")
    hour_window = Window.partitionBy(*_STOCK_KEY, "hour").orderBy("timestamp")
    segments = (
        changes.filter(is_stockout | was_stockout)
        .withColumn(
            "started_at",
            F.max(F.when(~was_stockout, F.col("timestamp"))).over(hour_window),
        )
        .groupBy(*_STOCK_KEY, "hour", "started_at")
        .agg(
            F.max(F.when(~is_stockout, F.col("timestamp"))).alias("ended_at"),
            F.min("balance").alias("lowest_balance"),
            F.sum(F.when(is_stockout, F.col("n"))).alias("n_movements"),
        )
    )
    # A segment with both a start and an end is a complete period, so it gets its own group.
    complete_period_key = F.when(F.col("ended_at").isNotNull(), F.col("started_at"))
    merge_window = Window.partitionBy(*_STOCK_KEY, "own_group").orderBy(
        "hour", "started_at"
    )
    return (
        segments.withColumn("own_group", complete_period_key)
        .withColumn("started_at", F.max("started_at").over(merge_window))
        .groupBy(*_STOCK_KEY, "own_group", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.min("lowest_balance").alias("lowest_balance"),
            F.sum("n_movements").alias("n_movements"),
        )
        .drop("own_group")
    )


def ordered_versus_sold(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Reconcile units ordered with units logged as sold for each product."""
    ordered = explode_order_lines(orders).selectExpr(
        "product_id", "quantity AS ordered", "0L AS sold"
    )
    sales = deduplicate_movements(movements.filter("reason = 'sale'"))
    sold = sales.selectExpr("product_id", "0L AS ordered", "-quantity_change AS sold")
    return (
        ordered.unionByName(sold)
        .groupBy("product_id")
        .agg(F.sum("ordered").alias("ordered_units"), F.sum("sold").alias("sold_units"))
        .withColumn("difference", F.expr("ordered_units - sold_units"))
    )
