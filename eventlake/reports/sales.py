"""Sales and fulfilment reports. Orders with multiple rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import ascii_upper
from eventlake.functions.times import HOUR, to_micros, micros_between, week_start
from eventlake.operators.baskets import find_frequent_pairs
from eventlake.operators.ordering import top_n_per_key
from eventlake.reports.dashboards import order_day
from eventlake.schemas import INGESTION_TIME
from eventlake.session import materialise


def explode_order_lines(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct order lines with non-null product and quantity, including ``extra_cols``."""
    # Zip individual fields so nested column pruning can skip the long product names.
    items = "arrays_zip(items.product_id, items.quantity, items.price)"
    lines = orders.selectExpr(
        "order_id", "order_date", f"posexplode({items}) AS (position, item)"
    )
    return (
        lines.select("order_id", "order_date", "position", "item.*")
        .dropna(subset=["product_id", "quantity"])
        .select("order_id", "position", "product_id", "quantity", *extra_cols)
        .distinct()
    )


def revenue_by_country(orders: DataFrame) -> DataFrame:
    """Return daily orders, customers and revenue by shipping country, from each order's latest row."""
    country = F.expr(f"nullif({ascii_upper('trim(shipping_address.country)')}, '')")
    version = F.struct(
        INGESTION_TIME,
        "total_amount",
        "order_date",
        country.alias("country"),
        "customer_id",
    )
    latest = orders.groupBy("order_id").agg(F.max(version).alias("row")).select("row.*")
    return latest.groupBy(order_day(), "country").agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("total_amount").alias("revenue"),
    )


def weekly_bestsellers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units ordered in each week."""
    weekly_sales = (
        explode_order_lines(orders, "order_date", "price")
        .groupBy(week_start("order_date").alias("week_start"), "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.expr("sum(quantity * coalesce(price, 0))").alias("revenue"),
            F.count_distinct("order_id").alias("n_orders"),
        )
    )
    ranked = top_n_per_key(
        weekly_sales,
        ["week_start"],
        [F.desc("units"), "product_id"],
        top_n,
        "sales_rank",
    )
    return ranked.select(
        "week_start", "sales_rank", "product_id", "units", "revenue", "n_orders"
    )


def fulfilment_times(orders: DataFrame) -> DataFrame:
    """Compute fulfilment counts and mean hours to ship and deliver per order day.

    Status events have no timestamp of their own, so their earliest ingestion time is the proxy.
    """

    def first_ingested_at(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col(INGESTION_TIME))).alias(
            status
        )

    def mean_hours_until(status: str) -> Column:
        return F.avg(micros_between("order_date", status) / to_micros(HOUR))

    per_order = orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        first_ingested_at("shipped"),
        first_ingested_at("delivered"),
        F.bool_or(F.col("status").isin("shipped", "delivered")).alias("has_left"),
    )
    return per_order.groupBy(order_day()).agg(
        F.count("*").alias("n_orders"),
        F.count("shipped").alias("n_shipped"),
        F.count("delivered").alias("n_delivered"),
        F.count_if(~F.col("has_left")).alias("n_unshipped"),
        mean_hours_until("shipped").alias("mean_hours_to_ship"),
        mean_hours_until("delivered").alias("mean_hours_to_deliver"),
    )


def frequently_bought_together(orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    lines = orders.select("order_id", F.explode("items.product_id").alias("product_id"))
    lines = materialise(lines.dropna().distinct())
    n_baskets = lines.select("order_id").distinct().count()
    lift = F.col("n_both") * float(n_baskets) / F.expr("double(n_a) * n_b")
    return find_frequent_pairs(lines).withColumn("lift", lift)
