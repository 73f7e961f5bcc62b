"""Forecast daily product sales as a smoothed level times shop-wide weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import timestamp_lit
from eventlake.reports.stock import deduplicate_movements
from eventlake.session import materialise

MAX_PLAUSIBLE_SALE = 500
ACTIVE_DAYS = 28
HALF_LIFE_DAYS = 21

# Strength of the prior, in units sold, that shrinks each weekday factor towards 1.
_WEEKDAY_PRIOR_UNITS = 50


def forecast_sales(movements: DataFrame, cutoff: datetime, days: int = 7) -> DataFrame:
    """Forecast daily units for recently sold products from ``cutoff``, which must be midnight."""
    event_time = F.col("timestamp")
    units = -F.col("quantity_change")
    is_plausible = F.col("quantity_change").between(-MAX_PLAUSIBLE_SALE, -1)
    sale_events = movements.filter(
        (F.col("reason") == "sale")
        & is_plausible
        & (event_time < timestamp_lit(cutoff))
    )
    daily_sales = materialise(
        deduplicate_movements(sale_events)
        .groupBy(
            "product_id", F.datediff(timestamp_lit(cutoff), event_time).alias("age")
        )
        .agg(F.sum(units).alias("units"))
    )
    units_by_age = dict(daily_sales.groupBy("age").sum("units").collect())

    ages = range(1, max(units_by_age, default=0) + 1)
    factors = _weekday_factors({age: units_by_age.get(age, 0.0) for age in ages})
    exposure = (
        sum(0.5 ** (age / HALF_LIFE_DAYS) * factors[-age % 7] for age in ages) or 1.0
    )
    products = daily_sales.groupBy("product_id").agg(
        F.expr(f"sum(if(age <= {ACTIVE_DAYS}, units, 0)) AS units_28d"),
        (F.expr(f"sum(units * pow(0.5, age / {HALF_LIFE_DAYS}))") / exposure).alias(
            "level"
        ),
    )
    horizon = F.posexplode(F.lit([factors[day % 7] for day in range(days)])).alias(
        "ahead", "factor"
    )
    product_days = products.filter("units_28d > 0").select("*", horizon)
    return product_days.select(
        "product_id",
        F.date_add(F.to_date(timestamp_lit(cutoff)), "ahead").alias("forecast_day"),
        "units_28d",
        F.expr("round(level * factor, 6) AS forecast_units"),
    )


def _weekday_factors(units_by_age: dict[int, float]) -> list[float]:
    """Return each weekday's sales relative to the daily mean, starting with the cutoff's weekday."""
    mean = sum(units_by_age.values()) / max(len(units_by_age), 1)
    units_by_weekday = [
        [n for age, n in units_by_age.items() if -age % 7 == day] for day in range(7)
    ]
    prior = _WEEKDAY_PRIOR_UNITS
    return [
        (sum(units) + prior) / (mean * len(units) + prior) for units in units_by_weekday
    ]
