"""Model jobs. Each trains on the data directory and scores in the same run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.models import anomalies, forecasts, propensity, recommendations, segments
from eventlake.plans.defaults import (
    EXPORT_TIME,
    FEED_END,
    FORECAST_CUTOFF,
    RECOMMENDATION_CUTOFF,
)
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS
from eventlake.sources.exports import Exports


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already bought."""
    return recommendations.recommend(Exports(spark, data_dir).table(ORDERS), cutoff)


def forecast_product_sales(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast daily unit sales per product for the week starting at ``cutoff``."""
    return forecasts.forecast_sales(Exports(spark, data_dir).table(INVENTORY), cutoff)


def predict_next_order(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FORECAST_CUTOFF,
    training_weeks: int = propensity.TRAINING_WEEKS,
) -> DataFrame:
    """Predict each known user's probability of ordering in the week starting at ``cutoff``."""
    activity, orders = map(Exports(spark, data_dir).table, (ACTIVITY, ORDERS))
    return propensity.order_propensity(activity, orders, cutoff, training_weeks)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    return segments.segment_users(Exports(spark, data_dir).table(ACTIVITY))


def detect_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    end: datetime = FEED_END,
) -> DataFrame:
    """Compare each route's hourly traffic with its baseline and flag spikes and drops."""
    exports = Exports(spark, data_dir)
    arrivals = anomalies.get_arrivals(
        exports.tables(), exports.dead_letters(), exports.messages(), now
    )
    return anomalies.score_hours(arrivals, now, end)
