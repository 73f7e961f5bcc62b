"""Predict each user's probability of ordering in the next week with logistic regression.

The model is trained on weekly point-in-time snapshots of user features before the cutoff, each
labelled with whether the user ordered in the following week.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import DAY, timestamp_lit, to_micros, micros_between
from eventlake.session import materialise

TRAINING_WEEKS = 2

# Per-user aggregates before a snapshot; day 0 is the most recent. Each is log1p-transformed.
_FEATURES = (
    "count_if(events > 0 AND day BETWEEN 0 AND 6)",
    "count_if(events > 0 AND day BETWEEN 0 AND 34)",
    "sum(if(day BETWEEN 0 AND 34, events, 0))",
    "sum(if(day BETWEEN 0 AND 6, carts, 0))",
    "sum(if(day BETWEEN 0 AND 34, carts, 0))",
    "sum(if(day BETWEEN 0 AND 6, orders, 0))",
    "sum(if(day BETWEEN 0 AND 34, orders, 0))",
    "count_if(events > 0 AND day >= 0)",
    "sum(if(day >= 0, carts, 0))",
    "sum(if(day >= 0, orders, 0))",
    "max(if(day >= 0, day, 0))",
    "min(if(events > 0 AND day >= 0, day, NULL))",
    "coalesce(min(if(orders > 0 AND day >= 0, day, NULL)), max(if(day >= 0, day + 1, 0)))",
)


def order_propensity(
    activity: DataFrame,
    orders: DataFrame,
    cutoff: datetime,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Return last activity, order count and order probability per user seen before ``cutoff``.

    Features cover a user's full history. ``training_weeks`` limits only the labelled examples, of
    which there is one per user and week.
    """
    snapshots = materialise(
        _aggregate_user_days(activity, orders, cutoff)
        .withColumn("weeks_back", F.explode(F.lit(list(range(training_weeks + 1)))))
        .withColumn("day", F.expr("age - 7 * weeks_back"))
        .groupBy("user_id", "weeks_back")
        .agg(
            F.expr(
                f"array({', '.join(f'log1p({feature})' for feature in _FEATURES)}) AS features"
            ),
            F.expr("double(bool_or(orders > 0 AND day BETWEEN -7 AND -1)) AS label"),
            F.expr("max(if(day >= 0, last_seen, NULL)) AS last_seen"),
            F.expr("sum(orders) AS n_orders"),
        )
        .filter("last_seen IS NOT NULL")
    ).withColumn("features", array_to_vector(F.col("features")))
    training_set = snapshots.filter("weeks_back > 0")
    scoring_set = snapshots.filter("weeks_back = 0")

    n_examples, n_positive = training_set.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
            training_set
        )
        scoring_set = model.transform(scoring_set)
        propensity = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate.
        propensity = F.lit((n_positive + 1) / (n_examples + 2))
    probability = F.round(propensity, 6).alias("probability")
    return scoring_set.select("user_id", "last_seen", "n_orders", probability)


def _aggregate_user_days(
    activity: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate activity and orders per user and ``age``, in whole days before the cutoff."""

    def age_in_days(time_col: str) -> Column:
        return F.floor(
            (micros_between(time_col, timestamp_lit(cutoff)) - 1) / to_micros(DAY)
        ).alias("age")

    user_events = activity.filter(F.col("timestamp") < timestamp_lit(cutoff)).select(
        "user_id", age_in_days("timestamp"), "activity_type", "timestamp"
    )
    user_orders = (
        orders.filter(F.col("order_date") < timestamp_lit(cutoff))
        .groupBy(F.col("customer_id").alias("user_id"), "order_id")
        .agg(F.min(age_in_days("order_date")).alias("age"))
    )
    return (
        user_events.unionByName(user_orders, allowMissingColumns=True)
        .groupBy("user_id", "age")
        .agg(
            F.expr("count(timestamp) AS events"),
            F.expr("count_if(activity_type = 'add_to_cart') AS carts"),
            F.expr("count(order_id) AS orders"),
            F.expr("max(timestamp) AS last_seen"),
        )
    )
