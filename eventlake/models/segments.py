"""Segment users by behaviour with k-means clustering on their activity counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.schemas import ACTIVITY_TYPES
from eventlake.session import materialise

ACTIVITY_COUNT_COLUMNS = dict(
    zip(("n_login", "n_logout", "n_view", "n_add", "n_remove"), ACTIVITY_TYPES)
)


def segment_users(activity: DataFrame, n_segments: int = 5, seed: int = 7) -> DataFrame:
    """Return each user's segment and count of distinct timestamps per activity type.

    Counts are log1p-transformed so that a few very active accounts don't dominate the clusters.
    """
    counts = [
        F.count_if(F.col("activity_type") == activity_type).alias(name)
        for name, activity_type in ACTIVITY_COUNT_COLUMNS.items()
    ]
    distinct_events = activity.select(
        "user_id", "activity_type", "timestamp"
    ).distinct()
    users = materialise(distinct_events.groupBy("user_id").agg(*counts))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, ACTIVITY_COUNT_COLUMNS))).alias(
        "features"
    )
    # Many users have identical counts. Training on frequency-weighted profiles is equivalent.
    profiles = users.groupBy(*ACTIVITY_COUNT_COLUMNS).count().select(features, "count")
    kmeans = KMeans(k=n_segments, seed=seed, maxIter=60, tol=1e-2, weightCol="count")
    model = kmeans.setPredictionCol("segment").fit(profiles)
    return model.transform(users.select("*", features)).drop("features")
