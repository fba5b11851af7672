"""User segmentation by k-means clustering on feed and messenger usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import action_counts, has_user
from appvitals.operators.lineage import cached, materialize
from appvitals.operators.slices import repartition_for_parallelism

USAGE_FEATURES = ("views", "likes", "messages", "active_days")


def cluster_users(actions: DataFrame, num_segments: int) -> DataFrame:
    """Return each user's usage features and `segment`, numbered from lowest to highest usage.

    Features are log-scaled so that an outlier such as a crawler does not form its own cluster.
    """
    user_usage = materialize(
        actions.where(has_user())
        .groupBy("user_id")
        .agg(*action_counts(), F.count_distinct("event_date").alias("active_days"))
    )
    centroids = _fit_centroids(user_usage, num_segments)
    if len(centroids) < 2:
        return user_usage.withColumn("segment", F.lit(0))
    distances = F.array(
        *[
            sum((x - c) ** 2 for x, c in zip(_log_usage_features(), centroid))
            for centroid in centroids
        ]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return user_usage.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(user_usage: DataFrame, num_segments: int) -> list[list[float]]:
    """Return centroids by ascending usage. Users with identical features form one weighted point."""
    # Sort the points so that k-means initialization is deterministic.
    usage_counts = repartition_for_parallelism(
        user_usage.groupBy(*USAGE_FEATURES).count(), *USAGE_FEATURES
    ).sortWithinPartitions(*USAGE_FEATURES)
    features = array_to_vector(F.array(*_log_usage_features())).alias("features")
    with cached(usage_counts.select(features, "count")) as points:
        centroids = [row.features.toArray() for row in points.take(num_segments + 1)]
        if len(centroids) > num_segments:
            kmeans = KMeans(
                k=num_segments, weightCol="count", seed=1, maxIter=100, tol=0.005
            )
            centroids = kmeans.setInitSteps(num_segments).fit(points).clusterCenters()
    return sorted((centroid.tolist() for centroid in centroids), key=sum)


def _log_usage_features() -> list[Column]:
    return [F.log1p(name) for name in USAGE_FEATURES]
