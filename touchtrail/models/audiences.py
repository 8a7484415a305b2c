"""Behavioural audience segmentation using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.operators.sessions import drop_null_visitors
from touchtrail.runtime import map_concurrently, materialize
from touchtrail.schemas import LONG

VISITOR_FEATURES = ("sessions", "events", "total_seconds", "campaigns")


def build_visitor_features(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, event count, total duration and distinct campaign count per visitor."""
    return (
        drop_null_visitors(sessions)
        .groupBy("visitor_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("event_count").alias("events"),
            F.sum("session_duration_seconds").alias("total_seconds"),
            F.count_distinct("first_touch_campaign").alias("campaigns"),
        )
    )


def cluster_visitors(
    sessions: DataFrame, n_clusters: int, restarts: int = 3
) -> DataFrame:
    """Return each visitor's features and `cluster_id`, with clusters numbered in ascending order of activity.

    Features are log-transformed, so that a few highly active outliers don't form their own clusters,
    and then standardized. K-means can converge to a poor local optimum, so the best of `restarts` runs is used.
    """
    visitors = materialize(build_visitor_features(sessions))
    log_features = [F.log1p(name) for name in VISITOR_FEATURES]
    stats = visitors.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
    if not scaled_features:
        return visitors.withColumn("cluster_id", F.lit(0).cast(LONG))
    training_data = visitors.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3).fit(training_data)

    model = min(
        map_concurrently(training_data.sparkSession, fit, range(restarts)),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda index: centroids[index].sum()
    )
    cluster_id = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return model.transform(training_data).select(
        *visitors.columns, cluster_id.alias("cluster_id")
    )
