"""Segment international customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.functions.money import exact_total
from hemline.runtime import materialize, materialize_with_metric

_PROFILE_COLUMNS = ("customer", "recency_days", "purchase_days", "revenue")


def customer_segments(
    international: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
    max_attempts: int = 8,
) -> DataFrame:
    """Cluster customers with k-means on their standardised, log-transformed RFM features.

    Segments are numbered by centroid revenue, 0 being the highest. A fit that leaves a segment empty or
    over half of the variance unexplained is retried with a new seed, up to ``max_attempts`` fits in total.
    """
    totals = international.groupBy("customer").agg(
        F.max(F.unix_date("date")).alias("last_day"),
        F.count_distinct("date").alias("purchase_days"),
        exact_total("revenue").alias("revenue"),
    )
    # Recency is relative to the latest sale overall, even if that sale has a null customer.
    totals, latest_day = materialize_with_metric(totals, F.max("last_day"))
    customers = (
        totals.filter(F.col("customer").isNotNull())
        .withColumn("recency_days", F.lit(latest_day) - F.col("last_day"))
        .select(*_PROFILE_COLUMNS)
    )

    log_features = [
        F.log1p(F.greatest(name, F.lit(0))) for name in _PROFILE_COLUMNS[1:]
    ]
    stats = customers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        )
    )
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev, varies) in zip(log_features, stats.first())
        if varies
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))
    customers = customers.withColumn("point", F.array(*scaled_features))

    # Deduplicate feature vectors into weighted points, so that no two initial centroids coincide.
    points = customers.groupBy("point").agg(F.count("*").cast("double").alias("weight"))
    points = materialize(
        points.select(array_to_vector("point").alias("features"), "weight")
    )
    model = _fit_best_kmeans(
        points, len(scaled_features), num_segments, range(seed, seed + max_attempts)
    )
    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)),
        key=lambda cluster: tuple(centroids[cluster][::-1]),
        reverse=True,
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast("int")
        - 1
    )
    clustered_df = model.transform(
        customers.withColumn("features", array_to_vector("point"))
    )
    return clustered_df.select(*_PROFILE_COLUMNS, segment.alias("segment"))


def _fit_best_kmeans(
    points: DataFrame, num_features: int, num_segments: int, seeds: range
) -> KMeansModel:
    num_points, num_customers = points.agg(F.count("*"), F.sum("weight")).first()
    attempts = []
    for seed in seeds:
        model = KMeans(
            k=num_segments,
            weightCol="weight",
            initSteps=3,
            maxIter=100,
            tol=2e-3,
            seed=seed,
        ).fit(points)
        num_empty_clusters = min(num_segments, num_points) - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_variance = model.summary.trainingCost / (
            num_customers * num_features
        )
        attempts.append((num_empty_clusters, unexplained_variance, seed, model))
        if not num_empty_clusters and unexplained_variance <= 0.5:
            break
    return min(attempts)[-1]
