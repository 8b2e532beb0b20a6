"""Compare and cluster regions by the shape of their epidemic curves, independent of scale."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    datediff,
    lit,
    sqrt,
    zip_with,
)

from epitally.folders import materialize
from epitally.functions.weeks import month_number
from epitally.operators.fitting import to_dense_vectors
from epitally.operators.neighbours import SearchConfig, nearest_neighbours
from epitally.session import cached, run_concurrently
from epitally.study import STUDY, Study


def similar_case_curves(
    weekly: DataFrame,
    study: Study = STUDY,
    search_config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find each region's nearest neighbours by cosine similarity of weekly cases.

    Missing and negative weekly counts are treated as 0. Regions without a positive count are excluded.
    """
    day_offset = (
        datediff("week_start", lit(study.first_day)) + study.first_day.weekday()
    )
    n_weeks = (
        (study.last_day - study.first_day).days + study.first_day.weekday()
    ) // 7 + 1
    cases = col("weekly_cases").cast("double")
    l2_norm = sqrt(F.sum(cases * cases).over(Window.partitionBy("region_key")))
    normalized = weekly.filter(cases > 0).withColumn("scaled", cases / l2_norm)
    curves = to_dense_vectors(
        normalized, "region_key", day_offset / 7, col("scaled"), n_weeks
    )
    return nearest_neighbours(curves, "region_key", search_config)


def monthly_profiles(daily: DataFrame, study: Study = STUDY) -> DataFrame:
    """Build a ``vector`` per region of each calendar month's share of its cases. Negative totals are treated as 0."""
    first_day = study.first_day
    last_day = study.last_day
    n_months = (
        (last_day.year - first_day.year) * 12 + last_day.month - first_day.month + 1
    )
    month_index = month_number("report_day") - month_number(lit(first_day))
    shares = (
        daily.groupBy("region_key", month_index.alias("month"))
        .agg(F.sum("new_cases").cast("double").alias("cases"))
        .filter(col("cases") > 0)
        .withColumn(
            "share",
            col("cases") / F.sum("cases").over(Window.partitionBy("region_key")),
        )
    )
    return to_dense_vectors(shares, "region_key", col("month"), col("share"), n_months)


def cluster_epidemic_curves(
    daily: DataFrame, study: Study = STUDY, n_clusters: int = 4, n_init: int = 4
) -> DataFrame:
    """Cluster regions by monthly profile with k-means, returning each region's cluster and distance to its centroid.

    A single initialization can waste clusters on a few regions that reported only briefly, so the best of
    ``n_init`` runs is used.
    """
    profiles = materialize(monthly_profiles(daily, study), "profiles")
    if profiles.isEmpty():
        return profiles.select(
            "region_key", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    profiles = profiles.withColumn("features", array_to_vector(col("vector")))
    features = profiles.select("features")

    def model_selection_key(model: KMeansModel) -> tuple[int, float]:
        return n_clusters - len(model.clusterCenters()), model.summary.trainingCost

    # Using one initialization step per cluster finds every distinct profile when there are only a few.
    kmeans_params = {
        "k": n_clusters,
        "initSteps": n_clusters,
        "maxIter": 100,
        "tol": 1e-4,
        "predictionCol": "cluster_id",
    }
    with cached(features):
        fit_tasks = [
            partial(KMeans(seed=seed, **kmeans_params).fit, features)
            for seed in range(n_init)
        ]
        clustered = min(
            run_concurrently(daily.sparkSession, *fit_tasks), key=model_selection_key
        ).transform(profiles)

    # One row per cluster, so small enough to broadcast.
    centroids = clustered.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with(
        "vector", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "region_key", "cluster_id", distance.alias("distance")
    )
