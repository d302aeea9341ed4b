"""Cluster stops by their hourly weekday service profile, such as all-day, peak-only or night."""

from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arithmetic import sum_or_zero
from kerbside.functions.times import service_hour
from kerbside.gtfs import WEEKDAY
from kerbside.session import run_concurrently
from kerbside.sources.scratch import materialize

HOURS = range(24)

# K-means only finds a local optimum, so run several initializations and keep the best.
KMEANS_STARTS = 4
_MAX_KMEANS_STARTS = 10 * KMEANS_STARTS


def build_weekday_profiles(visits: DataFrame) -> DataFrame:
    """Compute each stop's ``profile``: the fraction of its weekday visits in each hour of day."""
    n_visits = F.sum("n_visits")
    hourly_visits = (
        sum_or_zero(F.when(F.col("hour") == hour, F.col("n_visits"))) for hour in HOURS
    )
    return (
        visits.filter(F.col("day_type") == WEEKDAY)
        .groupBy("stop_id", (service_hour("arrival_interval") % 24).alias("hour"))
        .agg(F.sum("copies").alias("n_visits"))
        .dropna(subset="hour")
        .groupBy("stop_id")
        .agg(
            n_visits.alias("n_visits"),
            F.array(*(n / n_visits for n in hourly_visits)).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Assign a zero-based ``cluster_id`` using k-means and materialize the result.

    No cluster is empty: with ``k`` or fewer distinct profiles, each gets its own cluster.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    profiles = materialize(profiles)
    profile_counts = materialize(profiles.groupBy("profile").count())
    first_profiles = [row.profile for row in profile_counts.take(k + 1)]
    if len(first_profiles) <= k:
        centroids = F.array(*map(F.lit, sorted(first_profiles))).cast(
            "array<array<double>>"
        )
        position = F.array_position(centroids, F.col("profile")).cast("int")
        return profiles.withColumn("cluster_id", position - 1)
    features = array_to_vector(F.col("profile"))
    model = _fit_best_kmeans(profile_counts.withColumn("features", features), k)
    return materialize(
        model.transform(profiles.withColumn("features", features)).drop("features")
    )


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Return the stop count and unweighted ``mean_profile`` of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_stops"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias(
            "mean_profile"
        ),
    )


def distances_to_means(clustered: DataFrame, means: DataFrame) -> DataFrame:
    """Return the squared Euclidean distance from each stop's profile to its cluster mean."""
    diffs = (F.col("profile")[hour] - F.col("mean_profile")[hour] for hour in HOURS)
    return clustered.join(means, "cluster_id").select(
        "stop_id",
        "n_visits",
        "cluster_id",
        sum(diff**2 for diff in diffs).alias("sq_distance"),
    )


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    def fit(seed: int) -> tuple[float, KMeansModel] | None:
        model = KMeans(
            k=k,
            seed=seed,
            maxIter=200,
            tol=1e-3,
            weightCol="count",
            predictionCol="cluster_id",
        ).fit(points)
        sizes = model.summary.clusterSizes
        return (
            (model.summary.trainingCost, model)
            if len(sizes) == k and all(sizes)
            else None
        )

    for seeds in batched(range(_MAX_KMEANS_STARTS), KMEANS_STARTS):
        if valid_runs := [
            run for run in run_concurrently(points.sparkSession, fit, seeds) if run
        ]:
            return min(valid_runs, key=lambda run: run[0])[1]
    raise RuntimeError(
        f"None of {_MAX_KMEANS_STARTS} starts of k-means filled all {k} clusters"
    )
