"""Cluster flights by duration and delay statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelag.ml.features import SEED

MEASURES = ("avg_delay", "sd_delay", "avg_duration")
CLUSTERS = 4
MIN_FLIGHTS = 5
MAX_KMEANS_ATTEMPTS = 10


def flight_profiles(facts: DataFrame, min_flights: int = MIN_FLIGHTS) -> DataFrame:
    """Compute departure delay mean and standard deviation, and mean duration, per flight with at least `min_flights` rows.

    The standard deviation uses exact sums, so flights with the same delays get identical statistics.
    """
    n = F.count("*")
    total = F.sum("dep_delay").cast("decimal(38,0)")
    sum_of_squares = F.sum(
        (F.col("dep_delay").cast("long") * F.col("dep_delay")).cast("decimal(19,0)")
    )
    return (
        facts.filter(F.col("dep_delay").isNotNull() & F.col("duration").isNotNull())
        .groupBy("flight_id")
        .agg(
            n.alias("n_flights"),
            F.avg("dep_delay").alias("avg_delay"),
            (F.sqrt(n * sum_of_squares - total * total) / n).alias("sd_delay"),
            F.avg("duration").alias("avg_duration"),
        )
        .filter(F.col("n_flights") >= min_flights)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Run k-means on the standardized measures and add each profile's `cluster_no` and `distance` to its centroid.

    `profiles` is scanned several times, so materialize it first.
    """
    stats = profiles.agg(
        *(
            F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in MEASURES
        )
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / sd if sd else F.lit(0.0)
        for name, (mean, sd) in zip(MEASURES, stats)
    ]

    def distance_to(centroid: list[float]) -> Column:
        return F.sqrt(
            sum((column - value) ** 2 for column, value in zip(scaled_cols, centroid))
        )

    centroids = _fit_centroids(
        profiles.select(F.array(*scaled_cols).alias("point")), n_clusters, seed
    )
    distances_df = profiles.withColumn(
        "distances", F.array(*map(distance_to, centroids))
    )
    min_distance = F.array_min("distances")
    nearest_cluster = (F.array_position("distances", min_distance) - 1).cast("int")
    return distances_df.select(
        *profiles.columns,
        nearest_cluster.alias("cluster_no"),
        min_distance.alias("distance"),
    )


def _fit_centroids(points: DataFrame, n_clusters: int, seed: int) -> list[list[float]]:
    """Fit k-means and return the centroids, retrying with a new seed if any cluster is empty."""
    distinct_sample = points.distinct().take(n_clusters + 1)
    if len(distinct_sample) <= n_clusters:
        return sorted(row.point for row in distinct_sample) or [[0.0] * len(MEASURES)]
    vectors = points.select(array_to_vector("point").alias("features"))
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=n_clusters, seed=seed + attempt, maxIter=100, tol=1e-3).fit(
            vectors
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {MAX_KMEANS_ATTEMPTS} starts"
    )
