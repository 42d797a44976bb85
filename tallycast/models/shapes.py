"""Cluster series by their yearly seasonal profile, independent of scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.functions.arrays import error_sums
from tallycast.operators.exploration import filter_full_weeks
from tallycast.timeline import WEEKS_PER_YEAR
from tallycast.workspace import checkpoint


def compute_yearly_profiles(cells: DataFrame, min_mean: float = 5.0) -> DataFrame:
    """Compute each series' mean count by week of the year, normalised by the average of those means.

    Series are excluded if they are missing a week of the year or their volume is too low to tell seasonality from noise.
    """
    weekly_means = (
        filter_full_weeks(cells)
        .groupBy("series", "week")
        .agg(F.avg("target").alias("mean"))
    )
    return (
        weekly_means.groupBy("series")
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "mean"))).alias("weeks"),
            F.avg("mean").alias("size"),
        )
        .filter((F.size("weeks") == WEEKS_PER_YEAR) & (F.round("size", 9) >= min_mean))
        .select(
            "series",
            F.transform("weeks.mean", lambda mean: mean / F.col("size")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Add a `cluster` column with each profile's k-means assignment."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=30, tol=0.005, predictionCol="cluster"
    ).fit(features)
    return model.transform(features).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size (`n_series`) and centroid (`mean_profile`)."""
    return (
        clustered.select("cluster", F.posexplode("profile").alias("week", "index"))
        .groupBy("cluster", "week")
        .agg(F.count("*").alias("n_series"), F.avg("index").alias("index"))
        .groupBy("cluster", "n_series")
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "index")))["index"].alias(
                "mean_profile"
            )
        )
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each series' cluster and the Euclidean `distance` from its profile to the cluster centroid."""
    distance = F.sqrt(error_sums(F.col("profile"), F.col("mean_profile")).squared_error)
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "series", "cluster", distance.alias("distance")
    )
