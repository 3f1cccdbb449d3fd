"""Zone clustering by hourly pickup profile, such as office, residential, nightlife or airport."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour

from farelake.models.features import NO_LIMIT
from farelake.runtime import materialize
from farelake.schema import PICKUP
from farelake.sources import dataset

_SEEDS = range(20)


def cluster_profiles(df: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means on the `profile` arrays to convergence and add `cluster` and `centre_distance`.

    No cluster is empty. There are fewer than `num_clusters` only if distinct profiles are fewer.
    """
    k = df.select("profile").distinct().limit(num_clusters).count()
    if k < 2:
        return df.selectExpr("*", "0 AS cluster", "0D AS centre_distance")
    features_df = df.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        estimator = KMeans(
            k=k, seed=seed, initSteps=2 + seed, tol=1e-12, maxIter=NO_LIMIT
        )
        model = estimator.setPredictionCol("cluster").fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            centroids_json = json.dumps(
                [centroid.tolist() for centroid in model.clusterCenters()]
            )
            centroid_sql = (
                f"from_json('{centroids_json}', 'array<array<double>>')[cluster]"
            )
            squared_diffs_sql = (
                f"zip_with(profile, {centroid_sql}, (own, mean) -> pow(own - mean, 2))"
            )
            distance_sql = f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
            clustered_df = model.transform(features_df).drop("features")
            return clustered_df.withColumn("centre_distance", expr(distance_sql))
    raise RuntimeError(
        f"k-means left a cluster empty with each of {len(_SEEDS)} seeds."
    )


def cluster_zone_profiles(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones by their distribution of pickups over the hours of the day."""
    hourly_counts_df = (
        dataset.month_trips(spark, data_dir)
        .filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", hour(PICKUP).alias("hour"))
        .count()
    )
    zone_counts_df = hourly_counts_df.groupBy("pulocationid").agg(
        expr("sum(count) AS trips"),
        expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour"),
    )
    profile_sql = (
        "transform(sequence(0, 23), hour -> nvl(by_hour[hour], 0) / trips) AS profile"
    )
    profiles_df = zone_counts_df.filter(col("trips") >= min_trips).selectExpr(
        "pulocationid", "trips", profile_sql
    )
    clustered_df = cluster_profiles(materialize(profiles_df), num_clusters)
    cluster_ids_df = clustered_df.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return clustered_df.join(cluster_ids_df, "cluster").select(
        "pulocationid", "trips", "cluster_id", "centre_distance"
    )
