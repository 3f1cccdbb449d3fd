"""Graph analytics on the zone network: travel times, centrality and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from farelake.functions.clock import seconds
from farelake.operators.communities import detect_communities
from farelake.operators.conform import duration, has_route, has_plausible_duration
from farelake.operators.graphs import Graph, page_rank, shortest_paths
from farelake.operators.quantiles import GROUP_SIZE, histogram, quantiles
from farelake.schema import ROUTE
from farelake.sources import dataset

_BETWEEN_ZONES = "pulocationid <> dolocationid"


def _duration_quantiles(trips: DataFrame, **probabilities: float) -> DataFrame:
    durations = histogram(
        trips.filter(has_plausible_duration()), ROUTE, seconds(duration())
    )
    return quantiles(durations, ROUTE, probabilities).withColumnRenamed(
        GROUP_SIZE, "trips"
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile trip duration for each route."""
    trips = dataset.month_trips(spark, data_dir).filter(has_route())
    return _duration_quantiles(trips, median_seconds=0.5, p90_seconds=0.9)


def zone_travel_times(
    spark: SparkSession, data_dir: str, min_trips: int = 3
) -> DataFrame:
    """Return shortest-path travel times between zones, with edges weighted by median duration."""
    trips = dataset.month_trips(spark, data_dir).filter(_BETWEEN_ZONES)
    edges = _duration_quantiles(trips, median=0.5).filter(col("trips") >= min_trips)
    graph = Graph(edges.drop("trips").toDF("source", "target", "weight"))
    return (
        shortest_paths(graph)
        .join(graph.edges, ["source", "target"], "left")
        .toDF("from_locationid", "to_locationid", "best_seconds", "direct_seconds")
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's pickups, drop-offs and PageRank, with edges weighted by trip count."""
    route_counts = (
        dataset.month_trips(spark, data_dir).filter(has_route()).groupBy(*ROUTE).count()
    )
    graph = Graph(route_counts.toDF("source", "target", "weight"))
    endpoints = graph.edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, pickups, dropoffs)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
        .join(page_rank(graph), "node")
        .withColumnRenamed("node", "locationid")
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities (service areas) that are at least as self-contained as boroughs."""
    trips = dataset.month_trips(spark, data_dir).filter(_BETWEEN_ZONES)
    pairs = trips.groupBy(
        least(*ROUTE).alias("low"), greatest(*ROUTE).alias("high")
    ).count()
    graph = Graph(
        pairs.selectExpr(
            "stack(2, low, high, high, low) AS (source, target)", "count AS weight"
        )
    )
    boroughs = (
        dataset.table(spark, data_dir, "zone_lookup")
        .groupBy(col("locationid").alias("node"))
        .agg(F.min("borough").alias("label"))
    )
    return (
        graph.edges.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("trip_ends"))
        .join(detect_communities(graph, boroughs), "node")
        .withColumnRenamed("node", "locationid")
    )
