"""Trip, revenue and tip aggregates by borough, route and dashboard filter.

Trips are pre-aggregated by zone ID before the join to the zone lookup. As in the enriched view,
a zone that appears twice in the lookup is counted twice unless a report says otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number, when

from farelake.functions.numbers import (
    unrounded_revenue,
    round_to_cents,
    finite,
    is_positive,
    revenue,
)
from farelake.operators.conform import (
    filter_card_payments,
    conform_trips,
    has_route,
    pickup_date,
    pickup_zone,
)
from farelake.operators.enrich import get_airport_ids, with_zone
from farelake.operators.quantiles import histogram, quantiles
from farelake.schema import CARD_PAYMENT, CLUSTER_KEYS, ROUTE
from farelake.sources import dataset


def _totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys).agg(count("*").alias("trips"), unrounded_revenue())


def daily_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, card trips, revenue and average fare and distance by day and pickup borough."""
    fare = col("fare_amount")
    distance = col("trip_distance")
    fare = when(is_positive(fare), fare)
    distance = when(is_positive(distance), distance)
    zone_totals = (
        dataset.month_trips(spark, data_dir)
        .groupBy(pickup_date(), pickup_zone())
        .agg(
            expr("count(*) AS trips"),
            expr(f"count_if(payment_type = {CARD_PAYMENT}) AS card_trips"),
            unrounded_revenue(),
            F.sum(fare).alias("fares"),
            count(fare).alias("with_fare"),
            F.sum(distance).alias("miles"),
            count(distance).alias("with_distance"),
        )
    )
    return (
        with_zone(
            zone_totals,
            dataset.zones(spark, data_dir),
            "pulocationid",
            borough="borough",
        )
        .groupBy("pickup_date", "borough")
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(card_trips) AS card_trips"),
            revenue(),
            expr("try_divide(sum(fares), sum(with_fare)) AS avg_fare"),
            expr("try_divide(sum(miles), sum(with_distance)) AS avg_distance"),
        )
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and share of origin trips for each origin-destination borough pair."""
    zones = dataset.zones(spark, data_dir)
    routes = _totals(
        dataset.month_trips(spark, data_dir), pickup_zone(), "dolocationid"
    )
    routes = with_zone(routes, zones, "pulocationid", pickup_borough="borough")
    routes = with_zone(routes, zones, "dolocationid", dropoff_borough="borough")
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("trips").alias("trips"), revenue())
        .withColumn("origin_share", col("trips") / origin_total)
    )


def top_routes_per_borough(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` routes by trip count for each month and pickup borough.

    A route is counted once in each distinct borough that its pickup zone maps to.
    """
    trips = dataset.month_trips(spark, data_dir).filter(has_route())
    boroughs = dataset.zones(spark, data_dir).selectExpr(
        "locationid AS pulocationid", "borough"
    )
    rank_window = Window.partitionBy("source_month", "borough").orderBy(
        desc("trips"), *ROUTE
    )
    return (
        trips.groupBy("source_month", *ROUTE)
        .agg(count("*").alias("trips"), revenue())
        .join(boroughs.dropna().distinct(), "pulocationid")
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .select("source_month", "borough", "route_rank", *ROUTE, "trips", "revenue")
    )


def filter_key_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of the four dashboard filters; null means all values."""
    # Pre-aggregate the trips because the cube expands each input row into 16 grouping sets.
    base_totals = _totals(
        conform_trips(dataset.month_trips(spark, data_dir)), *CLUSTER_KEYS
    )
    return base_totals.cube(*CLUSTER_KEYS).agg(F.sum("trips").alias("trips"), revenue())


def zone_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tipping frequency and tip rates per pickup zone. Only card tips are recorded."""
    keys = ["pulocationid"]
    tip = col("tip_amount")
    fare = col("fare_amount")
    card_trips = filter_card_payments(dataset.month_trips(spark, data_dir)).select(
        pickup_zone(), tip, fare
    )
    aggregates = (
        F.sum(tip).alias("tips"),
        F.sum(fare).alias("fares"),
        count_if(tip > 0).alias("tipped"),
    )
    rate_counts = histogram(card_trips, keys, tip / fare, *aggregates)
    totals = rate_counts.groupBy(*keys).agg(
        expr("sum(frequency) AS card_trips"),
        expr("sum(tipped) / sum(frequency) AS tipped_share"),
        expr("sum(tips) / sum(fares) AS tip_rate"),
    )
    medians = quantiles(rate_counts, keys, {"median_tip_rate": 0.5}).select(
        *keys, "median_tip_rate"
    )
    return totals.join(medians, keys)


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly trips from and to each airport. Fees are null, not 0, if unrecorded."""
    id_columns = ["source_month", "total_amount", "airport_fee"]
    endpoints = (
        dataset.all_month_trips(spark, data_dir)
        .withColumnsRenamed({"pulocationid": "from", "dolocationid": "to"})
        .unpivot(id_columns, ["from", "to"], "direction", "locationid")
    )
    airports = get_airport_ids(dataset.table(spark, data_dir, "zone_lookup"))
    fee = finite(col("airport_fee"))
    return (
        endpoints.join(airports, "locationid", "left_semi")
        .groupBy("locationid", "direction", "source_month")
        .agg(
            count("*").alias("trips"),
            revenue(),
            count(fee).alias("fee_known_trips"),
            round_to_cents(F.sum(fee)).alias("airport_fees"),
        )
    )
