"""Fast estimates from histograms and sketches, and a weighted sample for desktop tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from farelake.functions.numbers import is_finite, zero_if_null
from farelake.operators.conform import (
    has_route,
    pickup_date,
    pickup_zone,
    union_by_name,
)
from farelake.operators.quantiles import GROUP_SIZE, histogram, values_at_positions
from farelake.operators.sampling import stratified_sample
from farelake.runtime import materialize
from farelake.schema import ROUTE
from farelake.sinks.lake import Lake
from farelake.sources import dataset

_FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per daily sketch.
_SKETCH_BITS = 14


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 fare per month and zone; a null zone marks the citywide rollup.

    Metered fares have low cardinality, so a histogram is smaller than a quantile sketch. It is
    also exact, and is merged in parallel across all tasks instead of in one task per group.
    """
    keys = ["source_month", "pulocationid"]
    fare = col("fare_amount")
    trips = dataset.month_trips(spark, data_dir).filter(is_finite(fare))
    by_zone = histogram(trips.select("source_month", pickup_zone(), fare), keys, fare)
    citywide = by_zone.groupBy("source_month", "value").agg(
        F.sum("frequency").alias("frequency")
    )
    positions = {name: ceil(col(GROUP_SIZE) * q) for name, q in _FARE_QUANTILES.items()}
    fare_quantiles = values_at_positions(
        union_by_name([by_zone, citywide], fill_missing=True), keys, positions
    )
    return fare_quantiles.withColumnRenamed(GROUP_SIZE, "trips")


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a route and build a HyperLogLog `sketch` of routes per `pickup_date`."""
    sketch = hll_sketch_agg(xxhash64(*ROUTE), _SKETCH_BITS).alias("sketch")
    return (
        trips.filter(has_route())
        .groupBy(pickup_date())
        .agg(count("*").alias("trips"), sketch)
    )


def routes_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct routes per day, week (from Monday) and month."""
    periods = sketches.selectExpr(
        "trips",
        "sketch",
        """stack(3,
            'day', pickup_date,
            'week', trunc(pickup_date, 'week'),
            'month', trunc(pickup_date, 'month')) AS (period_kind, period_start)""",
    )
    return periods.groupBy("period_kind", "period_start").agg(
        F.sum("trips").alias("trips"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate the distinct routes per period."""
    table = Lake.scratch(spark).table("route_sketches")
    table.replace(daily_route_sketches(dataset.month_trips(spark, data_dir)))
    return routes_per_period(table.read())


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, inverse_support: int = 500
) -> DataFrame:
    """Return the routes that account for at least `1 / inverse_support` of trips with a route.

    Counts are exact: route cardinality is low enough that counting is cheaper than a sketch.
    """
    trips = dataset.month_trips(spark, data_dir).filter(has_route())
    route_counts = materialize(
        trips.groupBy(*ROUTE).agg(count("*").alias("estimated_trips"))
    )
    with_total = route_counts.withColumn(
        "all_trips", route_counts.selectExpr("sum(estimated_trips)").scalar()
    )
    return with_total.filter(f"estimated_trips * {inverse_support} >= all_trips")


def sample_dashboard_extract(
    spark: SparkSession, data_dir: str, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of trips, stratified by pickup date and payment type."""
    trips = dataset.month_trips(spark, data_dir).select(
        "record_id",
        pickup_date(),
        zero_if_null("payment_type").alias("payment_type"),
        "pulocationid",
        "total_amount",
    )
    return stratified_sample(
        trips, ["pickup_date", "payment_type"], "record_id", downsample_factor, seed
    )
