"""Trip queries that use the table's partitioning and clustering keys, plus an enriched view."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.operators.conform import conform_trips, picked_up_between
from farelake.operators.enrich import get_airport_ids, build_enrichment_query
from farelake.plans.upkeep import stored_trips
from farelake.schema import CARD_PAYMENT
from farelake.sinks.tables import Table
from farelake.sources import dataset

# Up to this many zones are inlined as an IN list, which allows Parquet predicate pushdown.
_MAX_IN_LIST_ZONES = 1000


def trips_between(trips: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter the trip table, or a view of it, to pickups in [`start`, `end`).

    Spark can't prune date partitions from a timestamp predicate, so `pickup_date` is filtered too.
    """
    last_day = (end - timedelta(microseconds=1)).date()
    pruned_df = trips.filter(
        f"pickup_date BETWEEN DATE '{start.date()}' AND DATE '{last_day}'"
    )
    return pruned_df.filter(picked_up_between(start, end)).drop("pickup_date")


def trips_matching(
    table: Table,
    vendors: Collection[int] | None = None,
    zones: DataFrame | None = None,
    payment_types: Collection[int] | None = None,
    min_passengers: int | None = None,
) -> DataFrame:
    """Return the trips matching all given filters; `zones` holds the pickup `locationid`s."""
    trips = table.read().drop("pickup_date")
    if vendors is not None:
        trips = trips.filter(col("vendorid").isin(list(vendors)))
    if payment_types is not None:
        trips = trips.filter(col("payment_type").isin(list(payment_types)))
    if min_passengers is not None:
        trips = trips.filter(col("passenger_count") >= min_passengers)
    if zones is None:
        return trips
    zone_ids = [
        zone_id
        for (zone_id,) in zones.select("locationid").take(_MAX_IN_LIST_ZONES + 1)
    ]
    if len(zone_ids) <= _MAX_IN_LIST_ZONES:
        return trips.filter(col("pulocationid").isin(zone_ids))
    return trips.join(zones, col("pulocationid") == col("locationid"), "left_semi")


def read_pickup_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2021, 2, 26, 18),
    end: datetime = datetime(2021, 3, 15, 6),
) -> DataFrame:
    """Write the trip table, and read a pickup time range using partition pruning."""
    return trips_between(stored_trips(spark, data_dir).read(), start, end).drop(
        "source_month"
    )


def read_by_cluster_keys(
    spark: SparkSession,
    data_dir: str,
    vendors: Collection[int] | None = None,
    payment_types: Collection[int] | None = (CARD_PAYMENT,),
    min_passengers: int | None = 2,
) -> DataFrame:
    """Write the trip table, and read airport pickups (default: paid by card, 2+ passengers)."""
    airports = get_airport_ids(dataset.table(spark, data_dir, "zone_lookup"))
    table = stored_trips(spark, data_dir)
    filtered_df = trips_matching(
        table, vendors, airports, payment_types, min_passengers
    )
    return filtered_df.drop("source_month")


def trips_enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view that joins source trips to their pickup and dropoff zones and daily weather.

    No data is copied. The temporary view `trips_enriched` references the temporary views
    `delivered_trips`, `delivered_zones` and `delivered_weather` by name, so it stays up to date
    when any of them is replaced.
    """
    sources = {
        "delivered_trips": conform_trips(dataset.month_trips(spark, data_dir)).drop(
            "source_month"
        ),
        "delivered_zones": dataset.zones(spark, data_dir),
        "delivered_weather": dataset.weather(spark, data_dir),
    }
    for view_name, df in sources.items():
        df.createOrReplaceTempView(view_name)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW trips_enriched AS {build_enrichment_query(*sources)}"
    )
    return spark.table("trips_enriched")
