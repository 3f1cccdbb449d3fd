"""Audit the zone and weather joins for dropped trips, unmatched keys and fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from farelake.operators.conform import is_in_delivery_month, pickup_date, pickup_zone
from farelake.operators.enrich import ZONE_JOIN_KEYS, filter_city_zones, with_zone
from farelake.operators.records import RecordFormat
from farelake.schema import TRIP_TYPES
from farelake.sources import dataset


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip location IDs missing from the zone lookup, which produce nulls in the view."""
    trip_locations = (
        dataset.month_trips(spark, data_dir)
        .select(
            pickup_date(),
            pickup_zone().alias("pickup"),
            col("dolocationid").alias("dropoff"),
        )
        .unpivot("pickup_date", list(ZONE_JOIN_KEYS), "trip_end", "locationid")
    )
    location_stats = trip_locations.groupBy("trip_end", "locationid").agg(
        count("*").alias("trips"),
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )
    zones = dataset.table(spark, data_dir, "zone_lookup")
    return location_stats.join(zones, "locationid", "left_anti").select(
        *location_stats.columns
    )


def audit_view_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily join fan-out in the enriched view from duplicate zone IDs and weather dates.

    Row counts are derived from join key frequencies, without producing the fanned-out rows.
    """
    zone_key_counts = (
        dataset.table(spark, data_dir, "zone_lookup").groupBy("locationid").count()
    )
    duplicate_zones = zone_key_counts.filter("count > 1")
    trips = dataset.month_trips(spark, data_dir).select(
        pickup_date(), pickup_zone(), "dolocationid"
    )
    trips = with_zone(trips, duplicate_zones, "pulocationid", pickup_rows="count")
    trips = with_zone(trips, duplicate_zones, "dolocationid", dropoff_rows="count")
    daily_counts = trips.groupBy("pickup_date").agg(
        expr("count(*) AS trips"),
        expr("sum(nvl(pickup_rows, 1) * nvl(dropoff_rows, 1)) AS zoned_rows"),
        expr("count(nvl(pickup_rows, dropoff_rows)) AS in_repeated_zones"),
    )
    weather_counts = (
        dataset.weather(spark, data_dir)
        .groupBy(expr("date(date) AS pickup_date"))
        .agg(expr("count(*) AS entries"))
    )
    return daily_counts.join(weather_counts, "pickup_date", "left").selectExpr(
        "pickup_date",
        "trips",
        "nvl(entries, 0) AS weather_entries",
        "zoned_rows * nvl(entries, 1) AS view_rows",
        "if(entries > 1, trips, in_repeated_zones) AS multiplied_trips",
    )


def compare_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CSV trips per zone that pass the month filter, the borough filter, both or neither."""
    trips = RecordFormat(TRIP_TYPES).read(
        dataset.table(spark, data_dir, "trip_csv_rows")
    )
    zone_trip_counts = trips.groupBy("pulocationid").agg(
        count("*").alias("trips"), count_if(is_in_delivery_month()).alias("in_month")
    )
    city_zones = filter_city_zones(dataset.table(spark, data_dir, "zone_lookup"))
    city_zone_flags = city_zones.selectExpr("locationid", "true AS in_city").distinct()
    return (
        with_zone(zone_trip_counts, city_zone_flags, "pulocationid", in_city="in_city")
        .groupBy(pickup_zone())
        .agg(
            expr("sum(if(in_city, in_month, 0)) AS kept_by_both"),
            expr("sum(if(in_city, 0, in_month)) AS month_only"),
            expr("sum(if(in_city, trips - in_month, 0)) AS borough_only"),
            expr("sum(if(in_city, 0, trips - in_month)) AS kept_by_neither"),
        )
    )
