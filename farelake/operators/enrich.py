"""Trip enrichment with the zone and weather dimensions.

Neither dimension is guaranteed to have unique keys, so a duplicate zone id or weather date fans out
the matching trips. No join uses a broadcast hint: Spark decides based on the dimension's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.schema import OUTSIDE_BOROUGHS, PICKUP, WEATHER_METRICS

# Maps each trip endpoint to its zone id column.
ZONE_JOIN_KEYS = {"pickup": "pulocationid", "dropoff": "dolocationid"}

# Schema of the columns added by the enriched view.
ENRICHMENT_TYPES = {
    **{
        f"{endpoint}_{field}": "string"
        for endpoint in ZONE_JOIN_KEYS
        for field in ("borough", "zone")
    },
    **dict.fromkeys(WEATHER_METRICS, "double"),
}


def build_enrichment_query(trips: str, zones: str, weather: str) -> str:
    """Build SQL over the named tables that left-joins trips to both zones and the daily weather."""
    columns, joins = ["trip.*"], []
    for endpoint, join_key in ZONE_JOIN_KEYS.items():
        columns += [
            f"{endpoint}.borough AS {endpoint}_borough",
            f"{endpoint}.zone_name AS {endpoint}_zone",
        ]
        joins.append(
            f"LEFT JOIN {zones} AS {endpoint} ON {endpoint}.locationid = trip.{join_key}"
        )
    columns += [f"daily.{metric}" for metric in WEATHER_METRICS]
    joins.append(
        f"LEFT JOIN {weather} AS daily ON CAST(daily.date AS DATE) = CAST(trip.{PICKUP} AS DATE)"
    )
    return f"SELECT {', '.join(columns)} FROM {trips} AS trip {' '.join(joins)}"


def enrich(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Run the enriched view's query against the given DataFrames."""
    query = build_enrichment_query("{trips}", "{zones}", "{weather}")
    return trips.sparkSession.sql(query, trips=trips, zones=zones, weather=weather)


def with_zone(
    df: DataFrame, zones: DataFrame, join_key: str, **column_mapping: str
) -> DataFrame:
    """Left-join zone attributes on `join_key`; unmatched rows get nulls.

    Each keyword argument maps an output column name to its source column in `zones`.
    """
    zone_cols = (col(source).alias(name) for name, source in column_mapping.items())
    lookup_df = zones.select(col("locationid").alias("listed_id"), *zone_cols)
    return df.join(lookup_df, col(join_key) == col("listed_id"), "left").drop(
        "listed_id"
    )


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join weather metrics on the pickup date; unmatched trips get nulls."""
    lookup_df = weather.select(
        col("date").cast("date").alias("entry_date"), *WEATHER_METRICS
    )
    join_condition = col(PICKUP).cast("date") == col("entry_date")
    return trips.join(lookup_df, join_condition, "left").drop("entry_date")


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather to one row per `pickup_date`, taking the maximum of each metric."""
    grouped = weather.groupBy(col("date").cast("date").alias("pickup_date"))
    return grouped.agg(*(F.max(metric).alias(metric) for metric in WEATHER_METRICS))


def filter_city_zones(zones: DataFrame) -> DataFrame:
    """Filter the raw zone lookup table to zones in a city borough."""
    return zones.filter(~col("borough").isin("", *OUTSIDE_BOROUGHS))


def get_airport_ids(zones: DataFrame) -> DataFrame:
    """Return the distinct `locationid` values of the airport zones."""
    return (
        zones.filter(col("service_zone") == "Airport").select("locationid").distinct()
    )
