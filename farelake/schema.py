"""Names and types of the trip, zone and weather columns."""

from collections.abc import Mapping

from farelake.functions.text import quoted

Types = Mapping[str, str]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
FLAG = "store_and_fwd_flag"

# Trip columns in canonical order, with the types used in the source Parquet files.
TRIP_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    FLAG: "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)

# The monthly CSV files predate the airport fee.
CSV_COLUMNS = tuple(name for name in TRIP_COLUMNS if name != "airport_fee")

# passenger_count is a clustering key of the trip table, so it is stored as an integer.
STORED_TRIP_TYPES = TRIP_TYPES | {"passenger_count": "bigint"}

# All counts and codes as integers, for database tables and typed scans.
CODED_TRIP_TYPES = STORED_TRIP_TYPES | {"ratecodeid": "bigint"}

# Common dashboard filter columns, in the trip table's sort order.
CLUSTER_KEYS = ("vendorid", "pulocationid", "payment_type", "passenger_count")

ROUTE = ("pulocationid", "dolocationid")

# The amounts that should add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

CARD_PAYMENT = 1
METERED_RATE = 1

# Borough values in the zone lookup that are not NYC boroughs.
OUTSIDE_BOROUGHS = ("N/A", "Unknown", "EWR")

# Maps the weather API's daily metric names to column names.
WEATHER_ARRAYS = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "precipitation_sum": "precipitation",
    "windspeed_10m_max": "wind_speed_max",
}
WEATHER_METRICS = tuple(WEATHER_ARRAYS.values())


def to_ddl(column_types: Types) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
