"""Readers for a directory of source tables stored as `<name>.parquet`, listed in the README."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.conform import (
    conform_zones,
    filter_delivery_month,
    is_in_delivery_month,
    picked_up_in_month,
    union_by_name,
)
from farelake.operators.records import RecordFormat
from farelake.runtime import ensure_parallelism
from farelake.schema import CSV_COLUMNS, TRIP_TYPES, to_ddl
from farelake.sources.weather import validate_documents, explode_daily_entries

_IDS = {"record_id": "bigint", "source_month": "string"}
TABLE_TYPES = {
    "trip_records": _IDS | TRIP_TYPES,
    "trip_csv_rows": _IDS | dict.fromkeys(CSV_COLUMNS, "string"),
    "trip_files": {
        "file_id": "bigint",
        "file_name": "string",
        "source_month": "string",
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "trip_corrections": {
        "change_id": "bigint",
        "record_id": "bigint",
        "changed_at": "timestamp_ntz",
        "withdrawn": "boolean",
        "source_month": "string",
        **TRIP_TYPES,
    },
    "zone_lookup": {
        "locationid": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "weather_docs": {"doc_id": "bigint", "source_month": "string", "payload": "string"},
    "weather_requests": {
        "request_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "start_date": "date",
        "end_date": "date",
        "time_zone": "string",
    },
    "weather_responses": {
        "response_id": "bigint",
        "request_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "payload": "string",
    },
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table without transforming it."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Parquet-sourced trips picked up in their delivery month, with values unchanged."""
    return table(spark, data_dir, "trip_records").filter(is_in_delivery_month())


def read_trips_for_month(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    """Read one month of `month_trips`, using filters that support predicate pushdown."""
    return filter_delivery_month(table(spark, data_dir, "trip_records"), month).filter(
        picked_up_in_month(month)
    )


def all_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union `month_trips` with the well-formed CSV trips picked up in their delivery month."""
    trip_format = RecordFormat(TRIP_TYPES, cut_later=["passenger_count"])
    csv_df = trip_format.read(table(spark, data_dir, "trip_csv_rows"))
    return union_by_name(
        [month_trips(spark, data_dir), csv_df.filter(is_in_delivery_month())],
        fill_missing=True,
    )


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup, converting missing-value placeholders to null."""
    return conform_zones(table(spark, data_dir, "zone_lookup"))


def read_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recorded responses, partitioned across all cores as they are small but slow to parse."""
    return ensure_parallelism(table(spark, data_dir, "weather_responses"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per daily entry in the city's valid weather documents."""
    documents_df = validate_documents(table(spark, data_dir, "weather_docs"))
    return explode_daily_entries(documents_df, "doc_id", "source_month")
