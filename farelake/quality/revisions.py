"""Compare versions of the same data across lake layers, trip corrections and weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from farelake.operators.conform import pickup_date, select_with_schema
from farelake.plans.corrections import Corrections
from farelake.plans.warehouse import INITIAL_MONTHS, NEXT_MONTH, Warehouse
from farelake.plans.weather import POINT, extract_point_entries
from farelake.schema import STORED_TRIP_TYPES, TRIP_COLUMNS, WEATHER_METRICS
from farelake.sinks.lake import Lake
from farelake.sources import dataset
from farelake.sources.landing import export_landing


def _day_checksums(trips: DataFrame, prefix: str) -> DataFrame:
    # Spark's hash skips nulls, so include null flags to detect a value moving to a null column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in TRIP_COLUMNS)
    return (
        select_with_schema(trips, STORED_TRIP_TYPES)
        .groupBy(pickup_date())
        .agg(
            expr(f"count(*) AS {prefix}_trips"),
            expr(
                f"sum(CAST(xxhash64({hash_args}) AS decimal(38))) AS {prefix}_checksum"
            ),
        )
    )


def compare_layers(warehouse: Warehouse) -> DataFrame:
    """Check whether the trip table matches the processed layer for each pickup date.

    Each side is aggregated to one checksum per day to avoid shuffling trip rows. A mismatch
    results from a duplicate append, an interrupted load, or corrections merged into that day.
    """
    processed_checksums = _day_checksums(warehouse.processed_trips(), "processed")
    stored_checksums = _day_checksums(warehouse.trips.read(), "stored")
    return processed_checksums.join(stored_checksums, "pickup_date", "full").selectExpr(
        "pickup_date",
        "nvl(processed_trips, 0) AS processed_trips",
        "nvl(stored_trips, 0) AS stored_trips",
        "processed_checksum <=> stored_checksum AS identical",
    )


def reconcile_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and reconcile its trip table against the processed layer by day."""
    warehouse = Warehouse(Lake.scratch(spark))
    months = [*INITIAL_MONTHS, NEXT_MONTH]
    warehouse.load(export_landing(spark, data_dir, months=months), months)
    return compare_layers(warehouse)


def corrected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected values per vendor and column, showing which fields each vendor misreports.

    Each source record is compared with its latest correction, unless that is a withdrawal.
    """
    latest_corrections = Corrections(
        dataset.table(spark, data_dir, "trip_corrections")
    ).winners
    source_records = dataset.table(spark, data_dir, "trip_records")
    joined = source_records.alias("old").join(
        latest_corrections.filter("NOT withdrawn").alias("new"), "record_id"
    )
    stack_args = ", ".join(
        f"'{name}', old.{name} <=> new.{name}, old.{name} IS NULL"
        for name in TRIP_COLUMNS
    )
    return (
        joined.selectExpr(
            "nvl(old.vendorid, 0) AS vendorid",
            f"stack({len(TRIP_COLUMNS)}, {stack_args}) AS (column_name, same, was_null)",
        )
        .filter("NOT same")
        .groupBy("vendorid", "column_name")
        .agg(count("*").alias("changed"), count_if("was_null").alias("filled_in"))
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location, date and metric with conflicting values across valid responses."""
    requests = dataset.table(spark, data_dir, "weather_requests")
    return (
        extract_point_entries(dataset.read_weather_responses(spark, data_dir), requests)
        .unpivot([*POINT, "date"], list(WEATHER_METRICS), "metric", "value")
        .groupBy(*POINT, "date", "metric")
        .agg(
            count("value").alias("answers"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .filter("lowest < highest")
    )
