"""ELT pipeline that loads CSV files into raw tables, then builds a derived table from a SQL file.

Unlike the warehouse load, this keeps out-of-month and null pickups, does not fill nulls with zeros,
and preserves N/A in the zone lookup as a literal string.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.records import (
    WELL_FORMED,
    RecordFormat,
    cast_to_detected_types,
    narrow_format,
)
from farelake.runtime import cached, run_concurrently, store
from farelake.schema import CODED_TRIP_TYPES
from farelake.sinks.lake import Lake
from farelake.sinks.layout import Layout
from farelake.sinks.raw import copy_files
from farelake.sinks.tables import Table
from farelake.sources.csv import read_zone_csv
from farelake.sources.landing import TRIPS_CSV, ZONES, Landing, export_landing

BOROUGH_TRIPS = "borough_trips"
BOROUGH_TRIPS_QUERY = (
    resources.files(__package__).joinpath("borough_trips.sql").read_text()
)
BOROUGH_TRIPS_LAYOUT = Layout.by_pickup_day("vendorid", "pulocationid")


def load_raw_trips(landing: Landing, lake: Lake) -> Table:
    """Replace `raw_trips` with all well-formed CSV trips, using the narrowest inferred types.

    Malformed records are quarantined before type inference; otherwise one invalid value would
    force its entire column to string.
    """
    table = lake.table("raw_trips")
    declared_format = RecordFormat(CODED_TRIP_TYPES)
    raw_df = landing.csv_records().drop("source_month")
    with cached(declared_format.check(raw_df)) as checked_df:
        store(declared_format.rejected(checked_df), lake.quarantine("raw_trips"))
        inferred_format = narrow_format(
            checked_df.filter(WELL_FORMED), CODED_TRIP_TYPES
        )
        table.replace(inferred_format.accepted(checked_df))
    return table


def load_raw_zones(landing: Landing, lake: Lake) -> Table:
    """Replace `raw_zones` with the zone lookup, inferring types. Only empty strings become null."""
    table = lake.table("raw_zones")
    zones_df = read_zone_csv(lake.spark, landing.path(ZONES))
    table.replace(
        cast_to_detected_types(zones_df, always_text=["borough", "zone_name"])
    )
    return table


def transform(target: Table, query: str, **tables: Table) -> None:
    """Replace `target` with the result of `query`, binding each keyword to `IDENTIFIER(:name)`."""
    table_names = {parameter: table.name for parameter, table in tables.items()}
    # The layout samples rows before writing, so cache the result to avoid running the query twice.
    with cached(target.spark.sql(query, args=table_names)) as result_df:
        target.replace(result_df)


def load_and_transform(
    landing: Landing,
    lake: Lake,
    query: str = BOROUGH_TRIPS_QUERY,
    table_name: str = BOROUGH_TRIPS,
    layout: Layout | None = BOROUGH_TRIPS_LAYOUT,
) -> Table:
    """Archive and load the trip and zone CSVs, then rebuild the target table. Idempotent."""
    spark = lake.spark
    manifest_path = lake.raw("manifests/raw_tables")
    trips_table, zones_table, _ = run_concurrently(
        spark,
        lambda: load_raw_trips(landing, lake),
        lambda: load_raw_zones(landing, lake),
        lambda: copy_files(
            spark, landing.root, [TRIPS_CSV, ZONES], lake.raw(), manifest_path
        ),
    )
    target = lake.table(table_name, layout)
    transform(target, query, trips=trips_table, zones=zones_table)
    return target


def elt_borough_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partitioned, clustered table of trips that start in a known borough."""
    landing = export_landing(spark, data_dir, [TRIPS_CSV, ZONES])
    return load_and_transform(landing, Lake.scratch(spark)).read().drop("pickup_date")
