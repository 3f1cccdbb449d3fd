"""Ingest landed files into the processed layer: clean, count and write each source as Parquet."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from farelake import files
from farelake.operators.conform import (
    conform_trips,
    conform_zones,
    is_in_delivery_month,
    picked_up_in_month,
    select_with_schema,
    union_by_name,
)
from farelake.operators.records import RecordFormat
from farelake.runtime import cached, run_concurrently, store
from farelake.schema import CSV_COLUMNS, STORED_TRIP_TYPES
from farelake.sinks.lake import Lake
from farelake.sinks.layout import WEATHER_LAYOUT
from farelake.sinks.raw import download_files
from farelake.sources import dataset
from farelake.sources.csv import read_zone_csv
from farelake.sources.landing import (
    TRIP_SOURCES,
    TRIPS_CSV,
    TRIPS_PARQUET,
    WEATHER,
    ZONES,
    Landing,
    export_landing,
    month_folder,
)
from farelake.sources.parquet import read_trip_parquet
from farelake.sources.weather import (
    validate_documents,
    explode_daily_entries,
    filter_invalid_documents,
    read_documents,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Processed:
    """Result of processing one source: the rows read back from storage, and ingestion counts.

    For weather, the row counts refer to daily entries and `quarantined` counts documents.
    """

    folder: str
    rows: DataFrame = field(repr=False)
    rows_read: int
    rows_kept: int
    quarantined: int = 0


def land_trips(landing: Landing, url_template: str, months: Sequence[str]) -> DataFrame:
    """Download the trip file for each month not yet landed, and return the new files.

    `url_template` has a `{month}` placeholder. A .parquet path lands as Parquet, any other as CSV.
    """
    downloads = []
    for month in sorted(set(months)):
        url = url_template.replace("{month}", month)
        name = posixpath.basename(urlsplit(url).path)
        source = TRIPS_PARQUET if name.endswith(".parquet") else TRIPS_CSV
        if not any(landing.has_files(month_folder(src, month)) for src in TRIP_SOURCES):
            downloads.append((url, f"{month_folder(source, month)}/{name}"))
    downloads_df = landing.spark.createDataFrame(
        downloads, "url string, file_name string"
    )
    return download_files(downloads_df, landing.root)


def process_trips(landing: Landing, lake: Lake, source: str, month: str) -> Processed:
    """Cast, conform and write one month of CSV or Parquet trips, dropping out-of-month pickups."""
    folder = month_folder(source, month)
    if source == TRIPS_PARQUET:
        trips = read_trip_parquet(lake.spark, landing.path(folder))
        return _write_month(trips, month, lake, folder)
    trip_format = RecordFormat(STORED_TRIP_TYPES)
    with cached(trip_format.check(landing.csv_records(folder))) as validated_df:
        result = _write_month(trip_format.accepted(validated_df), month, lake, folder)
        _, invalid_count = _write_and_count(
            trip_format.rejected(validated_df), lake.quarantine(folder)
        )
    return replace(
        result, rows_read=result.rows_read + invalid_count, quarantined=invalid_count
    )


def process_zones(landing: Landing, lake: Lake) -> Processed:
    """Write the zone lookup with missing-value markers as null. Malformed input fails the job."""
    zones = conform_zones(read_zone_csv(lake.spark, landing.path(ZONES)))
    typed_df = zones.withColumn("locationid", col("locationid").cast("bigint"))
    stored_df, row_count = _write_and_count(typed_df, lake.processed(ZONES))
    return Processed(ZONES, stored_df, row_count, row_count)


def process_weather(
    landing: Landing, lake: Lake, months: Sequence[str] = ()
) -> Processed:
    """Flatten the valid weather documents for `months` (default: all) into daily rows."""
    sources = [month_folder(WEATHER, month) for month in months] or [WEATHER]
    folder = f"{WEATHER}/{min(months)}_to_{max(months)}" if months else f"{WEATHER}/all"
    documents = read_documents(lake.spark, *map(landing.path, sources))
    with cached(validate_documents(documents)) as validated_df:
        daily_df, row_count = _write_and_count(
            explode_daily_entries(validated_df, "doc_id"), lake.processed(folder)
        )
        _, invalid_count = _write_and_count(
            filter_invalid_documents(validated_df), lake.quarantine(folder)
        )
    return Processed(folder, daily_df, row_count, row_count, invalid_count)


def process_trip_months(trips: DataFrame, lake: Lake) -> DataFrame:
    """Like `process_trips`, but for multiple months of typed trips, in one pass with no shuffle.

    Only the month partitions present in `trips` are overwritten. Returns all processed months.
    """
    spark = lake.spark
    path = lake.processed(TRIPS_PARQUET)
    in_month_df = conform_trips(trips.filter(is_in_delivery_month()))
    writer = in_month_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    counts_df = trips.groupBy("source_month").agg(
        count("*"), count_if(is_in_delivery_month())
    )
    _, month_counts = run_concurrently(
        spark,
        lambda: writer.partitionBy("source_month").parquet(path),
        counts_df.collect,
    )
    partition_dirs = files.list_visible_names(spark, path)
    for month, rows_read, rows_kept in month_counts:
        log.info("%s: kept %d of %d trips", month, rows_kept, rows_read)
        if not rows_kept and f"source_month={month}" in partition_dirs:
            empty_df = in_month_df.drop("source_month").limit(0)
            store(empty_df, lake.processed(month_folder(TRIPS_PARQUET, month)))
    return (
        spark.read.schema(in_month_df.schema).parquet(path).select(*in_month_df.columns)
    )


def _write_month(trips: DataFrame, month: str, lake: Lake, folder: str) -> Processed:
    input_metrics = Observation()
    observed_df = conform_trips(trips).observe(input_metrics, count("*").alias("rows"))
    stored_df, rows_kept = _write_and_count(
        observed_df.filter(picked_up_in_month(month)), lake.processed(folder)
    )
    return Processed(folder, stored_df, input_metrics.get["rows"], rows_kept)


def _write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    output_metrics = Observation()
    stored_df = store(df.observe(output_metrics, count("*").alias("rows")), path)
    return stored_df, output_metrics.get["rows"]


def ingest_csv_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the gzip CSV delivery to schema-aligned Parquet, and return the written rows.

    Malformed records are quarantined rather than loaded with nulls in place of invalid fields.
    """
    landing = export_landing(spark, data_dir, [TRIPS_CSV])
    lake = Lake.scratch(spark)
    process_month = partial(process_trips, landing, lake, TRIPS_CSV)
    results = [process_month(month) for month in landing.months(TRIPS_CSV)]
    log.info("Processed %s", results)
    schema = {"record_id": "bigint"} | {
        name: STORED_TRIP_TYPES[name] for name in CSV_COLUMNS
    }
    return select_with_schema(
        union_by_name([result.rows for result in results] or [spark.range(0)]), schema
    )


def ingest_parquet_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each Parquet delivery to the trip table schema, and return the processed months."""
    return process_trip_months(
        dataset.table(spark, data_dir, "trip_records"), Lake.scratch(spark)
    )


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone table from CSV, with missing-value markers as null, and return the table."""
    landing = export_landing(spark, data_dir, [ZONES])
    lake = Lake.scratch(spark)
    table = lake.table(ZONES)
    table.replace(process_zones(landing, lake).rows)
    return table.read()


def ingest_weather_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid weather documents as one table of daily rows, and return the table."""
    landing = export_landing(spark, data_dir, [WEATHER])
    lake = Lake.scratch(spark)
    table = lake.table(WEATHER, WEATHER_LAYOUT)
    table.replace(process_weather(landing, lake).rows)
    return table.read().drop(WEATHER_LAYOUT.partition)
