"""Individual pipeline steps, each run in isolation over a full delivery.

Use these to debug unexpected load results: each shows the effect of a single scan, rule, join or
write mode without the surrounding steps.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farelake.functions import text
from farelake.functions.clock import to_timestamp_ntz
from farelake.functions.numbers import whole
from farelake.operators.conform import (
    conform_trips,
    picked_up_between,
    pickup_date,
    union_by_name,
)
from farelake.operators.enrich import ZONE_JOIN_KEYS, with_weather, with_zone
from farelake.operators.ordering import split_by_range, with_index
from farelake.operators.records import WELL_FORMED, RecordFormat, cast_to_detected_types
from farelake.plans.chunked import DATABASE_FORMAT, write_chunks
from farelake.plans.elt import BOROUGH_TRIPS_QUERY, load_raw_trips
from farelake.plans.upkeep import audit_clustering, stored_trips
from farelake.plans.weather import fetch_first_valid_responses
from farelake.runtime import create_scratch_dir
from farelake.schema import (
    CLUSTER_KEYS,
    DROPOFF,
    FLAG,
    OUTSIDE_BOROUGHS,
    PICKUP,
    TRIP_TYPES,
)
from farelake.sinks.lake import Lake
from farelake.sinks.raw import copy_files
from farelake.sources import dataset
from farelake.sources.landing import TRIPS_CSV, export_landing
from farelake.sources.parquet import read_trip_parquet
from farelake.sources.weather import validate_documents, explode_daily_entries
from farelake.sources.weather_service import RecordedService


def _csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_landing(spark, data_dir, [TRIPS_CSV]).csv_records()


def _csv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trip_format = RecordFormat(TRIP_TYPES, cut_later=["passenger_count", "ratecodeid"])
    return trip_format.read(dataset.table(spark, data_dir, "trip_csv_rows"))


def csv_with_detected_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed gzip CSV trips with an inferred schema; the flag stays a string."""
    return load_raw_trips(
        export_landing(spark, data_dir, [TRIPS_CSV]), Lake.scratch(spark)
    ).read()


def csv_with_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gzip CSV trips that match the database schema, mapping by header and keeping nulls."""
    return DATABASE_FORMAT.read(_csv_records(spark, data_dir)).drop("source_month")


def csv_without_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all gzip CSV records with inferred types; columns with any bad value stay raw strings.

    A line that cannot be split into the header's fields is returned unparsed in `broken_line`.
    """
    records = _csv_records(spark, data_dir).drop("source_month")
    return cast_to_detected_types(records, always_text=[FLAG])


def csv_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV records to chunk files, and return each record's chunk number and index."""
    records = dataset.table(spark, data_dir, "trip_csv_rows")
    chunks = write_chunks(
        records, "record_id", f"{create_scratch_dir(spark, 'chunks')}/trips"
    )
    return chunks.selectExpr(
        *(f"bigint({name})" for name in ("chunk_no", "index", "record_id"))
    )


def parquet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Parquet deliveries with the same reader that the loads use."""
    return read_trip_parquet(spark, f"{data_dir}/trip_records.parquet")


def response_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed arrays in the `daily` object of every valid weather payload."""
    validated_df = validate_documents(dataset.read_weather_responses(spark, data_dir))
    return validated_df.filter("daily IS NOT NULL").select("response_id", "daily.*")


def response_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of every valid weather payload into one row per day."""
    validated_df = validate_documents(dataset.read_weather_responses(spark, data_dir))
    return explode_daily_entries(validated_df, "response_id")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather service query for each request window, and any accepted response."""
    service = RecordedService(dataset.read_weather_responses(spark, data_dir))
    outcomes = fetch_first_valid_responses(
        dataset.table(spark, data_dir, "weather_requests"), service
    )
    return outcomes.select("request_id", "query", "response_id")


def records_from_raw_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the Parquet deliveries to a raw layer, and read the copies."""
    lake = Lake.scratch(spark)
    name = "trip_records.parquet"
    copy_files(spark, data_dir, [name], lake.raw(), lake.raw("manifests/trip_records"))
    return read_trip_parquet(spark, lake.raw(name))


def replaced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a CSV trip table's data and schema with the Parquet trips, and return the table."""
    table = Lake.scratch(spark).table("trips")
    table.replace(_csv_trips(spark, data_dir))
    table.replace(parquet_records(spark, data_dir))
    return table.read()


def appended_table(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Append the Parquet records to a table in batches, in arrival order, and return the table."""
    table = Lake.scratch(spark).table("trips")
    for batch in split_by_range(
        parquet_records(spark, data_dir), "record_id", num_batches
    ):
        table.append(batch)
    return table.read()


def trips_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and pickup time range for each date partition of the trip table."""
    partition_dir = expr("element_at(split(_metadata.file_path, '/'), -2) AS folder")
    return (
        stored_trips(spark, data_dir)
        .read()
        .groupBy(partition_dir)
        .agg(
            count("*").alias("trips"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )


def clustering_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clustering quality within and across files for each partition of the trip table.

    `out_of_order` counts the rows whose key is less than the previous row's in the same file.
    `overlapping_files` counts the files that start inside another's key range, so both are scanned.
    """
    return audit_clustering(stored_trips(spark, data_dir))


def borough_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the borough table's SQL query directly on the source data, without writing anything."""
    _csv_trips(spark, data_dir).drop("source_month").createOrReplaceTempView(
        "unstored_trips"
    )
    zones = dataset.table(spark, data_dir, "zone_lookup").replace("", None)
    zones.createOrReplaceTempView("unstored_zones")
    return spark.sql(
        BOROUGH_TRIPS_QUERY, {"trips": "unstored_trips", "zones": "unstored_zones"}
    )


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all Parquet records to the trip table schema, including out-of-month records."""
    return conform_trips(parquet_records(spark, data_dir))


def records_in_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2021, 2, 1),
    end: datetime = datetime(2021, 4, 1),
) -> DataFrame:
    """Return the records picked up in [`start`, `end`), regardless of source month."""
    return parquet_records(spark, data_dir).filter(picked_up_between(start, end))


def records_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each record's pickup `borough` and `zone` from the raw zone lookup."""
    records = parquet_records(spark, data_dir)
    zones = dataset.table(spark, data_dir, "zone_lookup")
    return with_zone(
        records, zones, "pulocationid", borough="borough", zone="zone_name"
    )


def records_with_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each record's pickup service zone, which the enriched view omits."""
    records = parquet_records(spark, data_dir)
    zones = dataset.zones(spark, data_dir)
    return with_zone(records, zones, "pulocationid", pickup_service_zone="service_zone")


def records_with_any_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null pickup borough, including N/A."""
    return records_with_pickup_zone(spark, data_dir).filter(col("borough").isNotNull())


def records_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose pickup borough is non-null and not in `OUTSIDE_BOROUGHS`."""
    records = records_with_pickup_zone(spark, data_dir)
    return records.filter(~col("borough").isin(*OUTSIDE_BOROUGHS))


def records_with_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each record's pickup and dropoff borough and zone; unmatched locations get nulls."""
    records = parquet_records(spark, data_dir)
    zones = dataset.zones(spark, data_dir)
    for prefix, join_key in ZONE_JOIN_KEYS.items():
        aliases = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone_name"}
        records = with_zone(records, zones, join_key, **aliases)
    return records


def records_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weather for each record's pickup date, without filling gaps from other dates."""
    return with_weather(
        parquet_records(spark, data_dir), dataset.weather(spark, data_dir)
    )


def numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive `index` to all Parquet records, in arrival order."""
    return with_index(parquet_records(spark, data_dir), "record_id")


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV and Parquet trips on their common columns, keeping duplicates."""
    csv_df = _csv_trips(spark, data_dir)
    return union_by_name(
        [csv_df, parquet_records(spark, data_dir).select(*csv_df.columns)]
    )


def union_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV and Parquet trips by column name, filling missing columns with null."""
    return union_by_name(
        [_csv_trips(spark, data_dir), parquet_records(spark, data_dir)],
        fill_missing=True,
    )


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pickup and dropoff times of each well-formed CSV record as `timestamp_ntz`."""
    records = RecordFormat(TRIP_TYPES).check(
        dataset.table(spark, data_dir, "trip_csv_rows")
    )
    timestamp_cols = (
        to_timestamp_ntz(expr(text.null_if_missing(name))).alias(name)
        for name in (PICKUP, DROPOFF)
    )
    return records.filter(WELL_FORMED).select("record_id", *timestamp_cols)


def filled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's clustering keys, with null and NaN replaced by 0."""
    return conformed_records(spark, data_dir).select("record_id", *CLUSTER_KEYS)


def integer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the double-typed code columns toward zero, without filling nulls."""
    code_cols = (
        whole(col(name)).alias(name) for name in ("passenger_count", "ratecodeid")
    )
    return parquet_records(spark, data_dir).select("record_id", *code_cols)


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per store-and-forward flag value; nulls are never converted to strings."""
    return (
        conformed_records(spark, data_dir)
        .groupBy(FLAG)
        .agg(count("*").alias("records"))
    )


def pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's pickup date, used as the partition key and the weather join key."""
    return parquet_records(spark, data_dir).select("record_id", pickup_date())
