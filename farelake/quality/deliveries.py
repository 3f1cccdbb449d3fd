"""Pre-load validation of CSV rows, uploaded files and weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    nullif,
    sort_array,
    when,
)

from farelake.functions import text
from farelake.functions.numbers import zero_if_null
from farelake.operators.conform import is_in_delivery_month
from farelake.operators.records import WELL_FORMED, RecordFormat, detect_types
from farelake.runtime import cached, cached, materialize, ensure_parallelism, store
from farelake.schema import (
    CSV_COLUMNS,
    FLAG,
    PICKUP,
    TRIP_COLUMNS,
    TRIP_TYPES,
    WEATHER_METRICS,
)
from farelake.sinks.lake import Lake
from farelake.sources import dataset
from farelake.sources.uploads import (
    BLOCK_KEY,
    get_file_headers,
    parse_records,
    unpack_to_blocks,
    with_digest,
)
from farelake.sources.weather import validate_responses

_TRIP_FORMAT = RecordFormat(TRIP_TYPES)


def separate_malformed(
    records: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid and malformed records to separate paths, and read back the quarantined ones."""
    with cached(_TRIP_FORMAT.check(ensure_parallelism(records))) as validated:
        store(_TRIP_FORMAT.accepted(validated), accepted_path)
        return store(_TRIP_FORMAT.rejected(validated), quarantine_path)


def quarantine_malformed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records and return one row per field that fails to parse."""
    lake = Lake.scratch(spark)
    records = dataset.table(spark, data_dir, "trip_csv_rows")
    malformed = separate_malformed(
        records, lake.processed("trips"), lake.quarantine("trips")
    )
    return malformed.select(
        "record_id", explode("reasons").alias("column_name", "raw_value")
    )


def detect_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and count the values in each type class."""
    records = ensure_parallelism(dataset.table(spark, data_dir, "trip_csv_rows"))
    return detect_types(records, CSV_COLUMNS, always_text=[FLAG])


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, null-pickup, out-of-month and kept records per source and month."""
    csv_records = _TRIP_FORMAT.check(
        dataset.table(spark, data_dir, "trip_csv_rows")
    ).selectExpr(
        "'trip_csv_rows' AS source_table",
        "source_month",
        WELL_FORMED,
        f"{text.parse(PICKUP, 'timestamp_ntz')} AS {PICKUP}",
    )
    parquet_records = dataset.table(spark, data_dir, "trip_records").selectExpr(
        "'trip_records' AS source_table",
        "source_month",
        f"true AS {WELL_FORMED}",
        PICKUP,
    )
    record_status = (
        when(~col(WELL_FORMED), "malformed")
        .when(col(PICKUP).isNull(), "null_pickup")
        .when(is_in_delivery_month(), "kept")
        .otherwise("outside_month")
    )
    statuses = ("malformed", "null_pickup", "outside_month", "kept")
    return (
        csv_records.unionByName(parquet_records)
        .withColumn("fate", record_status)
        .groupBy("source_table", "source_month")
        .agg(
            count("*").alias("rows_read"),
            *(expr(f"count_if(fate = '{status}') AS {status}") for status in statuses),
        )
    )


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each uploaded file for readability, header schema drift and duplicate content."""
    uploads = dataset.table(spark, data_dir, "trip_files")
    with cached(
        unpack_to_blocks(with_digest(uploads.select("file_id", "file_bytes")))
    ) as blocks:
        headers = materialize(get_file_headers(blocks))
        record_counts = materialize(
            _TRIP_FORMAT.check(
                parse_records(blocks.drop("sha256").hint("rebalance", *BLOCK_KEY))
            )
            .groupBy("file_id")
            .agg(
                count("*").alias("records"),
                expr(f"count_if(NOT {WELL_FORMED}) AS malformed"),
            )
        )
    digest_counts = headers.groupBy("sha256").agg(
        F.min("file_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = materialize(digest_counts.filter("copies > 1").drop("copies"))
    file_stats = headers.join(duplicates, "sha256", "left").join(
        record_counts, "file_id", "left"
    )

    expected_cols = lit(list(TRIP_COLUMNS))
    is_readable = col("readable")
    # A header with an unclosed quote has no column names.
    header_cols = when(is_readable, coalesce("names", array()))
    is_reordered = array_intersect(header_cols, expected_cols) != array_intersect(
        expected_cols, header_cols
    )
    return file_stats.select(
        "file_id",
        nullif("first_id", "file_id").alias("duplicate_of"),
        is_readable,
        when(is_readable, zero_if_null("records")).alias("records"),
        when(is_readable, zero_if_null("malformed")).alias("malformed_records"),
        sort_array(array_except(expected_cols, header_cols)).alias("missing_columns"),
        sort_array(array_except(header_cols, expected_cols)).alias("unknown_columns"),
        is_reordered.alias("reordered"),
    )


def validate_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather response's validation result, with entry and null counts if valid."""
    validated = validate_responses(dataset.read_weather_responses(spark, data_dir))
    values_sql = f"concat({', '.join(f'daily.{metric}' for metric in WEATHER_METRICS)})"
    return validated.selectExpr(
        "response_id",
        "verdict",
        "array_size(daily.dates) AS entries",
        f"array_size(filter({values_sql}, value -> value IS NULL)) AS null_values",
    )
