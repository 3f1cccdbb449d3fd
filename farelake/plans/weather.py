"""Fetch weather for multiple locations, upsert the latest row per day, and find coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, row_number

from farelake.functions.clock import list_month_dates
from farelake.operators.ordering import split_by_range
from farelake.operators.winners import first_per_key
from farelake.runtime import materialize, run_concurrently, store
from farelake.schema import WEATHER_METRICS
from farelake.sinks.lake import Lake
from farelake.sinks.layout import Layout
from farelake.sinks.tables import Table
from farelake.sources import dataset
from farelake.sources.landing import WEATHER, Landing, month_folder
from farelake.sources.weather import VALID, validate_responses, explode_daily_entries
from farelake.sources.weather_service import RecordedService, Service, with_query

POINT = ("latitude", "longitude")
POINT_WEATHER_LAYOUT = Layout.by_month("date", *POINT, "date")

# Deduplication order: for each location and day, keep the entry that sorts last by these columns.
ENTRY_ORDER = ("fetched_at", "response_id", "entry_no")


def fetch_first_valid_responses(
    request_windows: DataFrame, service: Service
) -> DataFrame:
    """Join each request window to its first valid response. `response_id` is null if none exists."""
    requests = with_query(request_windows)
    valid_responses = validate_responses(service(requests)).filter(
        col("verdict") == VALID
    )
    responses = valid_responses.select(
        "request_id", "response_id", "fetched_at", "payload", "daily"
    )
    first_responses = first_per_key(
        responses, ["request_id"], ["fetched_at", "response_id"]
    )
    return materialize(requests.join(first_responses, "request_id", "left"))


def fetch_weather(
    request_windows: DataFrame, service: Service, lake: Lake, run: str
) -> DataFrame:
    """Fetch every request window and return the daily rows written to the processed layer.

    Accepted responses are written unchanged to the raw layer and failed requests are
    quarantined, each in a folder named after `run`.
    """
    results = fetch_first_valid_responses(request_windows, service)
    folder = f"weather_windows/{run}"
    accepted_responses = results.filter("response_id IS NOT NULL")
    failed_requests = results.filter("response_id IS NULL").select(
        *request_windows.columns, "query"
    )
    entries = explode_daily_entries(
        accepted_responses, "request_id", "response_id"
    ).select("request_id", "entry_no", "response_id", "date", *WEATHER_METRICS)
    stored_entries, *_ = run_concurrently(
        lake.spark,
        lambda: store(entries, lake.processed(folder)),
        lambda: store(accepted_responses.drop("daily"), lake.raw(folder)),
        lambda: store(failed_requests, lake.quarantine(folder)),
    )
    return stored_entries


def land_weather(
    landing: Landing,
    service: Service,
    months: Sequence[str],
    coordinates: tuple[float, float],
    time_zone: str,
) -> None:
    """Fetch the city's weather into the landing zone for each month that has no weather files."""
    missing_months = {
        month for month in months if not landing.has_files(month_folder(WEATHER, month))
    }
    request_windows = landing.spark.createDataFrame(
        [
            (
                request_id,
                month,
                *coordinates,
                list_month_dates(month)[0],
                list_month_dates(month)[-1],
                time_zone,
            )
            for request_id, month in enumerate(sorted(missing_months))
        ],
        "request_id bigint, source_month string, latitude double, longitude double,"
        " start_date date, end_date date, time_zone string",
    )
    results = fetch_first_valid_responses(request_windows, service)
    if failed := results.filter("response_id IS NULL").select("source_month").collect():
        raise RuntimeError(
            f"No valid weather came for {sorted(month for (month,) in failed)}."
        )
    writer = results.select("source_month", "payload").write.partitionBy("source_month")
    writer.mode("append").text(landing.path(WEATHER))


def extract_point_entries(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return daily entries from valid responses to known requests, with the request coordinates."""
    validated = validate_responses(responses).select(
        "request_id", "response_id", "fetched_at", "daily"
    )
    with_coordinates = validated.join(
        requests.select("request_id", *POINT), "request_id"
    )
    return explode_daily_entries(with_coordinates, *POINT, "response_id", "fetched_at")


def upsert_responses(table: Table, responses: DataFrame, requests: DataFrame) -> None:
    """Upsert a batch of responses by location and date. Older entries never replace newer ones."""
    table.upsert(
        materialize(extract_point_entries(responses, requests)),
        [*POINT, "date"],
        ENTRY_ORDER,
    )


def fetch_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all request windows from the recorded service and return their daily rows."""
    service = RecordedService(dataset.read_weather_responses(spark, data_dir))
    request_windows = dataset.table(spark, data_dir, "weather_requests")
    return fetch_weather(request_windows, service, Lake.scratch(spark), run="recorded")


def upsert_weather_days(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the recorded responses in batches and return the latest row per location and day."""
    requests = dataset.table(spark, data_dir, "weather_requests")
    responses = dataset.read_weather_responses(spark, data_dir)
    table = Lake.scratch(spark).table("point_weather", POINT_WEATHER_LAYOUT)
    for batch in split_by_range(responses, "response_id", num_batches):
        upsert_responses(table, batch, requests)
    return table.read().select(*POINT, "date", "response_id", *WEATHER_METRICS)


def plan_weather_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of requested days where no response for the location has all four metrics."""
    requests = dataset.table(spark, data_dir, "weather_requests")
    entries = extract_point_entries(
        dataset.read_weather_responses(spark, data_dir), requests
    )
    covered_days = entries.dropna(subset=WEATHER_METRICS).selectExpr(
        *POINT, "date(date) AS day"
    )
    requested_days = requests.filter("start_date <= end_date").selectExpr(
        "request_id", *POINT, "explode(sequence(start_date, end_date)) AS day"
    )
    missing_days = requested_days.join(
        materialize(covered_days.distinct()), [*POINT, "day"], "left_anti"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    island_key = date_sub(
        "day", row_number().over(Window.partitionBy("request_id").orderBy("day"))
    )
    return (
        missing_days.withColumn("run", island_key)
        .groupBy("request_id", "run")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            count("*").cast("int").alias("gap_days"),
        )
        .drop("run")
    )
