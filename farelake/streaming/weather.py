"""Join streaming trips to weather data that may arrive late.

Spark's stream-stream outer join requires a watermark, and weather arriving after it would be
dropped. Instead, both streams are persisted on arrival: trips are joined immediately with the
weather available so far, and a date is reprocessed whenever new weather arrives for it.
"""

from itertools import chain, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.conform import is_in_delivery_month, pickup_date
from farelake.runtime import cached
from farelake.schema import PICKUP, WEATHER_METRICS
from farelake.sinks.batches import BATCH, BatchFolder
from farelake.sinks.lake import Lake
from farelake.sinks.layout import Layout
from farelake.sources import dataset
from farelake.sources.weather import validate_documents, explode_daily_entries
from farelake.streaming.feeds import TableReplay, start

_PICKUP_DATE_LAYOUT = Layout("pickup_date", "pickup_date")
_TRIP_TYPES = {"record_id": "bigint", "pickup_date": "date"}
_ENTRY_TYPES = {
    "pickup_date": "date",
    "doc_id": "bigint",
    **dict.fromkeys(WEATHER_METRICS, "double"),
}


def trip_weather(lake: Lake) -> BatchFolder:
    """Return the joined table maintained by `join_weather`."""
    return lake.batches("trip_weather", _TRIP_TYPES | _ENTRY_TYPES, _PICKUP_DATE_LAYOUT)


def join_weather(
    records: DataFrame, documents: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that left-joins trips in their delivery month to weather on pickup date."""
    trip_store = lake.batches("seen_trips", _TRIP_TYPES, _PICKUP_DATE_LAYOUT)
    weather_store = lake.batches("seen_weather", _ENTRY_TYPES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_trips_df = batch_df.filter("doc_id IS NULL")
            trip_counts = _PICKUP_DATE_LAYOUT.row_counts(new_trips_df)
            # Output partitions are rebuilt from same-named trip partitions, so compact both alike.
            trip_weather(lake).fold(batch_id, trip_counts)
            trip_store.write(new_trips_df, batch_id, trip_counts)
            weather_store.write(batch_df.filter("doc_id IS NOT NULL"), batch_id)
        weather_df = weather_store.read()
        is_new = col(BATCH) == batch_id
        weather_counts = _PICKUP_DATE_LAYOUT.row_counts(weather_df.filter(is_new))
        affected_df = trip_store.read(trip_counts | weather_counts).filter(
            is_new | _PICKUP_DATE_LAYOUT.is_in(weather_counts)
        )
        trip_weather(lake).overwrite(
            affected_df.join(weather_df.drop(BATCH), "pickup_date", "left")
        )

    trips_df = records.filter(is_in_delivery_month()).select("record_id", pickup_date())
    entries_df = explode_daily_entries(
        validate_documents(documents), "doc_id"
    ).selectExpr("date(date) AS pickup_date", "doc_id", *WEATHER_METRICS)
    # Union the streams so they share one checkpoint and the joined table has a single writer.
    combined_df = trips_df.unionByName(entries_df, allowMissingColumns=True)
    return start(
        combined_df.writeStream.foreachBatch(process_batch),
        lake.progress("trip_weather"),
        every,
    )


def stream_join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips, with weather lagging by one micro-batch, and return the joined table."""
    lake = Lake.scratch(spark)
    source_df = dataset.table(spark, data_dir, "trip_records")
    trip_replay = TableReplay(
        source_df.select("record_id", "source_month", PICKUP), "record_id"
    )
    weather_replay = TableReplay(
        dataset.table(spark, data_dir, "weather_docs"), "doc_id", waves=2
    )
    for _ in zip_longest(trip_replay, chain([None], weather_replay)):
        join_weather(trip_replay.stream, weather_replay.stream, lake).awaitTermination()
    return trip_weather(lake).read().drop(BATCH)
