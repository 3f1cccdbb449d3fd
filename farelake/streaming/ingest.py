"""Exactly-once streaming ingestion of trips and uploads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.numbers import revenue
from farelake.operators.conform import conform_trips, is_in_delivery_month
from farelake.operators.winners import not_stored
from farelake.plans.uploads import typed_records
from farelake.runtime import cached, compact_partitions
from farelake.schema import PICKUP, STORED_TRIP_TYPES
from farelake.sinks.batches import BATCH, BatchFolder
from farelake.sinks.lake import Lake
from farelake.sinks.layout import NULL_PARTITION, TRIP_LAYOUT
from farelake.sources import dataset
from farelake.sources.uploads import with_digest
from farelake.streaming.feeds import TableReplay, start

_STREAMED_TRIPS = "streamed_trips"
_UPLOADED_TRIPS = "uploaded_trips"
_LOADED_CONTENT_TYPES = {
    "sha256": "string",
    "source_month": "string",
    "file_id": "bigint",
}

log = logging.getLogger(__name__)


def streamed_trips(lake: Lake) -> BatchFolder:
    """Return the sink for the trips loaded by `ingest_trips`."""
    columns = {"record_id": "bigint", "pickup_date": "date"} | STORED_TRIP_TYPES
    return lake.batches(_STREAMED_TRIPS, columns, TRIP_LAYOUT)


def ingest_trips(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Conform incoming in-month records and append them to `streamed_trips`."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Count trips per day and dropped records in one pass; the latter get the null partition.
        pickups = batch.select(when(is_in_delivery_month(), col(PICKUP)).alias(PICKUP))
        day_counts = TRIP_LAYOUT.row_counts(pickups)
        dropped_count = day_counts.pop(NULL_PARTITION, 0)
        valid_count = sum(day_counts.values())
        streamed_trips(lake).write(
            conform_trips(batch.filter(is_in_delivery_month())), batch_id, day_counts
        )
        log.info(
            "Batch %d: kept %d of %d records",
            batch_id,
            valid_count,
            valid_count + dropped_count,
        )

    return start(
        records.writeStream.foreachBatch(load_batch),
        lake.progress(_STREAMED_TRIPS),
        every,
    )


def uploaded_trips(lake: Lake) -> BatchFolder:
    """Return the sink for the trips loaded by `ingest_uploads`."""
    columns = {"file_id": "bigint", "record_no": "bigint", "pickup_date": "date"}
    return lake.batches(_UPLOADED_TRIPS, columns | STORED_TRIP_TYPES, TRIP_LAYOUT)


def ingest_uploads(
    uploads: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Load in-month trips from uploads, deduplicating files by content hash and source month."""
    dedup_keys = ["sha256", "source_month"]
    manifest = lake.batches("loaded_uploads", _LOADED_CONTENT_TYPES)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        distinct_files = (
            with_digest(batch)
            .groupBy(*dedup_keys)
            .agg(F.min("file_id").alias("file_id"))
        )
        manifest.fold(batch_id)
        # Exclude the current batch so a retry doesn't treat its own files as already loaded.
        existing = manifest.read().filter(col(BATCH) < batch_id)
        with cached(distinct_files):
            manifest.write(
                compact_partitions(not_stored(distinct_files, existing, dedup_keys)),
                batch_id,
            )
        new_files = batch.join(
            manifest.read().filter(col(BATCH) == batch_id), "file_id", "left_semi"
        )
        quarantine = lake.quarantine(f"{_UPLOADED_TRIPS}/{batch_id}")
        with typed_records(new_files, STORED_TRIP_TYPES, quarantine) as records:
            trips = records.filter(is_in_delivery_month())
            uploaded_trips(lake).write(trips, batch_id, TRIP_LAYOUT.row_counts(trips))

    return start(
        uploads.writeStream.foreachBatch(load_batch),
        lake.progress(_UPLOADED_TRIPS),
        every,
    )


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip records into a day-partitioned table, restarting between batches."""
    lake = Lake.scratch(spark)
    for records in TableReplay(
        dataset.table(spark, data_dir, "trip_records"), "record_id"
    ):
        ingest_trips(records, lake).awaitTermination()
    return streamed_trips(lake).read().drop(BATCH)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads into a day-partitioned table and return daily totals.

    The query is restarted between batches.
    """
    lake = Lake.scratch(spark)
    for uploads in TableReplay(dataset.table(spark, data_dir, "trip_files"), "file_id"):
        ingest_uploads(uploads, lake).awaitTermination()
    trips_by_day = uploaded_trips(lake).read().groupBy("pickup_date")
    return trips_by_day.agg(
        count("*").alias("trips"),
        count_distinct("file_id").alias("file_count"),
        revenue(),
    )
