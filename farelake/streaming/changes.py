"""Streaming deduplication and upserts for feeds with duplicate or out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from farelake.operators.conform import is_in_delivery_month
from farelake.operators.winners import distinct_trips, not_stored
from farelake.plans.corrections import CHANGE_ORDER
from farelake.runtime import cached, get_shuffle_partitions
from farelake.schema import PICKUP, TRIP_COLUMNS, TRIP_TYPES
from farelake.sinks.batches import BATCH, BatchFolder
from farelake.sinks.lake import Lake
from farelake.sinks.layout import Layout
from farelake.sinks.tables import Table
from farelake.sources import dataset
from farelake.streaming.feeds import TableReplay, start

_PICKUP_DAY_LAYOUT = Layout.by_pickup_day(PICKUP)

# Short ID ranges are assigned round-robin to a fixed number of buckets. IDs increase with arrival
# order, so corrections to recent records rewrite few buckets, whereas hashing would touch them all.
_ID_RANGE_LAYOUT = Layout(
    "bucket", f"pmod(record_id div {2**20}, 4096)", ("record_id",)
)


def passed_trips(lake: Lake) -> BatchFolder:
    """Return the sink for the deduplicated trips written by `drop_repeats`."""
    return lake.batches(
        "passed_trips", TRIP_TYPES | {"pickup_date": "date"}, _PICKUP_DAY_LAYOUT
    )


def drop_repeats(
    records: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate in-month trips across batches, however late the duplicates arrive.

    Each batch is checked against the existing output, whereas `dropDuplicates` would keep a second
    copy of every trip in the state store. Duplicates have the same pickup time, so only the day
    partitions present in both the batch and the output are compared.
    """
    sink = passed_trips(lake)
    # Struct comparison is null-safe. The pickup time alone resolves almost every comparison.
    join_keys = [col(PICKUP), struct(*TRIP_COLUMNS).alias("trip")]

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        trips = distinct_trips(batch).select(*TRIP_COLUMNS)
        with cached(_PICKUP_DAY_LAYOUT.with_partition(trips)) as incoming:
            day_counts = _PICKUP_DAY_LAYOUT.row_counts(incoming)
            sink.fold(batch_id, day_counts)
            overlap_days = day_counts.keys() & sink.partitions()
            new_day_trips = incoming.filter(
                _PICKUP_DAY_LAYOUT.is_in(day_counts.keys() - overlap_days)
            ).select(*TRIP_COLUMNS)
            candidates = incoming.filter(_PICKUP_DAY_LAYOUT.is_in(overlap_days))
            existing = sink.read(overlap_days).filter(col(BATCH) < batch_id)
            unmatched = not_stored(
                candidates.select(join_keys),
                existing.select(join_keys),
                [PICKUP, "trip"],
            )
            # The write samples all partitions equally, so nearly empty ones would skew its ranges.
            overlap_ratio = sum(day_counts[day] for day in overlap_days) / max(
                sum(day_counts.values()), 1
            )
            num_partitions = max(
                round(overlap_ratio * get_shuffle_partitions(lake.spark)), 1
            )
            with cached(unmatched.select("trip.*")) as unseen_trips:
                sink.write(
                    unseen_trips.coalesce(num_partitions).unionByName(new_day_trips),
                    batch_id,
                )

    writer = records.filter(is_in_delivery_month()).writeStream.foreachBatch(
        deduplicate_batch
    )
    return start(writer, lake.progress("passed_trips"), every)


def latest_corrections(lake: Lake) -> Table:
    """Return the table maintained by `track_corrections`."""
    return lake.table("latest_corrections", _ID_RANGE_LAYOUT)


def track_corrections(
    changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest change for each record.

    Deletes are kept as tombstones so that an older change cannot undo them.
    """

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        latest_corrections(lake).upsert(batch, ["record_id"], CHANGE_ORDER)

    return start(
        changes.writeStream.foreachBatch(upsert_batch),
        lake.progress("corrections"),
        every,
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips, restarting between batches, and return the deduplicated result."""
    lake = Lake.scratch(spark)
    for records in TableReplay(
        dataset.table(spark, data_dir, "trip_records"), "record_id"
    ):
        drop_repeats(records, lake).awaitTermination()
    return passed_trips(lake).read().selectExpr(*TRIP_COLUMNS)


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corrections, restarting between batches, and return the latest per record."""
    lake = Lake.scratch(spark)
    for changes in TableReplay(
        dataset.table(spark, data_dir, "trip_corrections"), "change_id"
    ):
        track_corrections(changes, lake).awaitTermination()
    return (
        latest_corrections(lake)
        .read()
        .selectExpr("record_id", "* EXCEPT (record_id, bucket)")
    )
