"""Streaming aggregates by zone and time, stored in tables a dashboard can read between batches."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.functions.clock import hour_start
from farelake.functions.numbers import unrounded_revenue, revenue
from farelake.operators.conform import is_in_delivery_month, pickup_zone
from farelake.operators.enrich import with_zone
from farelake.operators.timeline import merge_sessions, build_partial_sessions
from farelake.runtime import cached
from farelake.schema import PICKUP
from farelake.sinks.lake import Lake
from farelake.sinks.layout import Layout
from farelake.sinks.tables import Table
from farelake.sources import dataset
from farelake.streaming.feeds import TableReplay, start

SPELL_GAP = timedelta(minutes=15)


def borough_totals(lake: Lake) -> Table:
    """Return the table maintained by `track_boroughs`."""
    return lake.table("borough_totals", Layout.by_month("hour_start", "hour_start"))


def zone_windows(lake: Lake) -> Table:
    """Return the table maintained by `track_zone_demand`."""
    return lake.table("zone_windows", Layout.by_month("window_start", "window_start"))


def zone_spells(lake: Lake) -> Table:
    """Return the table maintained by `track_spells`."""
    return lake.table("zone_spells", Layout.by_month("last", "pulocationid", "first"))


def _select_pickups(records: DataFrame) -> DataFrame:
    return records.filter(is_in_delivery_month()).select(
        pickup_zone(), PICKUP, "total_amount"
    )


def _build_totals_writer(
    pickups: DataFrame, table: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Build a writer that merges each batch into the table's totals exactly once.

    `aggregate` must also accept its own output as input.

    All state lives in the table. Spark's state store could never evict a total that a late trip
    might still update, whereas a month partition costs nothing until a batch touches it.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(aggregate(batch.withColumn("trips", lit(1)))) as batch_totals:
            table.recover()
            table.create(batch_totals)
            table.rewrite(
                table.layout.row_counts(batch_totals).keys(),
                lambda existing: aggregate(existing.unionByName(batch_totals)),
                step=f"batch-{batch_id}",
            )

    return pickups.writeStream.foreachBatch(merge_batch)


def track_boroughs(
    records: DataFrame, zones: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly trip counts and revenue per pickup borough. `total_amount` is unrounded."""

    def aggregate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("hour_start", "borough")
        return grouped.agg(
            F.sum("trips").alias("trips"), revenue(), unrounded_revenue()
        )

    enriched = with_zone(
        _select_pickups(records), zones, "pulocationid", borough="borough"
    )
    pickups = enriched.withColumn("hour_start", hour_start(col(PICKUP)))
    writer = _build_totals_writer(pickups, borough_totals(lake), aggregate)
    return start(writer, lake.progress("borough_totals"), every)


def track_zone_demand(
    records: DataFrame,
    lake: Lake,
    every: str | None = None,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain pickup counts per zone and sliding window."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("pulocationid", "window_start").agg(
            F.sum("trips").alias("trips")
        )

    pickups = _select_pickups(records).withColumn(
        "window_start", window(PICKUP, length, slide)["start"]
    )
    writer = _build_totals_writer(pickups, zone_windows(lake), aggregate)
    return start(writer, lake.progress("zone_windows"), every)


def track_spells(
    records: DataFrame, lake: Lake, every: str | None = None, gap: timedelta = SPELL_GAP
) -> StreamingQuery:
    """Maintain per-zone sessions of pickups at most `gap` apart. Late trips can merge sessions.

    Spark's session windows would send all of a zone's trips through one task and, without a
    watermark, would have to re-emit every session in every batch.
    """
    table, keys = zone_spells(lake), ["pulocationid"]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            build_partial_sessions(
                batch.withColumnRenamed(PICKUP, "instant"), keys, gap
            )
        ) as new_sessions:
            table.recover()
            table.create(new_sessions)
            table.rewrite(
                _get_affected_months(table, new_sessions, gap),
                lambda existing: merge_sessions(
                    existing.unionByName(new_sessions), keys, gap
                ),
                step=f"batch-{batch_id}",
            )

    writer = _select_pickups(records).writeStream.foreachBatch(merge_batch)
    return start(writer, lake.progress("zone_spells"), every)


def _get_affected_months(
    table: Table, new_sessions: DataFrame, gap: timedelta
) -> set[str]:
    """Return the month partitions that the new sessions could affect.

    Sessions are partitioned by end time, so this covers every partition from `gap` before the
    earliest new session onward.
    """
    bounds = explode(array(col("first") - lit(gap), "last"))
    batch_months = set(
        table.layout.row_counts(new_sessions.select(bounds.alias("last")))
    )
    return batch_months | {
        month
        for month in table.partitions()
        if batch_months and month > min(batch_months)
    }


def _build_pickup_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    columns = ["record_id", "source_month", PICKUP, "pulocationid", "total_amount"]
    return TableReplay(
        dataset.table(spark, data_dir, "trip_records").select(columns), "record_id"
    )


def stream_borough_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into hourly totals per borough, restarting between batches."""
    lake = Lake.scratch(spark)
    zones = dataset.zones(spark, data_dir)
    for records in _build_pickup_replay(spark, data_dir):
        track_boroughs(records, zones, lake).awaitTermination()
    return borough_totals(lake).read().drop("month", "total_amount")


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into pickup counts per zone over 1-hour windows sliding every 15 minutes."""
    lake = Lake.scratch(spark)
    for records in _build_pickup_replay(spark, data_dir):
        track_zone_demand(records, lake).awaitTermination()
    return zone_windows(lake).read().drop("month")


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trips into sessions of continuous pickup activity per zone."""
    lake = Lake.scratch(spark)
    for records in _build_pickup_replay(spark, data_dir):
        track_spells(records, lake).awaitTermination()
    sessions = zone_spells(lake).read()
    return sessions.selectExpr(
        "pulocationid",
        "first AS first_pickup",
        "last AS last_pickup",
        "events AS trips",
    )
