"""Apply a change feed of updates, inserts and deletes to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from farelake import files
from farelake.functions.numbers import revenue
from farelake.functions.text import quoted
from farelake.operators.conform import (
    conform_trips,
    is_in_delivery_month,
    pickup_date,
    pickup_zone,
    select_with_schema,
)
from farelake.operators.winners import last_per_key
from farelake.plans.upkeep import stored_trips
from farelake.runtime import compact_partitions, materialize
from farelake.schema import PICKUP, STORED_TRIP_TYPES
from farelake.sinks.lake import Lake
from farelake.sinks.layout import TRIP_LAYOUT, Layout
from farelake.sinks.tables import Table
from farelake.sources import dataset

# Sort columns that determine the latest change to a record.
CHANGE_ORDER = ("changed_at", "change_id")

CORRECTED_TRIP_TYPES = {
    "record_id": "bigint",
    "change_id": "bigint",
    "source_month": "string",
    **STORED_TRIP_TYPES,
}
SUMMARY_LAYOUT = Layout("day", "pickup_date", ("pulocationid",))


class Corrections:
    """The latest change for each record in a change feed."""

    def __init__(self, changes: DataFrame):
        self.winners = materialize(last_per_key(changes, ["record_id"], CHANGE_ORDER))
        self.new_trips = conform_trips(
            self.winners.filter(~col("withdrawn") & is_in_delivery_month())
        )

    def touched_days(self, trips: DataFrame) -> set[str]:
        """Return the pickup dates of both the old and new versions of changed trips."""
        old_trips_df = trips.join(self.winners, "record_id", "left_semi")
        pickups_df = old_trips_df.select(PICKUP).union(self.new_trips.select(PICKUP))
        return set(TRIP_LAYOUT.row_counts(pickups_df))

    def applied_to(self, trips: DataFrame) -> DataFrame:
        """Drop all changed records and add the new versions that fall in their delivery month.

        Extra columns in `trips` that are absent from the feed retain their existing values.
        """
        column_types = CORRECTED_TRIP_TYPES | dict(trips.dtypes)
        known_cols = {
            name.lower() for name in (*CORRECTED_TRIP_TYPES, *self.new_trips.columns)
        }
        upserts_df = self.new_trips
        if extra_cols := [
            quoted(name) for name in trips.columns if name.lower() not in known_cols
        ]:
            existing_df = trips.select("record_id", *extra_cols).join(
                upserts_df, "record_id", "left_semi"
            )
            upserts_df = upserts_df.join(
                existing_df.dropDuplicates(["record_id"]), "record_id", "left"
            )
        unchanged_df = trips.join(self.winners, "record_id", "left_anti")
        return unchanged_df.unionByName(
            select_with_schema(upserts_df, column_types), allowMissingColumns=True
        )


def merge_corrections(table: Table, corrections: Corrections) -> set[str]:
    """Upsert and delete trips, rewriting only affected daily partitions, and return their dates.

    Adds a `change_id` column, which is null for trips that were never corrected. The table also
    keeps a change log that includes deletes, so feeds can be merged in any order.
    """
    table.recover()
    corrections = _record_corrections(table, corrections)
    affected_days = corrections.touched_days(table.read())
    table.rewrite(affected_days, corrections.applied_to)
    return affected_days


def _record_corrections(table: Table, corrections: Corrections) -> Corrections:
    """Append new corrections to the change log and return all that are not superseded.

    Changes that are already logged are reapplied, so a retry completes an interrupted merge.
    """
    log_path = table.record_path("corrections")
    versions_df = corrections.winners.select("record_id", *CHANGE_ORDER)
    if files.list_visible_names(table.spark, log_path):
        logged_df = table.spark.read.parquet(log_path).join(
            versions_df, "record_id", "left_semi"
        )
        version = struct(*CHANGE_ORDER)
        latest_df = logged_df.groupBy("record_id").agg(F.max(version).alias("latest"))
        joined_df = corrections.winners.join(
            materialize(latest_df), "record_id", "left"
        )
        current_df = joined_df.filter(isnull("latest") | (version >= col("latest")))
        corrections = Corrections(current_df.drop("latest"))
        versions_df = current_df.filter(~version.eqNullSafe(col("latest"))).select(
            *versions_df.columns
        )
    compact_partitions(versions_df).write.mode("append").parquet(log_path)
    return corrections


def summarise(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup date and zone."""
    return trips.groupBy(pickup_date(), pickup_zone()).agg(
        count("*").alias("trips"), revenue()
    )


def update_summary(
    summary_table: Table, trips: DataFrame, corrections: Corrections
) -> set[str]:
    """Incrementally refresh a stored summary of `trips` and return the recomputed dates.

    Affected days are fully recomputed rather than adjusted by deltas, so this is idempotent. The
    summary has no change log, so `corrections` must cover the entire feed to date.
    """
    affected_days = corrections.touched_days(trips)
    dated_df = (
        trips if "pickup_date" in trips.columns else TRIP_LAYOUT.with_partition(trips)
    )
    affected_df = dated_df.filter(TRIP_LAYOUT.is_in(affected_days))
    summary_table.overwrite(
        materialize(summarise(corrections.applied_to(affected_df))), affected_days
    )
    return affected_days


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into a stored trip table, and return the merged table."""
    table = stored_trips(spark, data_dir)
    merge_corrections(
        table, Corrections(dataset.table(spark, data_dir, "trip_corrections"))
    )
    return select_with_schema(table.read(), CORRECTED_TRIP_TYPES)


def maintain_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary per zone, update it with the corrections, and return it."""
    trips = dataset.month_trips(spark, data_dir)
    summary_table = Lake.scratch(spark).table("daily_summary", SUMMARY_LAYOUT)
    summary_table.replace(materialize(summarise(trips)))
    update_summary(
        summary_table,
        trips,
        Corrections(dataset.table(spark, data_dir, "trip_corrections")),
    )
    return summary_table.read().drop(SUMMARY_LAYOUT.partition)
