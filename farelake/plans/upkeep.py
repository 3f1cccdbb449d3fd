"""Maintenance of the date-partitioned trip table: restartable loads, backfills and compaction."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from farelake.functions.clock import MONTH_PATTERN, format_month
from farelake.operators.conform import (
    conform_trips,
    filter_delivery_month,
    is_in_delivery_month,
    picked_up_in_month,
    select_with_schema,
)
from farelake.operators.records import RecordFormat
from farelake.operators.winners import not_stored
from farelake.runtime import cached, compact_partitions, materialize, ensure_parallelism
from farelake.schema import PICKUP, STORED_TRIP_TYPES
from farelake.sinks.lake import Lake
from farelake.sinks.layout import TRIP_LAYOUT
from farelake.sinks.tables import Table
from farelake.sources import dataset

TARGET_FILE_BYTES = 128 << 20
CHECKED_ROWS_PER_TASK = 500_000

# Blocks are hash-partitioned across tasks; many blocks per task reduce skew from collisions.
_BLOCKS_PER_TASK = 50

log = logging.getLogger(__name__)


def stored_trips(spark: SparkSession, data_dir: str) -> Table:
    """Create a trip table in scratch space from the conformed in-month Parquet trips."""
    table = Lake.scratch(spark).table("trips", TRIP_LAYOUT)
    table.replace(conform_trips(dataset.month_trips(spark, data_dir)))
    return table


def list_source_months(records: DataFrame) -> list[str]:
    """Return the distinct valid `source_month` values in ascending order."""
    months = records.select("source_month").filter(
        rf"source_month RLIKE r'\A{MONTH_PATTERN}\z'"
    )
    return sorted(month for (month,) in months.distinct().collect())


def get_month_trips(records: DataFrame, month: str) -> DataFrame:
    """Return the conformed trips for one source month, excluding out-of-month pickups."""
    return conform_trips(
        filter_delivery_month(records, month).filter(picked_up_in_month(month))
    )


def load_months(records: DataFrame, table: Table) -> list[str]:
    """Load each month that the table has not recorded as complete, and return those months.

    Each month overwrites its own date partitions, replacing partial output from an interrupted run.
    """
    table.create(conform_trips(records))
    pending = [
        month
        for month in list_source_months(records)
        if not table.is_done(f"month-{month}")
    ]
    for month in pending:
        table.overwrite(get_month_trips(records, month), add_columns=True)
        table.mark_done(f"month-{month}")
        log.info("%s: loaded %s", table.name, month)
    return pending


def backfill_out_of_month_records(records: DataFrame, table: Table) -> None:
    """Append the records picked up in another delivered month, skipping existing record IDs."""
    needs_backfill = ~is_in_delivery_month() & format_month(col(PICKUP)).isin(
        list_source_months(records)
    )
    backfill_df = materialize(
        compact_partitions(conform_trips(records.filter(needs_backfill)))
    )
    table.recover()
    table.append(materialize(not_stored(backfill_df, table.read(), ["record_id"])))


def file_counts(table: Table) -> DataFrame:
    """Return the number of `files` and total `bytes` per `partition`, from file metadata only."""
    files_df = table.spark.read.format("binaryFile").load(table.path)
    return files_df.groupBy(
        expr("regexp_extract(path, '=([^/=]*)/[^/]*$') AS partition")
    ).agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def audit_clustering(table: Table, task_rows: int = CHECKED_ROWS_PER_TASK) -> DataFrame:
    """Count `trips`, rows `out_of_order` within their file, and `overlapping_files` per partition.

    Files are checked in blocks of consecutive rows, with about `task_rows` rows per task. The task
    count is derived from the row count: Spark would size tasks by shuffle bytes, and sorted keys
    compress so well that a single task would have to sort many millions of rows.
    """
    table_df = table.read()
    partition_col = table.layout.partition
    file_cols = (partition_col, "file_name")
    block_cols = ("block", *file_cols)
    num_tasks = max(
        math.ceil(table_df.count() / task_rows),
        table.spark.sparkContext.defaultParallelism,
    )
    keys_df = table_df.select(
        partition_col,
        struct(*table.layout.cluster_by).alias("key"),
        "_metadata.file_name",
        "_metadata.row_index",
        expr(
            f"_metadata.row_index div {math.ceil(task_rows / _BLOCKS_PER_TASK)} AS block"
        ),
    )
    prev_key = lag("key").over(Window.partitionBy(*block_cols).orderBy("row_index"))
    block_stats = (
        keys_df.repartition(num_tasks, *block_cols)
        .withColumn("misplaced", col("key") < prev_key)
        .groupBy(*block_cols)
        .agg(
            count("*").alias("trips"),
            count_if("misplaced").alias("out_of_order"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            min_by("key", "row_index").alias("first_key"),
            max_by("key", "row_index").alias("last_key"),
        )
    )
    prev_block_last_key = lag("last_key").over(
        Window.partitionBy(*file_cols).orderBy("block")
    )
    file_stats = (
        block_stats.withColumn("misplaced", col("first_key") < prev_block_last_key)
        .groupBy(*file_cols)
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("out_of_order") + count_if("misplaced")).alias("out_of_order"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    partition_window = Window.partitionBy(partition_col).orderBy("low", "high")
    prev_max_key = F.max("high").over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_stats.withColumn("overlaps", col("low") < prev_max_key)
        .groupBy(partition_col)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("out_of_order").alias("out_of_order"),
            count_if("overlaps").alias("overlapping_files"),
        )
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the fragmented partitions, and return each partition's file count before and after.

    A partition that fits in `target_bytes` becomes one sorted file. A larger one is
    range-partitioned on the clustering keys, so that each file covers a narrow key range.
    """
    table.recover()
    before_df = materialize(file_counts(table))
    layout = table.layout
    fragmented_df = before_df.filter(
        f"files > if(bytes <= {target_bytes}, 1, 2 * bytes / {target_bytes})"
    )
    partition_sizes = dict(fragmented_df.select("partition", "bytes").collect())
    large_partitions = {
        name: size for name, size in partition_sizes.items() if size > target_bytes
    }

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        df = layout.with_partition(df)
        is_large = layout.is_in(large_partitions)
        output_df = df.filter(~is_large).repartition(layout.partition)
        if large_partitions:
            num_tasks = math.ceil(sum(large_partitions.values()) / target_bytes)
            output_df = output_df.union(
                layout.in_ranges(df.filter(is_large), num_tasks)
            )
        return layout.sort(output_df)

    table.rewrite(partition_sizes.keys(), lambda df: df, arrange=repartition_and_sort)
    after_df = file_counts(table).selectExpr("partition", "files AS files_after")
    return before_df.selectExpr("partition", "files AS files_before").join(
        after_df, "partition"
    )


def append_adding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Parquet months to a table of the CSV month, which has no `airport_fee` column.

    Schema evolution adds the column without rewriting existing rows. Returns the trips through a
    view created before the schema change, in which the CSV trips have a null fee.
    """
    lake = Lake.scratch(spark)
    table = lake.table("trips", TRIP_LAYOUT)
    view = lake.qualified("all_trips")
    trip_format = RecordFormat(STORED_TRIP_TYPES)
    csv_records = ensure_parallelism(dataset.table(spark, data_dir, "trip_csv_rows"))
    with cached(trip_format.check(csv_records)) as validated_df:
        csv_trips = conform_trips(
            trip_format.accepted(validated_df).filter(is_in_delivery_month())
        )
        table.replace(csv_trips.withColumn("source_format", lit("csv")))
    spark.sql(f"CREATE VIEW {view} WITH SCHEMA EVOLUTION AS SELECT * FROM {table.name}")

    records = dataset.table(spark, data_dir, "trip_records")
    for month in list_source_months(records):
        trips = get_month_trips(records, month).withColumn(
            "source_format", lit("parquet")
        )
        table.append(trips, add_columns=True)
    output_schema = {"source_format": "string", "record_id": "bigint"} | {
        name: STORED_TRIP_TYPES[name]
        for name in ("passenger_count", "total_amount", "airport_fee")
    }
    return select_with_schema(spark.table(view), output_schema)


def backfill_out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill out-of-month trips into their pickup date partitions, and return all trips."""
    table = stored_trips(spark, data_dir)
    backfill_out_of_month_records(dataset.table(spark, data_dir, "trip_records"), table)
    is_backfilled = (~is_in_delivery_month()).alias("backfilled")
    return table.read().select(
        "record_id", "source_month", "pickup_date", "total_amount", is_backfilled
    )
