"""Partitioning and clustering of table rows across directories, tasks and files."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from farelake.functions.text import quoted
from farelake.schema import CLUSTER_KEYS, PICKUP

RowCounts = dict[str, int]

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_literal(name: str) -> str:
    """Convert a partition name to a SQL literal."""
    if name == NULL_PARTITION:
        return "NULL"
    return name if name.isdecimal() else f"DATE '{name}'"


@dataclass(frozen=True)
class Layout:
    """A partition column, the SQL expression that derives it, and the sort order within files.

    Partitions are dates or bucket numbers, named by their string value: "2021-02-26", "7".
    """

    partition: str
    expression: str
    cluster_by: tuple[str, ...] = ()

    @classmethod
    def by_day(cls, time_col: str, *cluster_by: str) -> "Layout":
        """Partition by day: `pickup_date` for the pickup time, otherwise `<time_col>_date`."""
        partition_col = "pickup_date" if time_col == PICKUP else f"{time_col}_date"
        return cls(partition_col, f"CAST({time_col} AS date)", cluster_by)

    @classmethod
    def by_pickup_day(cls, *cluster_by: str) -> "Layout":
        """Partition by `pickup_date`."""
        return cls.by_day(PICKUP, *cluster_by)

    @classmethod
    def by_month(cls, time_col: str, *cluster_by: str) -> "Layout":
        """Partition by the `month` of `time_col`, for tables with few rows per day."""
        return cls("month", f"trunc(CAST({time_col} AS date), 'month')", cluster_by)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Derive the partition column and place it last."""
        data_cols = (
            f"* EXCEPT ({self.partition})" if self.partition in df.columns else "*"
        )
        return df.selectExpr(data_cols, f"{self.expression} AS {self.partition}")

    def folder(self, partition: str) -> str:
        """Return a partition's Hive-style directory name."""
        return f"{self.partition}={partition}"

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in `partitions`. It never evaluates to null."""
        values = ", ".join(map(partition_literal, sorted(partitions))) or "NULL"
        match_null = NULL_PARTITION in partitions
        return expr(
            f"if({self.partition} IS NULL, {match_null}, ({self.partition} IN ({values})) IS TRUE)"
        )

    def row_counts(self, df: DataFrame) -> RowCounts:
        """Count the rows of `df` per target partition."""
        counts_df = self.with_partition(df).groupBy(self.partition).count()
        rows = counts_df.selectExpr(
            f"CAST({self.partition} AS string)", "count"
        ).collect()
        return {name or NULL_PARTITION: count for name, count in rows}

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows so Parquet statistics enable data skipping on the cluster keys."""
        return df.sortWithinPartitions(self.partition, *self.cluster_by)

    def in_ranges(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Range-partition `df` by its existing partition column and the cluster keys.

        Files in a large partition then cover separate key ranges, so readers can skip most of them.
        A row hash is appended as a salt so that skewed keys can also be split across ranges.
        """
        hashable_cols = (
            quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        keys = (self.partition, *self.cluster_by, xxhash64(*hashable_cols))
        return (
            df.repartitionByRange(num_tasks, *keys)
            if num_tasks
            else df.repartitionByRange(*keys)
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for writing. Spark samples `df` first, so cache it if expensive."""
        return self.sort(self.in_ranges(self.with_partition(df)))


TRIP_LAYOUT = Layout.by_pickup_day(*CLUSTER_KEYS)
WEATHER_LAYOUT = Layout.by_month("date", "date")
