"""Exactly-once appends for streams that write their own micro-batches."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit

from farelake import files
from farelake.runtime import compact_partitions
from farelake.schema import Types, to_ddl
from farelake.sinks.layout import Layout
from farelake.sinks.switch import DirectoryCommitter

BATCH = "batch"


@dataclass(frozen=True)
class BatchFolder:
    """A Parquet dataset partitioned by batch ID within the layout's partitions.

    After a restart, Spark replays the in-flight batch with the same ID and rows. The replay
    overwrites that batch's directories, so writes are idempotent.
    """

    spark: SparkSession
    path: str
    columns: Types
    layout: Layout | None = None
    fold_every: int = 8

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read rows with their `batch` column, limiting file listing to `partitions` if given."""
        files.make_dirs(self.spark, self.path)
        if partitions is None:
            return self._scan([""])
        existing = files.list_visible_names(self.spark, self.path)
        return self._scan(
            sorted(set(map(self.layout.folder, partitions)).intersection(existing))
        )

    def partitions(self) -> set[str]:
        """Return the names of the layout partitions that exist in storage."""
        return {
            name.partition("=")[2]
            for name in files.list_visible_names(self.spark, self.path)
        }

    def write(
        self, df: DataFrame, batch_id: int, partitions: Collection[str] = ()
    ) -> None:
        """Compact earlier batches in the affected `partitions`, then write this batch."""
        self.fold(batch_id, partitions)
        output_df = self.layout.arrange(df) if self.layout else df
        self.overwrite(output_df.withColumn(BATCH, lit(batch_id)))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partition and `batch` directories present in `df`, without a shuffle."""
        writer = self._writer(df).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def fold(self, batch_id: int, partitions: Collection[str] = ()) -> None:
        """Compact batches before `batch_id`, which Spark never replays, in the given partitions.

        Compaction is tiered: every `fold_every` batches are merged under the first one's ID, and
        every `fold_every` merged batches are merged again. Both the directory count per partition
        and the write amplification grow logarithmically with the number of batches.
        """
        committer = DirectoryCommitter(self.spark, self.path)
        committer.recover()
        if batch_id < self.fold_every:
            return
        start_ids = self._first_batches(batch_id)
        groups = defaultdict(list)
        parents = (
            [f"{self.layout.folder(name)}/" for name in partitions]
            if self.layout
            else [""]
        )
        for parent in parents:
            for name in files.list_visible_names(self.spark, f"{self.path}/{parent}"):
                source_id = int(name.partition("=")[2])
                target_id = max(start for start in start_ids if start <= source_id)
                groups[f"{parent}{BATCH}={target_id}"].append(parent + name)
        to_compact = {target: dirs for target, dirs in groups.items() if len(dirs) > 1}
        if to_compact:
            source_dirs = [path for dirs in to_compact.values() for path in dirs]
            target_id = array_max(
                F.filter(lit(start_ids), lambda start: start <= col(BATCH))
            )
            df = self._scan(source_dirs).withColumn(BATCH, target_id)
            output_df = (
                self.layout.arrange(df) if self.layout else compact_partitions(df)
            )
            committer.publish(self._writer(output_df), source_dirs, to_compact.keys())

    def _first_batches(self, batch_id: int) -> list[int]:
        """Return each directory's first batch ID after compacting all batches before `batch_id`."""
        start_ids, tier_size = [batch_id], 1
        while start_ids[-1]:
            while start_ids[-1] % (tier_size * self.fold_every) == 0:
                tier_size *= self.fold_every
            start_ids.append(start_ids[-1] - tier_size)
        return start_ids

    def _scan(self, dirs: Collection[str]) -> DataFrame:
        columns = {**self.columns, BATCH: "bigint"}
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in dirs)).selectExpr(
            *columns
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = [self.layout.partition, BATCH] if self.layout else [BATCH]
        sort_cols = (
            [*partition_cols, *self.layout.cluster_by]
            if self.layout
            else partition_cols
        )
        sorted_df = df.selectExpr(*self.columns, BATCH).sortWithinPartitions(*sort_cols)
        return sorted_df.write.partitionBy(*partition_cols)
