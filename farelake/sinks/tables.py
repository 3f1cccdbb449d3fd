"""Load and update Parquet tables in the session catalog.

Each table assumes a single writer at a time. Every write except an append is fully staged before it
is committed, so a failure preserves the old rows. The hidden `_done` directory holds markers for
completed steps.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from farelake import files
from farelake.operators.conform import select_with_schema
from farelake.operators.winners import last_per_key
from farelake.schema import to_ddl
from farelake.sinks.layout import Layout, partition_literal
from farelake.sinks.switch import DirectoryCommitter

# Prepares a DataFrame for writing and adds its partition column, like `Layout.arrange`.
LayoutTransform = Callable[[DataFrame], DataFrame]

_DONE = "_done"


class SchemaMismatch(ValueError):
    """A batch's schema is incompatible with the table schema."""


@dataclass(frozen=True)
class Table:
    """An external table. Methods that accept or modify partitions require a layout."""

    spark: SparkSession
    name: str
    path: str
    layout: Layout | None = None

    def exists(self) -> bool:
        """Return whether the table exists, registering it in the catalog if only its files do."""
        if self.spark.catalog.tableExists(self.name):
            return True
        if not files.list_visible_names(self.spark, self.path):
            return False
        try:
            existing_df = self.spark.read.option("mergeSchema", True).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return False
        self._register(self._columns(existing_df))
        return True

    def require(self) -> None:
        """Raise FileNotFoundError unless the table `exists`."""
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been loaded into {self.name} at {self.path}."
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, including its partition column, optionally filtered to `partitions`."""
        self.require()
        df = self.spark.table(self.name)
        return df if partitions is None else df.filter(self.layout.is_in(partitions))

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        if not self.exists():
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            spec.removeprefix(f"{self.layout.partition}=") for (spec,) in partition_rows
        }

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table from the schema of `template_df`, unless the table exists."""
        if not self.exists():
            files.make_dirs(self.spark, self.path)
            self._register(self._columns(template_df))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's data and schema, and clear its step markers."""
        self.recover()
        old_paths = [*files.list_visible_names(self.spark, self.path), _DONE]
        writer = self._writer(df) if self.layout else df.write
        self._switch().publish(writer, old_paths, columns=self._columns(df))

    def fitted(self, df: DataFrame, add_columns: bool = False) -> DataFrame:
        """Align `df` to the table schema, matching columns by name regardless of case or order.

        Missing columns are filled with null. With `add_columns`, new columns are added to the table
        and are null for existing rows; otherwise they raise SchemaMismatch. A type mismatch always
        raises SchemaMismatch.
        """
        self.create(df)
        partition_cols = [self.layout.partition] if self.layout else []
        table_schema = dict(self.spark.table(self.name).drop(*partition_cols).dtypes)
        expected_types = {name.lower(): dtype for name, dtype in table_schema.items()}
        new_cols = {}
        for name, dtype in df.drop(*partition_cols).dtypes:
            expected = expected_types.get(name.lower())
            if expected is None:
                new_cols[name] = dtype
            elif dtype != expected:
                raise SchemaMismatch(
                    f"{self.name} holds {name} as {expected}, not {dtype}."
                )
        if new_cols and not add_columns:
            raise SchemaMismatch(f"{self.name} has no column {', '.join(new_cols)}.")
        if new_cols:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_cols)})")
        return select_with_schema(df, table_schema | new_cols)

    def append(self, df: DataFrame, add_columns: bool = False) -> None:
        """Append `df` using the table's schema and layout, without deduplicating."""
        self.recover()
        aligned_df = self.fitted(df, add_columns)
        (
            self.layout.arrange(aligned_df) if self.layout else aligned_df
        ).write.insertInto(self.name)
        # Streams write through a separate session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] = (), add_columns: bool = False
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `partitions`."""
        self.recover()
        writer = self._writer(self.fitted(df, add_columns))
        self._switch().publish(writer, list(map(self.layout.folder, partitions)))

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        step: str | None = None,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Rewrite `partitions` with `transform`, whose output must stay within those partitions.

        Each row is written once. An interrupted run loses no data: `recover` finishes its commit.
        A named `step` is applied at most once.
        """
        self.recover()
        if not partitions or (step and self.is_done(step)):
            return
        df = transform(self.read(partitions).drop(self.layout.partition))
        writer = self._writer(self.fitted(df, add_columns=True), arrange)
        self._switch().publish(
            writer, list(map(self.layout.folder, partitions)), step=step
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
    ) -> None:
        """Upsert `df`, keeping the latest existing or incoming row per key by `version_cols`.

        Batches may be replayed or arrive out of order. The keys must determine the partition.
        """
        self.recover()
        source_df = self.fitted(df)
        self.rewrite(
            self.layout.row_counts(source_df).keys(),
            lambda target_df: last_per_key(
                target_df.unionByName(source_df), keys, version_cols
            ),
        )

    def recover(self) -> None:
        """Finish any commit interrupted after staging. Call this before a read-modify-write."""
        self._switch().recover()

    def measure(self) -> None:
        """Compute size statistics, without which Spark never broadcasts a partitioned table."""
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")

    def record_path(self, step: str) -> str:
        """Return the path of a step's completion marker. Replacing the table clears all markers."""
        return f"{self.path}/{_DONE}/{step}"

    def done_steps(self) -> list[str]:
        """Return the names of the completed steps."""
        return files.list_visible_names(self.spark, f"{self.path}/{_DONE}")

    def is_done(self, step: str) -> bool:
        """Return whether a step is marked as completed."""
        return files.exists(self.spark, self.record_path(step))

    def mark_done(self, step: str) -> None:
        """Mark a step as completed."""
        files.write_text(self.spark, self.record_path(step))

    def _writer(
        self, df: DataFrame, arrange: LayoutTransform | None = None
    ) -> DataFrameWriter:
        return (arrange or self.layout.arrange)(df).write.partitionBy(
            self.layout.partition
        )

    def _switch(self) -> DirectoryCommitter:
        return DirectoryCommitter(self.spark, self.path, self._follow)

    def _follow(self, plan: dict) -> None:
        """Sync the catalog and step markers with the committed files."""
        if "columns" in plan:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._register(plan["columns"])
        elif self.exists():
            if drop_specs := self._specs(set(plan["leaving"]) - set(plan["arriving"])):
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(drop_specs)}"
                )
            if add_specs := self._specs(plan["arriving"]):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_specs)}"
                )
        if plan.get("step"):
            self.mark_done(plan["step"])

    def _specs(self, partition_dirs: Collection[str]) -> list[str]:
        values = (
            partition_literal(dir_name.partition("=")[2]) for dir_name in partition_dirs
        )
        return [f"PARTITION ({self.layout.partition} = {value})" for value in values]

    def _columns(self, df: DataFrame) -> str:
        return to_ddl(
            dict((self.layout.with_partition(df) if self.layout else df).dtypes)
        )

    def _register(self, schema_ddl: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({self.layout.partition})" if self.layout else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet {partition_clause} LOCATION :path",
            args={"path": self.path},
        )
        if self.layout:
            self.spark.catalog.recoverPartitions(self.name)
