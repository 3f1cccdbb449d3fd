"""The data lake: one root directory for all layers and one catalog database for its tables.

<root>/raw/          unmodified source files
<root>/processed/    cleaned Parquet, by source and month
<root>/quarantine/   rejected data, with rejection reasons
<root>/tables/       table data
<root>/progress/     streaming checkpoints
"""

from pyspark.sql import SparkSession

from farelake import files
from farelake.runtime import create_scratch_dir
from farelake.schema import Types
from farelake.sinks.batches import BatchFolder
from farelake.sinks.layout import Layout
from farelake.sinks.tables import Table


class Lake:
    """The paths and tables under one root, on any file system shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
            args={"path": f"{self.root}/tables"},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch space, kept until the application exits."""
        root = create_scratch_dir(spark, "lake")
        return cls(spark, root, root.rpartition("/")[2].replace("-", "_"))

    def raw(self, subdir: str = "") -> str:
        """Return a path in the raw layer."""
        return f"{self.root}/raw/{subdir}"

    def processed(self, subdir: str) -> str:
        """Return a path in the processed layer."""
        return f"{self.root}/processed/{subdir}"

    def quarantine(self, subdir: str) -> str:
        """Return a path in the quarantine layer."""
        return f"{self.root}/quarantine/{subdir}"

    def progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.root}/progress/{stream_name}"

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        """Return a table's storage location."""
        return f"{self.root}/tables/{name}"

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, self.qualified(name), self.table_path(name), layout)

    def batches(
        self, name: str, columns: Types, layout: Layout | None = None
    ) -> BatchFolder:
        """Return a handle to a table that a stream writes in micro-batches."""
        return BatchFolder(self.spark, self.table_path(name), columns, layout)
