"""Chunked, exactly-once loads into a relational database table over JDBC.

Rows have a contiguous, zero-based `index`, and chunk n covers the indexes from n * chunk_rows up to
the start of the next chunk. One job writes all pending chunks, with consecutive chunks assigned to
each connection. A retried task may duplicate rows it already committed, so chunks are validated by
row count in the database, reloaded if needed, and only then checkpointed in `<name>_chunks`.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr

from farelake import files
from farelake.runtime import create_scratch_dir

CHUNK_ROWS = 100_000
JDBC_URL_KEY = "spark.farelake.jdbc.url"

_STATEMENT_ROWS = 10_000
_RECORDS_PER_STATEMENT = 100
_MAX_ATTEMPTS_WITHOUT_PROGRESS = 3

# By default Derby leaves a log file in the working directory and syncs to disk every 32 kB.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.logBufferSize": str(1 << 20),
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection limit and options such as `user` and `password`.

    With `commit_batches`, each statement is auto-committed so that an interrupted load keeps its
    progress. Otherwise each connection commits once, after its last write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    commit_batches: bool = True

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database at `spark.farelake.jdbc.url`, or a new embedded one in scratch space.

        An embedded database is visible only to its own process, so it requires Spark local mode.
        """
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls(spark, url)
        scheme, _, db_dir = files.qualify_path(
            spark, create_scratch_dir(spark, "database")
        ).partition(":")
        if scheme != "file" or not spark.sparkContext._jsc.isLocal():
            raise RuntimeError(
                f"Set {JDBC_URL_KEY} to a database that every executor can reach."
            )
        for key, value in _DERBY_PROPERTIES.items():
            spark._jvm.System.setProperty(key, value)
        # With auto-commit, Derby would commit and sync to disk after every row of a batch.
        return cls(
            spark, f"jdbc:derby:{db_dir}/derby;create=true", commit_batches=False
        )

    def reader(self) -> DataFrameReader:
        """Return a JDBC reader that reads timestamps without time zone conversion."""
        reader = self.spark.read.format("jdbc").options(url=self.url, **self.options)
        return reader.options(preferTimestampNTZ=True, fetchsize=_STATEMENT_ROWS)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write `df` to a table using one connection per partition."""
        writer = (
            df.write.format("jdbc").mode(mode).options(url=self.url, **self.options)
        )
        if self.commit_batches:
            writer = writer.option("isolationLevel", "NONE")
        writer.save(
            dbtable=table, batchsize=_STATEMENT_ROWS, numPartitions=self.connections
        )

    def quoted(self, column: str) -> str:
        """Quote a column name with the JDBC dialect Spark used to create the table."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def execute(self, statement: str) -> None:
        """Execute a statement that Spark's JDBC source does not support, such as DELETE."""
        properties = self.spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()


@dataclass(frozen=True)
class ChunkedTable:
    """A database table with a checkpoint table that tracks its fully loaded chunks."""

    database: Database
    name: str
    chunk_rows: int = CHUNK_ROWS

    def recreate(self, template_df: DataFrame) -> None:
        """Drop the table and its checkpoint table, and recreate both empty."""
        checkpoint_df = self.database.spark.range(0).selectExpr(
            "id AS chunk_no", "id AS row_count"
        )
        self.database.write(checkpoint_df, f"{self.name}_chunks", "overwrite")
        self.database.write(template_df.limit(0), self.name, "overwrite")
        base_name = self.name.rpartition(".")[2]
        self.database.execute(
            f"CREATE INDEX {base_name}_by_index ON {self.name} ({self._index()})"
        )

    def load(self, df: DataFrame) -> list[int]:
        """Insert the missing chunks and return the IDs of those sent.

        Retries re-read `df` by `index` range, so it should be persisted.
        """
        if (
            self.database.spark._jvm.java.time.ZoneId.systemDefault()
            .normalized()
            .getId()
            != "Z"
        ):
            log.warning("JDBC may shift wall-clock times unless the JVMs run in UTC.")
        total = df.count()
        completed = self.completed_chunks()
        sizes = (
            min(self.chunk_rows, total - start)
            for start in range(0, total, self.chunk_rows)
        )
        pending = self._settle(
            dict(chunk for chunk in enumerate(sizes) if chunk not in completed)
        )
        sent_ids, stalled_attempts = [], 0
        while pending:
            if stalled_attempts == _MAX_ATTEMPTS_WITHOUT_PROGRESS:
                raise RuntimeError(
                    f"Chunks {list(pending)} of {self.name} keep the wrong size."
                )
            chunk_ids = list(pending)
            try:
                self.send(df, chunk_ids)
            finally:
                pending = self._settle(pending)
            sent_ids += chunk_ids
            stalled_attempts += len(pending) == len(chunk_ids)
        return sent_ids

    def completed_chunks(self) -> set[tuple[int, int]]:
        """Return checkpointed (ID, row count) pairs. Those from another chunk size never match."""
        checkpoint_df = self.database.reader().load(dbtable=f"{self.name}_chunks")
        return set(map(tuple, checkpoint_df.collect()))

    def send(self, df: DataFrame, chunk_ids: Sequence[int]) -> None:
        """Delete any existing rows of the given chunks, then insert the chunks in one job."""
        for predicate in self._spans(chunk_ids, self._index()):
            self.database.execute(f"DELETE FROM {self.name} WHERE {predicate}")
        chunks_per_task = -(-len(chunk_ids) // self.database.connections)
        starts = [
            chunk * self.chunk_rows for chunk in sorted(chunk_ids)[::chunks_per_task]
        ]
        partition_id = expr(
            " + ".join(["-1", *(f"int(index >= {start})" for start in starts)])
        )
        chunks_df = df.filter(" OR ".join(self._spans(chunk_ids, "index")))
        sorted_df = chunks_df.repartitionById(
            len(starts), partition_id
        ).sortWithinPartitions("index")
        self.database.write(sorted_df, self.name, "append")

    def read(self) -> DataFrame:
        """Read the table in parallel over multiple connections."""
        max_index_df = self.database.reader().load(
            query=f"SELECT MAX({self._index()}) AS last_index FROM {self.name}"
        )
        return self.database.reader().load(
            dbtable=self.name,
            partitionColumn="index",
            lowerBound=0,
            upperBound=max_index_df.first()[0] or 0,
            numPartitions=self.database.connections,
        )

    def _settle(self, sizes: Mapping[int, int]) -> dict[int, int]:
        """Checkpoint the chunks with no missing or duplicate rows, and return the rest."""
        if not sizes:
            return {}
        start = min(sizes) * self.chunk_rows
        end = (max(sizes) + 1) * self.chunk_rows
        index = self._index()
        counts_df = self.database.reader().load(
            query=f"""SELECT chunk_no, COUNT(*) AS stored_rows, COUNT(DISTINCT row_no) AS indexes
                FROM (SELECT FLOOR({index} / {self.chunk_rows}) AS chunk_no, {index} AS row_no
                      FROM {self.name} WHERE {index} >= {start} AND {index} < {end}) chunked
                GROUP BY chunk_no"""
        )
        actual = {
            int(chunk): size
            for chunk, size, distinct in counts_df.collect()
            if size == distinct
        }
        complete = [
            f"({chunk}, {size})"
            for chunk, size in sizes.items()
            if actual.get(chunk) == size
        ]
        for values in batched(complete, _RECORDS_PER_STATEMENT):
            self.database.execute(
                f"INSERT INTO {self.name}_chunks VALUES {', '.join(values)}"
            )
        log.info(
            "%s: %d of %d pending chunks are complete",
            self.name,
            len(complete),
            len(sizes),
        )
        return {
            chunk: size for chunk, size in sizes.items() if actual.get(chunk) != size
        }

    def _spans(self, chunk_ids: Sequence[int], index: str) -> list[str]:
        """Build an index range predicate for each run of consecutive chunks."""
        predicates = []
        for _, run in groupby(
            enumerate(sorted(chunk_ids)), lambda entry: entry[1] - entry[0]
        ):
            ids = [chunk for _, chunk in run]
            start = ids[0] * self.chunk_rows
            end = (ids[-1] + 1) * self.chunk_rows
            predicates.append(f"{index} >= {start} AND {index} < {end}")
        return predicates

    def _index(self) -> str:
        return self.database.quoted("index")
