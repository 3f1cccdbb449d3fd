"""Start streaming queries and create streaming sources from directories or stored tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.operators.ordering import split_by_range
from farelake.runtime import create_scratch_dir

# A backlog is processed in micro-batches of about this size, each checkpointed separately.
BATCH_BYTES = 256 << 30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    # By default Spark skips a file that arrives with a modification time over a week old.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return reader.schema(schema).parquet(folder)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers at the given `interval`, such as "1 minute".

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class TableReplay:
    """Replays a stored table as a stream, split into `waves` batches in arrival order.

    Each iteration appends one batch to the source directory of `stream` and yields the stream.
    """

    def __init__(self, df: DataFrame, order_col: str, waves: int = 3):
        self._waves = split_by_range(df, order_col, waves)
        self._folder = create_scratch_dir(df.sparkSession, "feed")
        self.stream = read_parquet_stream(df.sparkSession, self._folder, df.schema)

    def __iter__(self) -> Iterator[DataFrame]:
        while self._waves:
            self._waves.pop(0).write.mode("append").parquet(self._folder)
            yield self.stream
