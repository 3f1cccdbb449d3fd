"""Archive the fleets' gzip CSV uploads unmodified, and process them from that archive."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from farelake import files
from farelake.operators.conform import conform_trips, is_in_delivery_month
from farelake.operators.records import RecordFormat
from farelake.operators.winners import last_per_key
from farelake.runtime import cached, compact_partitions, materialize, store
from farelake.schema import (
    CODED_TRIP_TYPES,
    STORED_TRIP_TYPES,
    TRIP_COLUMNS,
    Types,
    to_ddl,
)
from farelake.sinks.lake import Lake
from farelake.sources import dataset
from farelake.sources.uploads import (
    BLOCK_KEY,
    get_file_headers,
    parse_records,
    unpack_to_blocks,
    with_digest,
)

UPLOADS = "uploads"

_TASK_TEXT_BYTES = 256 << 20


def read_archived_uploads(lake: Lake) -> DataFrame:
    """Read all archived uploads from the raw layer."""
    schema = to_ddl(dataset.TABLE_TYPES["trip_files"])
    return lake.spark.read.schema(schema).parquet(lake.raw(UPLOADS))


def archive_uploads(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Append new uploads to the raw layer, and return its manifest.

    Files are stored as rows of name and bytes, since millions of small objects are slow to list
    and file names can be arbitrary strings. The manifest lists the latest upload per file name,
    with the length and digest computed from the archived bytes.
    """
    files.make_dirs(lake.spark, lake.raw(UPLOADS))
    new_df = uploads.join(
        read_archived_uploads(lake).select("file_id"), "file_id", "left_anti"
    )
    # By default Parquet checks row group size every 100 rows, too rarely when each row is a file.
    new_df.write.option("parquet.page.size.row.check.min", 1).mode("append").parquet(
        lake.raw(UPLOADS)
    )

    archived_df = with_digest(read_archived_uploads(lake)).withColumn(
        "byte_length", octet_length("file_bytes").cast("bigint")
    )
    latest_df = last_per_key(
        archived_df.drop("file_bytes"),
        ["file_name"],
        ["received_at", "file_id"],
        "deliveries",
    )
    manifest = latest_df.select(
        "file_name", "file_id", "byte_length", "sha256", "deliveries"
    )
    return store(manifest, lake.raw(f"manifests/{UPLOADS}"))


@contextmanager
def typed_records(
    uploads: DataFrame,
    types: Types,
    quarantine: str,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Yield the uploads' valid typed records, quarantining unreadable files and malformed records.

    `choose` selects the `file_id`s to read from the readable files. Each file is decompressed once.
    """
    trip_format = RecordFormat(types)
    with cached(unpack_to_blocks(uploads)) as blocks:
        files_df = get_file_headers(blocks).drop("names")
        store(
            compact_partitions(files_df.filter("NOT readable")), f"{quarantine}/files"
        )
        if choose:
            selected_ids = materialize(choose(files_df.filter("readable")))
            blocks = blocks.join(selected_ids, "file_id", "left_semi")
        with cached(
            trip_format.check(parse_records(_rebalance_blocks(blocks)))
        ) as validated_df:
            store(trip_format.rejected(validated_df), f"{quarantine}/records")
            yield trip_format.accepted(validated_df)


def _rebalance_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks to avoid file size skew. AQE can't size a cached plan's partitions."""
    (text_bytes,) = blocks.selectExpr("nvl(sum(octet_length(lines)), 0)").first()
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(
        max(parallelism, text_bytes // _TASK_TEXT_BYTES), *BLOCK_KEY
    )


def _current_files(readable: DataFrame) -> DataFrame:
    latest_df = last_per_key(readable, ["file_name"], ["received_at", "file_id"])
    deduped_df = latest_df.groupBy("sha256", "source_month").agg(
        F.min("file_id").alias("file_id")
    )
    return deduped_df.select("file_id")


def reprocess_uploads(uploads: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the processed uploads from raw files, and return them.

    Uses the latest readable upload per file name, deduplicated by content hash and source month.
    """
    path = lake.processed(UPLOADS)
    quarantine = lake.quarantine(UPLOADS)
    hashed_df = with_digest(uploads)
    with typed_records(
        hashed_df, STORED_TRIP_TYPES, quarantine, choose=_current_files
    ) as typed_df:
        trips = conform_trips(typed_df.filter(is_in_delivery_month())).select(
            "file_id", "record_no", "source_month", *TRIP_COLUMNS
        )
        writer = trips.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("source_month").parquet(path)
    return lake.spark.read.schema(trips.schema).parquet(path).select(*trips.columns)


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every upload unmodified, including corrupt files, and return the manifest."""
    return archive_uploads(
        dataset.table(spark, data_dir, "trip_files"), Lake.scratch(spark)
    )


def reprocess_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed layer from the uploads alone, deduplicating re-delivered files."""
    return reprocess_uploads(
        dataset.table(spark, data_dir, "trip_files"), Lake.scratch(spark)
    )


def scan_gzip_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all readable uploads into one typed table, mapping columns by each file's header."""
    lake = Lake.scratch(spark)
    uploads = dataset.table(spark, data_dir, "trip_files").select(
        "file_id", "file_bytes"
    )
    with typed_records(uploads, CODED_TRIP_TYPES, lake.quarantine(UPLOADS)) as trips:
        return store(trips, lake.processed(UPLOADS))
