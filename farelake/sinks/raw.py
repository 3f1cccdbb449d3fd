"""Copy and download source files byte for byte on the executors.

Files are streamed, so they need not fit in memory. Each is written to a temporary path and renamed
once complete, so failed or retried tasks are safe.
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from farelake import files
from farelake.runtime import materialize, store

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 8 << 20
_MANIFEST_COLUMNS = "file_name string, byte_length bigint, sha256 string"

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3"}


def copy_files(
    spark: SparkSession,
    source_root: str,
    subdirs: list[str],
    target_root: str,
    manifest_path: str,
) -> DataFrame:
    """Recursively copy `subdirs` from `source_root` to `target_root`, preserving relative paths.

    Writes and returns a manifest with each file's relative path, size and SHA-256 checksum.
    """
    source_root = files.qualify_path(spark, source_root)
    target_root = files.qualify_path(spark, target_root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths_df = reader.load([f"{source_root}/{subdir}" for subdir in subdirs]).select(
        "path"
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, source_path = _resolve_filesystem(path)
            with filesystem.open_input_stream(source_path, compression=None) as stream:
                yield _save(stream, target_root, path.removeprefix(f"{source_root}/"))

    return store(paths_df.mapInArrow(copy_partition, _MANIFEST_COLUMNS), manifest_path)


def download_files(
    urls_df: DataFrame,
    target_root: str,
    connections: int = 8,
    timeout_seconds: float = 60.0,
) -> DataFrame:
    """Download each `url` to its `file_name` under `target_root` and return a manifest.

    An HTTP error status or a truncated response fails the task, which Spark then retries.
    """
    target_root = files.qualify_path(urls_df.sparkSession, target_root)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with urlopen(row["url"], timeout=timeout_seconds) as response:
                content_length = int(response.headers.get("Content-Length", 0))
                yield _save(response, target_root, row["file_name"], content_length)

    return materialize(
        urls_df.repartition(connections).mapInArrow(
            download_partition, _MANIFEST_COLUMNS
        )
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _save(
    stream: BinaryIO, root: str, name: str, min_length: int = 0
) -> pa.RecordBatch:
    filesystem, target_path = _resolve_filesystem(f"{root}/{name}")
    target_dir = posixpath.dirname(target_path)
    filesystem.create_dir(target_dir)
    temp_path = f"{target_dir}/.{uuid.uuid4().hex}"
    digest, length = hashlib.sha256(), 0
    with filesystem.open_output_stream(temp_path, compression=None) as writer:
        while chunk := stream.read(_BUFFER_BYTES):
            writer.write(chunk)
            digest.update(chunk)
            length += len(chunk)
    if length < min_length:
        raise OSError(f"{name} broke off after {length} of {min_length} bytes.")
    filesystem.move(temp_path, target_path)
    manifest_entry = {
        "file_name": name,
        "byte_length": length,
        "sha256": digest.hexdigest(),
    }
    return pa.RecordBatch.from_pylist([manifest_entry])
