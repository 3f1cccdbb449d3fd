"""Parse gzipped CSV uploads stored as bytes, each with its own header.

Only decompression runs in Python, because Spark has no built-in function for it. Each file is
streamed out in blocks of lines that can be distributed across tasks. Fields are then split and
mapped to columns in the JVM.
"""

import codecs
import gzip
import io
import sys
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from farelake.operators.records import CORRUPT_RECORD
from farelake.schema import TRIP_COLUMNS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
BLOCK_KEY = ("file_id", "first_record_no")

_MAX_BUFFERED_BLOCKS = 16
_BLOCK_COLUMNS = "header string, first_record_no bigint, lines string"
_BLOCK_TYPES = {
    "header": pa.string(),
    "first_record_no": pa.int64(),
    "lines": pa.string(),
}

# Matches one CSV field, either quoted (with "" as an escaped quote) or unquoted.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `<folder>/source_month=yyyy-MM/` into the `trip_files` schema."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(
            "xxhash64(path, modificationTime) AS file_id",
            "substring_index(path, '/', -1) AS file_name",
            "CAST(source_month AS string) AS source_month",
            "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
            " AS received_at",
            "content AS file_bytes",
        )
    )


def _open_validated_stream(content: bytes, block_bytes: int) -> BinaryIO:
    """Return the decompressed stream, or an empty one if the file is not valid gzipped UTF-8.

    Validation must read the whole file, so a file too large to buffer is decompressed twice.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    chunk_count = 0
    last_chunk = b""
    try:
        with gzip.open(io.BytesIO(content)) as stream:
            while chunk := stream.read(_MAX_BUFFERED_BLOCKS * block_bytes):
                decoder.decode(chunk)
                chunk_count, last_chunk = chunk_count + 1, chunk
        decoder.decode(b"", final=True)
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return io.BytesIO()
    return (
        io.BytesIO(last_chunk) if chunk_count <= 1 else gzip.open(io.BytesIO(content))
    )


def _read_blocks(
    content: bytes, block_bytes: int
) -> Iterator[tuple[bytes | None, int, bytes]]:
    """Yield (header, first record number, lines) for each block.

    An unreadable file yields a single block with no header.
    """
    header, record_no = None, 1
    with _open_validated_stream(content, block_bytes) as stream:
        while chunk := stream.read(block_bytes) + stream.readline():
            lines = list(filter(None, chunk.replace(b"\r\n", b"\n").split(b"\n")))
            if header is None and lines:
                header = lines.pop(0)
            if lines:
                yield header, record_no, b"\n".join(lines)
                record_no += len(lines)
    if record_no == 1:
        yield header, record_no, b""


def unpack_to_blocks(uploads: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Replace `file_bytes` with decompressed blocks: `header`, `first_record_no` and `lines`.

    Every file produces exactly one block whose `first_record_no` is 1. If the file is not valid
    gzipped UTF-8 with at least one non-empty line, its header is null and it produces no lines.
    """
    passthrough_schema = uploads.drop("file_bytes").schema

    def build_batch(file_batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_indices, *block_columns = zip(*buffer)
        batch = file_batch.drop_columns("file_bytes").take(list(row_indices))
        for (name, data_type), column in zip(_BLOCK_TYPES.items(), block_columns):
            batch = batch.append_column(name, pa.array(column, data_type))
        return batch

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            buffer, buffered_bytes = [], 0
            for row_index, content in enumerate(file_batch["file_bytes"]):
                for header, record_no, lines in _read_blocks(
                    content.as_py(), block_bytes
                ):
                    buffer.append((row_index, header, record_no, lines))
                    buffered_bytes += len(lines)
                    if buffered_bytes >= block_bytes:
                        yield build_batch(file_batch, buffer)
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield build_batch(file_batch, buffer)

    return uploads.mapInArrow(
        unpack_batches, f"{passthrough_schema.toDDL()}, {_BLOCK_COLUMNS}"
    )


def get_file_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per file, with its lowercased header `names` and a `readable` flag."""
    return blocks.filter("first_record_no = 1").selectExpr(
        "* EXCEPT (header, first_record_no, lines)",
        "header IS NOT NULL AS readable",
        f"{_split_csv_sql('lower(header)')} AS names",
    )


def parse_records(blocks: DataFrame) -> DataFrame:
    """Parse each line into a row with `record_no`, the trip columns as strings, and `broken_line`.

    Columns are matched case-insensitively against the file's header, using the first occurrence
    of a duplicate name. Missing columns are null and unknown columns are dropped.
    """
    passthrough_cols = [name for name in blocks.columns if name not in _BLOCK_TYPES]
    indices = ", ".join(
        f"CAST(array_position(names, '{name}') AS int) - 1" for name in TRIP_COLUMNS
    )
    lines = (
        blocks.filter("lines <> ''")
        .selectExpr("*", f"{_split_csv_sql('lower(header)')} AS names")
        .selectExpr("*", f"array({indices}) AS places", "size(names) AS width")
        .selectExpr("*", r"posexplode(split(lines, r'\n')) AS (line_no, line)")
        .selectExpr("*", f"explode(array({_split_csv_sql('line')})) AS fields")
    )
    return lines.selectExpr(
        *passthrough_cols,
        "first_record_no + line_no AS record_no",
        *(f"get(fields, places[{i}]) AS {name}" for i, name in enumerate(TRIP_COLUMNS)),
        f"if(fields IS NOT NULL AND size(fields) = width, NULL, line) AS {CORRUPT_RECORD}",
    )


def with_digest(uploads: DataFrame) -> DataFrame:
    """Add a `sha256` column so files can be compared without shuffling their contents."""
    return uploads.withColumn("sha256", sha2("file_bytes", 256))


def _split_csv_sql(line: str) -> str:
    """Build a SQL expression that splits a CSV line into fields.

    It evaluates to null if a quoted field is unterminated or has text after its closing quote.
    """
    return rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN transform(
                 regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),'),
                 field -> if(
                     startswith(field, '"'),
                     replace(substring(field, 2, length(field) - 2), '""', '"'),
                     field))
        END"""
