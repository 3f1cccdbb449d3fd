"""Read and write plain or gzipped CSV files with headers, preserving field values exactly."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    nvl,
    raise_error,
    regexp_replace,
    shiftleft,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from farelake.functions.text import quoted
from farelake.operators.conform import lowercase_column_names
from farelake.operators.records import CORRUPT_RECORD
from farelake.runtime import ensure_parallelism

# Spark's defaults escape quotes with a backslash and trim fields when writing.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33
# Low bits of the global sort key reserved for the byte or line offset within a file.
_FILE_BITS = 40


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: list[str] | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read all fields as strings with lowercase column names. Empty fields become null.

    By default each line is one record, so an unmatched quote corrupts only that record and
    uncompressed files are splittable. A line whose field count differs from the header is stored in
    `broken_line`, or fails a `strict` read. With `multiline`, quoted fields may contain line breaks;
    an unclosed quote would then consume subsequent records, so it fails the read.

    Spark binds CSV columns by position, so the read also fails if files under the path have
    different headers; use `sources.uploads` for such files. Pass `columns` to supply the header and
    skip inferring it.
    """
    # Spark detects malformed lines only when it parses every field, so disable column pruning.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False, columnPruning=False
    )
    header = list(columns or reader.csv(path).columns)
    schema = StructType([StructField(name, StringType()) for name in header])
    if strict:
        reader = reader.option("mode", "FAILFAST")
    else:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        schema.add(CORRUPT_RECORD, StringType())
    df = reader.schema(schema).csv(path)
    if multiline and not strict:
        df = df.filter(_assert_record_boundary(header))
    return lowercase_column_names(df)


def read_trip_csv(
    spark: SparkSession, path: str, order_as: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read trips as strings, partitioned across all cores. Any `record_id` is cast to bigint.

    `order_as` names a unique sort column to add, increasing in file order. It uses `record_id` if
    present, and otherwise orders by full file path and then by line.
    """
    df = read_csv_text(spark, path, multiline=multiline)
    if "record_id" in df.columns:
        df = df.withColumn("record_id", col("record_id").try_cast("bigint"))
    if order_as and "record_id" in df.columns:
        df = df.withColumn(order_as, col("record_id"))
    elif order_as:
        df = _with_line_order(df, order_as)
    return ensure_parallelism(df)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all zone lookup columns as strings, renaming `zone` to `zone_name` if needed."""
    df = read_csv_text(spark, path, strict=True, multiline=True)
    return (
        df if "zone_name" in df.columns else df.withColumnRenamed("zone", "zone_name")
    )


def csv_writer(df: DataFrame, compression: str = "gzip") -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through `read_csv_text` with `multiline`."""
    return df.write.format("csv").options(**_CSV_OPTIONS, compression=compression)


def _assert_record_boundary(header: list[str]) -> Column:
    """Return a predicate that is true, or raises if an unclosed quote consumed later lines.

    An unclosed quote in the last field does not change the field count, so it is detected by an
    extra line in that field with as many commas as a full record.
    """
    corrupt = col(CORRUPT_RECORD)
    last_field = col(quoted(header[-1]))
    record_pattern = rf"[\r\n](?:[^,\r\n]*+,){{{max(len(header) - 1, 1)}}}"
    has_unclosed_quote = corrupt.rlike(r"[^\r\n][\r\n]++[^\r\n]") | last_field.rlike(
        record_pattern
    )
    message = concat(
        lit("A quote is left open in "), left(nvl(corrupt, last_field), lit(200))
    )
    return isnull(when(has_unclosed_quote, raise_error(message)))


def _with_line_order(df: DataFrame, order_col: str) -> DataFrame:
    def normalize_uri(uri_col: str) -> Column:
        """Normalize file:///a to file:/a, since Spark reports the same file in both forms."""
        return regexp_replace(uri_col, "^([^:/]+):///", "$1:/").alias("file_path")

    paths = sorted(df.inputFiles())
    file_table = pa.table(
        {"uri": paths, "file_no": pa.array(range(len(paths)), pa.int64())}
    )
    files_df = df.sparkSession.createDataFrame(file_table).select(
        normalize_uri("uri"), "file_no"
    )
    # A split has fewer lines than bytes, so its byte offset plus the row number preserves order.
    row_number = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    offset = (col("_metadata.file_block_start") + row_number).alias("place_in_file")
    sort_key = shiftleft("file_no", _FILE_BITS) + col("place_in_file")
    indexed_df = df.select("*", normalize_uri("_metadata.file_path"), offset).join(
        files_df, "file_path"
    )
    return indexed_df.withColumn(order_col, sort_key).drop(
        "file_path", "file_no", "place_in_file"
    )
