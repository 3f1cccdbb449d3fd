"""Tests for reading, writing and copying source files. Malformed records are synthetic."""

import gzip
import hashlib
import io

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from farelake.operators.ordering import with_index
from farelake.operators.records import RecordFormat, cast_to_detected_types
from farelake.plans.steps import csv_without_quarantine
from farelake.runtime import session_settings
from farelake.schema import CSV_COLUMNS, PICKUP, TRIP_TYPES
from farelake.sinks import raw
from farelake.sinks.raw import copy_files
from farelake.sources import dataset
from farelake.sources.csv import csv_writer, read_csv_text, read_trip_csv, read_zone_csv
from farelake.sources.parquet import read_trip_parquet
from tests.builders import (
    at,
    make_csv_row,
    make_csv_text,
    gzipped,
    collect_rows,
    collect_values,
    write_files,
)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        " padded ",
        "a\nb",
        "a\r\nb",
        "\r",
        "a\\",
        '\\"',
        "#x",
        "\0",
        "é" * 9999,
        None,
    ]
    input_df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    csv_writer(input_df.selectExpr("first", "'x' AS middle", "last")).save(
        str(tmp_path / "csv")
    )
    result_df = read_csv_text(spark, str(tmp_path / "csv"), multiline=True)
    assert collect_rows(
        result_df.filter("broken_line IS NULL"), "first", "last"
    ) == collect_rows(input_df)


def write_csv_with_stray_quote(directory, column: str) -> str:
    records = [
        make_csv_row(0, **({column: '"1 x'} if n == 10 else {})) for n in range(5000)
    ]
    return write_files(directory, {"a.csv": make_csv_text(records)})


@pytest.mark.parametrize("column", ["extra", CSV_COLUMNS[-1]])
def test_unclosed_quote_rejects_one_record_or_fails_multiline_read(
    spark, tmp_path, column
):
    input_dir = write_csv_with_stray_quote(tmp_path, column)
    trip_format = RecordFormat(TRIP_TYPES)
    validated_df = trip_format.check(read_trip_csv(spark, input_dir))
    assert trip_format.accepted(validated_df).count() == 4999
    assert trip_format.rejected(validated_df).count() == 1
    with pytest.raises(PySparkException, match="A quote is left open"):
        trip_format.check(read_trip_csv(spark, input_dir, multiline=True)).collect()
    with pytest.raises(PySparkException, match="A quote is left open"):
        trip_format.read(read_trip_csv(spark, input_dir, multiline=True)).count()


def test_uncompressed_csv_splits_into_partitions_and_preserves_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": "\n".join(["n", *map(str, range(9000))])}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert read_csv_text(spark, input_dir).rdd.getNumPartitions() > 8
        indexed_df = with_index(
            read_trip_csv(spark, input_dir, order_as="file_order"), "file_order"
        )
        assert collect_rows(indexed_df, "index", "int(n)") == [
            (n, n) for n in range(9000)
        ]


def test_same_named_files_in_different_directories_are_not_interleaved(spark, tmp_path):
    contents = {
        f"source_month=2021-0{m}/trips.csv": f"n\n{m}0\n{m}1\n{m}2" for m in (1, 2)
    }
    records_df = read_trip_csv(
        spark, write_files(tmp_path, contents), order_as="file_order"
    )
    assert len(set(collect_values(records_df, "file_order"))) == 6
    assert [n for _, n in collect_rows(records_df, "file_order", "int(n)")] == [
        10,
        11,
        12,
        20,
        21,
        22,
    ]


def test_malformed_line_is_retained_without_affecting_type_inference(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "x,y\n1,2.5\nshort\n"})
    typed_df = cast_to_detected_types(read_trip_csv(spark, input_dir))
    assert collect_rows(typed_df) == [(None, None, "short"), (1, 2.5, None)]


def test_columns_resolve_by_header_name_regardless_of_case_and_order(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv.gz": gzipped("Tip_Amount,Note,VendorID\r\n.5,NA,2.0\r\n")}
    )
    trips_df = RecordFormat(TRIP_TYPES).read(read_trip_csv(spark, input_dir))
    assert trips_df.first().asDict() == {"vendorid": 2, "tip_amount": 0.5, "note": "NA"}


def test_read_fails_on_mismatched_csv_headers(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_text(spark, input_dir).collect()


def test_rejects_lines_with_wrong_field_count(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "vendorid,extra\n1,2\n3\n4,5,6\n"})
    trip_format = RecordFormat(TRIP_TYPES)
    validated_df = trip_format.check(read_trip_csv(spark, input_dir))
    assert collect_rows(trip_format.accepted(validated_df)) == [(1, 2.0)]
    assert collect_values(
        trip_format.rejected(validated_df), "reasons.broken_line"
    ) == ["3", "4,5,6"]


def test_records_without_ids_are_ordered_by_file_name_then_line(spark, tmp_path):
    ranges = {"b c.csv": range(3, 900), "a.csv": range(3), "d.csv": range(900, 950)}
    contents = {
        name: "\n".join(["n", *map(str, lines)]) for name, lines in ranges.items()
    }
    records_df = read_trip_csv(
        spark, write_files(tmp_path, contents), order_as="file_order"
    )
    indexed_df = with_index(records_df, "file_order")
    assert collect_rows(indexed_df, "index", "int(n)") == [(n, n) for n in range(950)]


def test_read_zone_csv_renames_zone_column_to_zone_name(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"z.csv": '"LocationID","Borough","Zone"\n1,"N/A","Park"\n'}
    )
    assert read_zone_csv(spark, input_dir).first().asDict() == {
        "locationid": "1",
        "borough": "N/A",
        "zone_name": "Park",
    }


def test_scan_without_quarantine_preserves_invalid_fields(spark, data_dir):
    scanned_df = csv_without_quarantine(spark, data_dir)
    source_df = dataset.table(spark, data_dir, "trip_csv_rows").replace("", None)
    assert collect_rows(scanned_df) == collect_rows(
        source_df, *scanned_df.columns[:-1], "NULL AS broken_line"
    )


def test_nanosecond_parquet_timestamps_are_read_without_timezone_conversion(
    spark, tmp_path
):
    timestamps = [None, at("2021-03-14 02:30:00.000001")]
    arrow_table = pa.table({PICKUP.upper(): pa.array(timestamps, pa.timestamp("ns"))})
    trips_df = read_trip_parquet(
        spark, write_files(tmp_path, {"a.parquet": arrow_table})
    )
    assert collect_values(trips_df, PICKUP) == timestamps


def test_raw_copies_are_byte_identical_and_listed_in_manifest(spark, tmp_path):
    contents = {
        "in/a b/ü%41#.csv.gz": gzipped("x")[:-3],
        "in/deep/er/b.json": b"{}",
        "out/c": b"c",
    }
    source = write_files(tmp_path / "land ing", contents)
    target = tmp_path / "raw"
    for _ in range(2):
        manifest_df = copy_files(
            spark, source, ["in"], str(target), str(tmp_path / "manifest")
        )
    del contents["out/c"]
    copies = {
        str(file.relative_to(target)): file.read_bytes()
        for file in target.rglob("*")
        if file.is_file()
    }
    assert copies == contents
    assert collect_rows(manifest_df) == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]


def test_truncated_download_is_not_committed_to_final_path(tmp_path):
    with pytest.raises(OSError, match="after 3 of 10 bytes"):
        raw._save(
            io.BytesIO(b"abc"), f"file:{tmp_path}", "trips.parquet", min_length=10
        )
    assert all(file.name.startswith(".") for file in tmp_path.iterdir())
