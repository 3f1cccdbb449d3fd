"""Tests for gzip upload jobs against a line-by-line reference parser using Python's csv module."""

import csv
import gzip
import re
import zlib
from collections import defaultdict
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from farelake.functions.text import MISSING_MARKERS
from farelake.plans.uploads import (
    archive_uploads,
    read_archived_uploads,
    reprocess_raw_archive,
    scan_gzip_csv_by_header,
    typed_records,
)
from farelake.quality.deliveries import audit_file_headers
from farelake.schema import (
    CLUSTER_KEYS,
    CODED_TRIP_TYPES,
    PICKUP,
    STORED_TRIP_TYPES,
    TRIP_COLUMNS,
)
from farelake.sources import dataset
from farelake.sources.uploads import parse_records, unpack_to_blocks
from farelake.streaming.ingest import stream_file_ingest
from tests.builders import (
    make_dataframe,
    gzipped,
    collect_rows,
    make_upload,
    collect_values,
)


def typed(text: str, data_type: str):
    if text in MISSING_MARKERS:
        return None
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        if len(text) == 19 and str(timestamp := datetime.fromisoformat(text)) == text:
            return timestamp
    elif re.fullmatch(r"[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)", text):
        return int(float(text)) if data_type == "bigint" else float(text)
    raise ValueError(text)


@dataclass
class Upload:
    file_id: int
    file_name: str
    source_month: str
    received_at: datetime
    file_bytes: bytes

    def lines(self) -> list[str]:
        try:
            return list(
                filter(
                    None, re.split("\r?\n", gzip.decompress(self.file_bytes).decode())
                )
            )
        except (OSError, EOFError, ValueError, zlib.error):
            return []

    def header(self) -> list[str]:
        return next(csv.reader([self.lines()[0].lower()]))

    def records(self, types=CODED_TRIP_TYPES) -> dict[int, dict | None]:
        """Return parsed records keyed by record number, with None for malformed records."""
        records = {}
        header = self.lines() and self.header()
        for record_no, line in enumerate(self.lines()[1:], start=1):
            try:
                pairs = list(
                    zip(header, next(csv.reader([line], strict=True)), strict=True)
                )
                fields = dict(reversed(pairs))
                records[record_no] = {
                    name: typed(fields.get(name, ""), types[name]) for name in types
                }
            except (ValueError, csv.Error):
                records[record_no] = None
        return records

    def month_trips(self) -> dict[int, dict]:
        return {
            record_no: record
            for record_no, record in self.records(STORED_TRIP_TYPES).items()
            if record and str(record[PICKUP])[:7] == self.source_month
        }


@pytest.fixture(scope="module")
def uploads(data_dir) -> list[Upload]:
    rows = (
        pq.read_table(f"{data_dir}/trip_files.parquet").sort_by("file_id").to_pylist()
    )
    return [Upload(**row) for row in rows]


def test_scan_maps_columns_by_file_header(spark, data_dir, uploads):
    assert collect_rows(scan_gzip_csv_by_header(spark, data_dir)) == [
        (file.file_id, record_no, *record.values())
        for file in uploads
        for record_no, record in file.records().items()
        if record
    ]


def test_unreadable_files_and_malformed_records_are_quarantined(
    spark, data_dir, uploads, tmp_path
):
    uploads_df = dataset.table(spark, data_dir, "trip_files")
    with typed_records(uploads_df, CODED_TRIP_TYPES, str(tmp_path)):
        files, records = (
            spark.read.parquet(f"{tmp_path}/{kind}") for kind in ("files", "records")
        )
    assert collect_values(files, "file_id") == [
        file.file_id for file in uploads if not file.lines()
    ]
    assert collect_rows(records, "file_id", "record_no") == [
        (file.file_id, record_no)
        for file in uploads
        for record_no, record in file.records().items()
        if not record
    ]


def test_header_audit_reports_every_file(spark, data_dir, uploads):
    expected, first_id_by_content = [], {}
    for file in uploads:
        row = (
            file.file_id,
            first_id_by_content.get(file.file_bytes),
            bool(file.lines()),
        )
        first_id_by_content.setdefault(file.file_bytes, file.file_id)
        if not file.lines():
            expected.append(row + (None,) * 5)
            continue
        names, records = dict.fromkeys(file.header()), list(file.records().values())
        positions = [TRIP_COLUMNS.index(name) for name in names if name in TRIP_COLUMNS]
        missing = sorted(TRIP_COLUMNS - names.keys())
        unknown = sorted(names.keys() - TRIP_COLUMNS)
        expected.append(
            (
                *row,
                len(records),
                records.count(None),
                missing,
                unknown,
                positions != sorted(positions),
            )
        )
    assert collect_rows(audit_file_headers(spark, data_dir)) == expected


def test_reprocessing_deduplicates_by_file_name_and_content(spark, data_dir, uploads):
    sorted_uploads = sorted(uploads, key=lambda file: (file.received_at, file.file_id))
    latest_by_name = {file.file_name: file for file in sorted_uploads if file.lines()}
    unique_uploads = {
        (file.file_bytes, file.source_month): file
        for file in reversed(uploads)
        if file in latest_by_name.values()
    }
    expected = [
        (
            file.file_id,
            record_no,
            file.source_month,
            *(trip | {key: trip[key] or 0 for key in CLUSTER_KEYS}).values(),
        )
        for file in unique_uploads.values()
        for record_no, trip in file.month_trips().items()
    ]
    assert collect_rows(reprocess_raw_archive(spark, data_dir)) == sorted(expected)


def test_streaming_ingest_deduplicates_by_content(spark, data_dir, uploads):
    trips_by_day = defaultdict(list)
    for file in {
        (file.file_bytes, file.source_month): file for file in uploads
    }.values():
        for trip in file.month_trips().values():
            trips_by_day[trip[PICKUP].date()].append(
                (file.file_id, trip["total_amount"] or 0)
            )
    assert collect_rows(stream_file_ingest(spark, data_dir)) == [
        (
            day,
            len(trips),
            len(dict(trips)),
            pytest.approx(sum(total for _, total in trips)),
        )
        for day, trips in sorted(trips_by_day.items())
    ]


@pytest.mark.parametrize("block_bytes", [1, 64])
def test_splitting_file_into_blocks_preserves_record_numbers(spark, block_bytes):
    text = "\r\n\nextra\r\n" + "".join(
        f"é{n}\r\n" + "\n" * (n % 3) for n in range(1, 201)
    )
    blocks = unpack_to_blocks(
        make_dataframe(spark, [make_upload(1, gzipped(text))], "trip_files"),
        block_bytes,
    )
    assert blocks.count() > 20
    assert collect_rows(parse_records(blocks), "record_no", "extra") == [
        (n, f"é{n}") for n in range(1, 201)
    ]


def test_quote_and_delimiter_parsing_matches_csv_module(spark):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product('a," ', repeat=size)
    ]
    expected = []
    for record_no, line in enumerate(lines, start=1):
        with suppress(csv.Error, ValueError):
            ((first, second),) = csv.reader([line], strict=True)
            expected.append((record_no, first, second))
    content = gzipped("\n".join(["extra,mta_tax", *lines]))
    records = parse_records(
        unpack_to_blocks(make_dataframe(spark, [make_upload(1, content)], "trip_files"))
    )
    valid_df = records.filter("broken_line IS NULL")
    assert collect_rows(valid_df, "record_no", "extra", "mta_tax") == expected


def test_long_quoted_field_is_not_truncated(spark):
    content = gzipped('extra,mta_tax\n"' + 'a,""' * 100_000 + '",1\n' + '"",' * 50_000)
    records = parse_records(
        unpack_to_blocks(make_dataframe(spark, [make_upload(1, content)], "trip_files"))
    )
    assert collect_rows(records.filter("broken_line IS NULL"), "extra") == [
        ('a,"' * 100_000,)
    ]


def test_archive_rerun_adds_only_new_uploads(spark, lake):
    initial_uploads = [make_upload(1, b"old", "a"), make_upload(2, b"", "A")]
    new_upload = make_upload(0, b"newer", "a", received="2021-03-01")
    archive_uploads(make_dataframe(spark, initial_uploads, "trip_files"), lake)
    manifest = archive_uploads(
        make_dataframe(spark, [*initial_uploads, new_upload], "trip_files"), lake
    )
    assert collect_rows(manifest.drop("sha256")) == [("A", 2, 0, 1), ("a", 0, 5, 2)]
    assert collect_rows(read_archived_uploads(lake)) == [new_upload, *initial_uploads]
