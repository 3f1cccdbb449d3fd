"""Tests for streaming jobs with late data and batches replayed after a missing checkpoint commit."""

import logging
import math
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake.operators.winners import not_stored
from farelake.plans.corrections import Corrections
from farelake.schema import FLAG, PICKUP, to_ddl
from farelake.sinks.lake import Lake
from farelake.sources.dataset import TABLE_TYPES
from farelake.streaming.changes import (
    drop_repeats,
    latest_corrections,
    passed_trips,
    track_corrections,
)
from farelake.streaming.feeds import read_parquet_stream
from farelake.streaming.ingest import (
    ingest_trips,
    ingest_uploads,
    streamed_trips,
    uploaded_trips,
)
from farelake.streaming.totals import (
    borough_totals,
    track_boroughs,
    track_spells,
    track_zone_demand,
    zone_spells,
    zone_windows,
)
from farelake.streaming.weather import join_weather, trip_weather
from tests.builders import (
    make_arrow_table,
    at,
    change,
    make_csv_row,
    make_csv_text,
    list_data_files,
    make_dataframe,
    gzipped,
    payload,
    collect_rows,
    trip,
    make_upload,
    collect_values,
    write_files,
)


class FileStreamSource:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder: Path, table: str):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), to_ddl(TABLE_TYPES[table])
        )

    def land(self, *rows) -> None:
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        write_files(self.folder, {name: make_arrow_table(self.table, rows)})


@pytest.fixture
def records(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "trip_records")


def run_with_batch_replay(lake, start_query) -> None:
    """Run a query, delete its last commit to simulate a crash, and restart to replay the batch."""
    start_query().awaitTermination()
    commits = Path(lake.root.removeprefix("file:")).glob("progress/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    query = start_query()
    query.awaitTermination()
    assert query.recentProgress[0].batchId == int(last_commit.name)


def test_ingest_appends_trips_exactly_once_and_logs_counts(lake, records, caplog):
    caplog.set_level(logging.INFO, "farelake")
    records.land(trip(1), trip(2, "2009-01-01", source_month="2021-02"))
    ingest_trips(records.stream, lake).awaitTermination()
    records.land(trip(3))
    run_with_batch_replay(lake, lambda: ingest_trips(records.stream, lake))
    assert collect_values(streamed_trips(lake).read(), "record_id") == [1, 3]
    assert "Batch 0: kept 1 of 2 records" in caplog.messages


def test_file_with_old_mtime_is_ingested_and_sorted_by_cluster_keys(lake, records):
    records.land(trip(0, "2021-02-01"))
    ingest_trips(records.stream, lake).awaitTermination()
    records.land(*(trip(n, pulocationid=n * 37 % 101) for n in range(1, 101)))
    os.utime(records.folder / "1.parquet", (1e9, 1e9))
    ingest_trips(records.stream, lake).awaitTermination()
    (file,) = Path(streamed_trips(lake).path.removeprefix("file:")).glob(
        "*/batch=1/*.parquet"
    )
    assert pq.read_table(file)["pulocationid"].to_pylist() == list(range(1, 101))


def test_query_with_trigger_interval_stays_active(lake, records):
    query = ingest_trips(records.stream, lake, every="100 milliseconds")
    try:
        query.processAllAvailable()
        make_dataframe(lake.spark, [trip(1)]).write.mode("append").parquet(
            str(records.folder)
        )
        query.processAllAvailable()
        assert query.isActive and collect_values(
            streamed_trips(lake).read(), "record_id"
        ) == [1]
    finally:
        query.stop()


def test_uploads_are_deduplicated_by_content_regardless_of_name(spark, lake, tmp_path):
    uploads = FileStreamSource(spark, tmp_path, "trip_files")
    first, second = (
        gzipped(make_csv_text([make_csv_row(0, extra=extra)])) for extra in "12"
    )
    uploads.land(make_upload(5, first, "a"))
    ingest_uploads(uploads.stream, lake).awaitTermination()
    uploads.land(
        make_upload(1, first, "b"),
        make_upload(2, second, "a"),
        make_upload(3, second, "c"),
    )
    run_with_batch_replay(lake, lambda: ingest_uploads(uploads.stream, lake))
    assert collect_rows(uploaded_trips(lake).read(), "file_id", "extra") == [
        (2, 2.0),
        (5, 1.0),
    ]


def test_late_trip_updates_hourly_totals(spark, lake, records):
    zones = make_dataframe(spark, [(2, "North", "Park", None)], "zone_lookup")
    records.land(
        trip(1, "2021-03-14 02:10"), trip(2, "2021-03-31 23:00", pulocationid=None)
    )
    track_boroughs(records.stream, zones, lake).awaitTermination()
    records.land(
        trip(3, "2021-03-14 02:50"), trip(4, "2021-03-31 23:59", pulocationid=9)
    )
    run_with_batch_replay(lake, lambda: track_boroughs(records.stream, zones, lake))
    assert collect_rows(borough_totals(lake).read().drop("month", "total_amount")) == [
        (at("2021-03-14 02:00"), "North", 2, 20.0),
        (at("2021-03-31 23:00"), None, 2, 20.0),
    ]


def test_totals_are_rounded_once_and_other_months_are_not_rewritten(
    spark, lake, records
):
    zones = make_dataframe(spark, [(2, "North", "Park", None)], "zone_lookup")
    totals = borough_totals(lake)
    records.land(trip(1, "2021-01-05"), trip(2, total_amount=0.004))
    track_boroughs(records.stream, zones, lake).awaitTermination()
    january_files = {
        name for name in list_data_files(totals.path) if "month=2021-01" in name
    }
    records.land(trip(3, total_amount=0.004))
    query = track_boroughs(records.stream, zones, lake)
    query.awaitTermination()
    assert collect_rows(totals.read(), "trips", "revenue") == [(1, 10.0), (2, 0.01)]
    assert january_files and january_files <= list_data_files(totals.path)
    assert not query.lastProgress["stateOperators"]


def test_trip_is_counted_in_four_sliding_windows(lake, records):
    for pickup in ("2021-03-14 03:00", "2021-03-14 02:59:59"):
        records.land(trip(1, pickup))
        track_zone_demand(records.stream, lake).awaitTermination()
    windows = collect_rows(
        zone_windows(lake).read(), "substr(string(window_start), 12, 5)", "trips"
    )
    assert windows == [
        ("02:00", 1),
        ("02:15", 2),
        ("02:30", 2),
        ("02:45", 2),
        ("03:00", 1),
    ]


def test_late_trip_merges_sessions_across_month_boundary(lake, records):
    records.land(
        trip(1, "2021-01-05"), trip(2, "2021-02-28 23:50"), trip(3, "2021-03-01 00:20")
    )
    track_spells(records.stream, lake).awaitTermination()
    assert zone_spells(lake).read().count() == 3
    records.land(trip(4, "2021-03-01 00:05"))
    run_with_batch_replay(lake, lambda: track_spells(records.stream, lake))
    assert collect_rows(zone_spells(lake).read(), "first", "last", "events") == [
        (at("2021-01-05"), at("2021-01-05"), 1),
        (at("2021-02-28 23:50"), at("2021-03-01 00:20"), 3),
    ]


def test_deduplication_treats_null_nan_and_zero_as_distinct(lake, records):
    records.land(trip(1, extra=None), trip(2, extra=math.nan), trip(3, extra=-0.0))
    drop_repeats(records.stream, lake).awaitTermination()
    records.land(
        *(
            trip(4 + n, extra=extra)
            for n, extra in enumerate([None, -math.nan, 0.0, 1.0, 1.0])
        )
    )
    run_with_batch_replay(lake, lambda: drop_repeats(records.stream, lake))
    assert collect_values(passed_trips(lake).read(), "string(extra)") == [
        None,
        "-0.0",
        "1.0",
        "NaN",
    ]


def test_deduplication_skips_lookup_for_new_partitions(lake, records, monkeypatch):
    compared_days = []

    def spy_not_stored(rows, stored, keys):
        compared_days.append(collect_values(rows, f"day({PICKUP})"))
        return not_stored(rows, stored, keys)

    monkeypatch.setattr("farelake.streaming.changes.not_stored", spy_not_stored)
    records.land(trip(1, "2021-02-02"))
    drop_repeats(records.stream, lake).awaitTermination()
    records.land(*(trip(1 + day, f"2021-02-0{day}") for day in (1, 2, 3)))
    drop_repeats(records.stream, lake).awaitTermination()
    assert compared_days == [[], [2]]
    assert collect_rows(passed_trips(lake).read(), f"day({PICKUP})", "batch") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_deduplicates_null_and_empty_values_in_new_and_existing_partitions(
    lake, records
):
    def make_trips(day: str) -> list[dict]:
        return [
            trip(1, day, vendorid=None, **{FLAG: flag}) for flag in (None, None, "")
        ]

    invalid_trips = [trip(2, None, source_month="2021-02"), trip(3, source_month=None)]
    late_trip = trip(1, "2021-02-01")
    for batch in (
        invalid_trips,
        make_trips("2021-02-01"),
        [],
        [*make_trips("2021-02-01"), *make_trips("2021-02-02"), late_trip],
    ):
        records.land(*batch)
        run_with_batch_replay(lake, lambda: drop_repeats(records.stream, lake))
    assert collect_rows(
        passed_trips(lake).read(), f"day({PICKUP})", "vendorid", FLAG
    ) == [
        (1, None, None),
        (1, None, ""),
        (1, 1, "N"),
        (2, None, None),
        (2, None, ""),
    ]


def test_only_newer_change_restores_withdrawn_trip(spark, lake, tmp_path):
    changes = FileStreamSource(spark, tmp_path, "trip_corrections")
    changes.land(*(change(n, trip(n), "2021-04-02", withdrawn=True) for n in (1, 2)))
    track_corrections(changes.stream, lake).awaitTermination()
    changes.land(change(3, trip(1), "2021-04-01"), change(4, trip(2), "2021-04-03"))
    run_with_batch_replay(lake, lambda: track_corrections(changes.stream, lake))
    latest_changes = collect_rows(
        latest_corrections(lake).read(), "record_id", "change_id", "withdrawn"
    )
    assert latest_changes == [(1, 1, True), (2, 4, False)]
    trips = make_dataframe(spark, [trip(1), trip(3)])
    corrected_df = Corrections(latest_corrections(lake).read()).applied_to(trips)
    assert corrected_df.columns == [*trips.columns, "change_id"]
    assert collect_values(corrected_df, "record_id") == [2, 3]


def test_weather_join_matches_regardless_of_arrival_order(
    spark, lake, records, tmp_path
):
    documents = FileStreamSource(spark, tmp_path, "weather_docs")

    def start_query():
        return join_weather(records.stream, documents.stream, lake)

    records.land(trip(1, "2021-02-01"), trip(2, "2021-02-02"))
    documents.land((10, "2021-02", payload("2021-02-03")))
    start_query().awaitTermination()
    assert collect_rows(trip_weather(lake).read(), "record_id", "doc_id") == [
        (1, None),
        (2, None),
    ]
    records.land(trip(3, "2021-02-03"))
    documents.land((11, "2021-02", payload("2021-02-01", "2021-02-01")))
    run_with_batch_replay(lake, start_query)
    joined_rows = collect_rows(trip_weather(lake).read(), "record_id", "doc_id")
    assert joined_rows == [(1, 11), (1, 11), (2, None), (3, 10)]


def test_single_change_rewrites_only_one_file(spark, lake, tmp_path):
    changes = FileStreamSource(spark, tmp_path, "trip_corrections")
    path = latest_corrections(lake).path
    changes.land(*(change(n, trip(n * 500_000)) for n in range(40)))
    track_corrections(changes.stream, lake).awaitTermination()
    files_before = list_data_files(path)
    changes.land(change(99, trip(19_500_000), "2021-04-02"))
    track_corrections(changes.stream, lake).awaitTermination()
    assert len(files_before) > 15 and len(files_before - list_data_files(path)) == 1


@pytest.fixture
def folding_in_pairs(monkeypatch):
    original_batches = Lake.batches
    monkeypatch.setattr(
        Lake, "batches", lambda *args: replace(original_batches(*args), fold_every=2)
    )


def test_compaction_limits_batch_directories_across_replays(
    lake, records, folding_in_pairs
):
    for n in range(9):
        records.land(trip(n, pulocationid=20 - n), trip(100 + n, f"2021-03-0{n + 1}"))
        run_with_batch_replay(lake, lambda: ingest_trips(records.stream, lake))
    assert collect_values(streamed_trips(lake).read(), "record_id") == [
        *range(9),
        *range(100, 109),
    ]
    partition_dir = Path(
        streamed_trips(lake).path.removeprefix("file:"), "pickup_date=2021-02-10"
    )
    assert sorted(folder.name for folder in partition_dir.iterdir()) == [
        "batch=0",
        "batch=8",
    ]
    (compacted_file,) = partition_dir.glob("batch=0/*.parquet")
    assert pq.read_table(compacted_file)["pulocationid"].to_pylist() == list(
        range(13, 21)
    )


def test_late_weather_joins_compacted_trips_once(
    spark, lake, records, tmp_path, folding_in_pairs
):
    documents = FileStreamSource(spark, tmp_path, "weather_docs")
    for n in range(3):
        records.land(trip(n))
        join_weather(records.stream, documents.stream, lake).awaitTermination()
    documents.land((10, "2021-02", payload("2021-02-10")))
    run_with_batch_replay(
        lake, lambda: join_weather(records.stream, documents.stream, lake)
    )
    assert collect_rows(trip_weather(lake).read(), "record_id", "doc_id") == [
        (0, 10),
        (1, 10),
        (2, 10),
    ]
