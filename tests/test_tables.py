"""Tests for table load modes, file layout, and recovery from interrupted writes."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from farelake import files
from farelake.operators.conform import conform_trips
from farelake.plans.corrections import (
    SUMMARY_LAYOUT,
    Corrections,
    merge_corrections,
    summarise,
    update_summary,
)
from farelake.plans.ingest import process_trip_months
from farelake.plans.reads import trips_between, trips_matching
from farelake.plans.upkeep import (
    backfill_out_of_month_records,
    audit_clustering,
    compact,
    load_months,
)
from farelake.runtime import session_settings
from farelake.schema import PICKUP
from farelake.sinks.layout import NULL_PARTITION, TRIP_LAYOUT, Layout
from farelake.sinks.tables import SchemaMismatch, Table
from tests.builders import (
    at,
    change,
    list_data_files,
    make_dataframe,
    collect_rows,
    trip,
    collect_values,
    write_files,
)
from tests.comparison import physical_plan

DAYS = ["2021-02-01", "2021-02-02", "2021-03-01"]


@pytest.fixture
def trips(spark):
    """Return trips with record IDs 0, 1 and 2, one for each date in DAYS."""
    return conform_trips(
        make_dataframe(spark, [trip(n, f"{day} 10:00") for n, day in enumerate(DAYS)])
    )


@pytest.fixture
def table(lake, trips) -> Table:
    trips_table = lake.table("trips", TRIP_LAYOUT)
    trips_table.replace(trips)
    return trips_table


def local(table: Table) -> Path:
    return Path(table.path.removeprefix("file:"))


def get_unchanged_days(table: Table, files_before: set[str]) -> list[str]:
    """Return the sorted partition dates of the files in `files_before` still in the table."""
    return sorted(
        name.split("/")[0].split("=")[1]
        for name in files_before & list_data_files(table.path)
    )


def test_replace_drops_old_rows_columns_and_partitions_in_dynamic_mode(
    spark, table, trips
):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.replace(
            trips.filter("record_id = 1").select(PICKUP, *TRIP_LAYOUT.cluster_by)
        )
    assert table.partitions() == {DAYS[1]} and len(list_data_files(table.path)) == 1
    assert "record_id" not in table.read().columns


def test_append_evolves_schema_without_rewrite_and_null_fills_missing_columns(
    table, trips
):
    files_before = list_data_files(table.path)
    table.append(
        trips.selectExpr("'new' AS note", PICKUP, "7L AS RECORD_ID").limit(1), True
    )
    assert files_before < list_data_files(table.path)
    assert collect_rows(table.read(), "record_id", "note", "total_amount")[2:] == [
        (2, None, 10.0),
        (7, "new", None),
    ]


def test_append_rejects_type_changes_and_unexpected_columns(table, trips):
    with pytest.raises(SchemaMismatch, match="no column note"):
        table.append(trips.withColumn("note", lit("new")))
    with pytest.raises(SchemaMismatch, match="extra as double, not int"):
        table.append(
            trips.withColumns({"note": lit("new"), "extra": lit(1)}), add_columns=True
        )
    assert table.read().count() == 3 and "note" not in table.read().columns


def test_reopened_table_has_evolved_schema(table, trips):
    table.append(trips.withColumn("note", lit("new")), add_columns=True)
    reopened = replace(table, name=f"{table.name}_reopened")
    assert reopened.read().dtypes == table.read().dtypes
    assert collect_rows(reopened.read()) == collect_rows(table.read())


def test_reading_missing_table_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError, match="Nothing has been loaded"):
        lake.table("absent").read()


def test_overwrite_deletes_listed_partitions_without_new_rows(spark, table, trips):
    table.append(conform_trips(make_dataframe(spark, [trip(9, None)])))
    table.overwrite(
        trips.filter("record_id = 0"), [*DAYS[:2], NULL_PARTITION, "2021-02-03"]
    )
    assert table.partitions() == {DAYS[0], DAYS[2]}
    assert collect_values(spark.read.parquet(table.path), "record_id") == [0, 2]


def test_skewed_partition_is_split_into_sorted_files_by_key_range(spark, lake):
    df = spark.range(900_000).selectExpr(
        "id",
        "if(id < 300000, 0, xxhash64(id)) AS key",
        "xxhash64(id, 'filler') AS filler",
        "DATE '2021-02-01' + int(if(id < 700000, 0, id % 20)) AS time",
    )
    skewed_table = lake.table("crowded", Layout("day", "time", ("key",)))
    skewed_table.replace(df)
    first_day_files = local(skewed_table).glob("day=2021-02-01/*.parquet")
    key_ranges = sorted(
        pq.read_table(file)["key"].to_pylist() for file in first_day_files
    )
    assert all(lower[-1] <= higher[0] for lower, higher in pairwise(key_ranges))
    assert sum(0 in keys for keys in key_ranges) > 1
    assert len(list_data_files(skewed_table.path)) < 20 + 8
    for name in list_data_files(skewed_table.path):
        keys = pq.read_table(local(skewed_table) / name)["key"].to_pylist()
        assert keys == sorted(keys)
    assert skewed_table.read().select("id").distinct().count() == 900_000


@pytest.mark.parametrize("task_rows", [50, 100, 150, 10_000])
def test_clustering_audit_finds_violations_regardless_of_block_size(lake, task_rows):
    unsorted_table = lake.table("untidy", Layout("day", "time", ("key",)))
    keys_by_file = {
        (DAYS[0], "a"): [1, 3, 2, 2, 5, 4, None, 6],
        (DAYS[0], "b"): [5, 7],
        (DAYS[0], "c"): [7, 7, 8],
        (DAYS[1], "a"): [0, 1, 2],
    }
    contents = {
        f"day={day}/{name}.parquet": pa.table(
            {"key": keys, "time": [at(day).date()] * len(keys)}
        )
        for (day, name), keys in keys_by_file.items()
    }
    write_files(local(unsorted_table), contents)
    audit_df = audit_clustering(unsorted_table, task_rows)
    assert collect_rows(
        audit_df, "string(day)", "trips", "out_of_order", "overlapping_files"
    ) == [
        (DAYS[0], 13, 3, 1),
        (DAYS[1], 3, 0, 0),
    ]


def test_clustering_audit_parallelism_scales_with_row_count(spark, lake):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    large_table = lake.table("large", Layout("day", "time", ("key",)))
    large_table.replace(
        spark.range(100 * num_tasks).selectExpr(
            "id AS key", "DATE '2021-02-01' AS time"
        )
    )
    assert len(list_data_files(large_table.path)) == 1
    audit_df = audit_clustering(large_table, task_rows=100)
    shuffles = [
        line
        for line in physical_plan(audit_df).splitlines()
        if "REPARTITION_BY_NUM" in line
    ]
    assert any(
        "hashpartitioning(block" in line and f", {num_tasks})" in line
        for line in shuffles
    )
    assert collect_rows(audit_df, "trips", "out_of_order", "overlapping_files") == [
        (100 * num_tasks, 0, 0)
    ]


def test_time_range_query_prunes_partitions(table):
    for file in local(table).glob(f"pickup_date={DAYS[2]}/*.parquet"):
        file.write_text("made-up damage, which fails any read of this day")
    until_midnight_df = trips_between(table.read(), at(f"{DAYS[0]} 10:00"), at(DAYS[2]))
    assert collect_values(until_midnight_df, "record_id") == [0, 1]
    until_pickup_df = trips_between(table.read(), at(DAYS[0]), at(f"{DAYS[1]} 10:00"))
    assert collect_values(until_pickup_df, "record_id") == [0]


def test_cluster_filters_are_pushed_down_unless_too_many_zones(spark, table):
    filtered_df = trips_matching(
        table, [1], spark.range(2, 4).toDF("locationid"), [1], 1
    )
    pushed_filters = next(
        line
        for line in physical_plan(filtered_df).splitlines()
        if "PushedFilters" in line
    )
    assert all(key in pushed_filters for key in TRIP_LAYOUT.cluster_by)
    assert filtered_df.count() == 3
    assert (
        trips_matching(table, zones=spark.range(5000).toDF("locationid")).count() == 3
    )
    assert (
        trips_matching(table, zones=spark.range(3, 5000).toDF("locationid")).count()
        == 0
    )


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    files_before = list_data_files(table.path)
    with pytest.raises(PySparkException):
        table.rewrite(DAYS, lambda df: df.filter("assert_true(record_id < 2) IS NULL"))
    table.recover()
    assert list_data_files(table.path) == files_before


@pytest.mark.parametrize("layout", [TRIP_LAYOUT, None], ids=["by day", "unpartitioned"])
def test_failed_replace_preserves_existing_rows(lake, trips, layout):
    table = lake.table("trips", layout)
    table.replace(trips)
    with pytest.raises(PySparkException):
        table.replace(table.read().filter("assert_true(record_id < 2) IS NULL"))
    assert collect_values(table.read(), "record_id") == [0, 1, 2]
    assert not any(local(table).glob("_staged/*"))


def test_rewrite_commits_by_moving_staged_files(table, monkeypatch):
    move_all = files.move_all
    staged_files = set()
    files_before = list_data_files(table.path)

    def spy_move_all(spark, source, target, paths):
        staged_files.update(list_data_files(source) if source.endswith("/new") else ())
        move_all(spark, source, target, paths)

    monkeypatch.setattr(files, "move_all", spy_move_all)
    table.rewrite(DAYS, lambda df: df)
    assert list_data_files(table.path) == staged_files and len(staged_files) == 3
    (backup_dir,) = local(table).glob("_replaced/*/old")
    assert list_data_files(str(backup_dir)) == files_before


@pytest.mark.parametrize(
    "moves", [1, 4], ids=["moving old days out", "moving new days in"]
)
def test_compaction_interrupted_during_swap_loses_no_data(
    table, trips, monkeypatch, moves
):
    move_all = files.move_all
    remaining_moves = iter(range(moves))

    def move_until_interrupted(spark, source, target, paths):
        for path in paths:
            if next(remaining_moves, None) is None:
                raise KeyboardInterrupt
            move_all(spark, source, target, [path])

    table.append(trips)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "move_all", move_until_interrupted)
        compact(table)
    compact(table)
    assert collect_values(table.read(), "record_id") == [0, 0, 1, 1, 2, 2]
    assert not any(local(table).glob("_staged/*"))
    table.append(trips)
    table.recover()
    assert table.read().count() == 9


def test_named_rewrite_step_is_idempotent(table):
    for _ in range(2):
        table.rewrite(DAYS[:1], lambda df: df.union(df), step="double")
    assert collect_values(table.read(), "record_id") == [0, 0, 1, 2]


def test_compaction_skips_already_compact_partitions(table, trips):
    table.append(trips.filter("record_id = 0"))
    files_before = list_data_files(table.path)
    assert collect_rows(compact(table)) == [
        (DAYS[0], 2, 1),
        (DAYS[1], 1, 1),
        (DAYS[2], 1, 1),
    ]
    assert get_unchanged_days(table, files_before) == DAYS[1:]


def test_compaction_splits_large_partition_by_key_range(spark, lake):
    large_table = lake.table("large", Layout("day", "time", ("key",)))
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS key", "DATE '2021-02-01' AS time"
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        large_table.replace(df)
    ((_, num_files_before, num_files_after),) = collect_rows(
        compact(large_table, target_bytes=50_000)
    )
    assert num_files_before == 20 and 1 < num_files_after < 6
    key_ranges = sorted(
        pq.read_table(local(large_table) / name)["key"].to_pylist()
        for name in list_data_files(large_table.path)
    )
    assert all(lower[-1] < higher[0] for lower, higher in pairwise(key_ranges))
    assert sum(key_ranges, []) == collect_values(df, "key")


def test_restarted_load_reloads_only_incomplete_months(lake, trips, monkeypatch):
    table = lake.table("trips", TRIP_LAYOUT)
    mark_done = Table.mark_done

    def interrupt_march_step(self, step):
        if step.endswith("2021-03"):
            raise KeyboardInterrupt
        mark_done(self, step)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "mark_done", interrupt_march_step)
        load_months(trips, table)
    files_before = list_data_files(table.path)
    assert load_months(trips, table) == ["2021-03"]
    assert load_months(trips, table) == []
    assert get_unchanged_days(table, files_before) == DAYS[:2]
    assert collect_values(table.read(), "record_id") == [0, 1, 2]


def test_backfill_of_out_of_month_records_is_idempotent(spark, table, trips):
    out_of_month_trips = [
        trip(n, pickup, source_month="2021-03")
        for n, pickup in [(3, DAYS[0]), (4, "2021-01-05"), (5, None)]
    ]
    files_before = list_data_files(table.path)
    for _ in range(2):
        backfill_out_of_month_records(
            trips.union(conform_trips(make_dataframe(spark, out_of_month_trips))), table
        )
    assert collect_values(table.read(), "record_id") == [0, 1, 2, 3]
    assert get_unchanged_days(table, files_before) == DAYS


def test_corrections_rewrite_only_affected_partitions_and_are_idempotent(
    spark, lake, table, trips
):
    summary = lake.table("summary", SUMMARY_LAYOUT)
    summary.replace(summarise(trips))
    files_before = list_data_files(table.path) | list_data_files(summary.path)
    date_change = change(1, trip(0, "2021-02-20", total_amount=4.0))
    withdrawal = change(2, trip(2), withdrawn=True)
    corrections = Corrections(
        make_dataframe(spark, [date_change, withdrawal], "trip_corrections")
    )
    for _ in range(2):
        update_summary(summary, table.read(), corrections)
        merge_corrections(table, corrections)
        assert collect_rows(
            table.read(), "record_id", "change_id", "day(pickup_date)"
        ) == [
            (0, 1, 20),
            (1, None, 2),
        ]
        assert collect_rows(summary.read(), "day(pickup_date)", "trips", "revenue") == [
            (2, 1, 10.0),
            (20, 1, 4.0),
        ]
    assert (
        get_unchanged_days(table, files_before)
        == get_unchanged_days(summary, files_before)
        == [DAYS[1]]
    )


def test_stale_changes_do_not_override_newer_updates_or_withdrawals(spark, table):
    newer = [
        change(3, trip(0, extra=3.0), "2021-04-09"),
        change(4, trip(1), "2021-04-09", True),
    ]
    older = [change(n, trip(n, extra=1.0), "2021-04-01") for n in range(3)]
    for changes in (newer, older):
        merge_corrections(
            table, Corrections(make_dataframe(spark, changes, "trip_corrections"))
        )
    assert collect_rows(table.read(), "record_id", "change_id", "extra") == [
        (0, 3, 3.0),
        (2, 2, 1.0),
    ]


def test_merge_preserves_added_columns_missing_from_change_feed(spark, lake, trips):
    table = lake.table("noted", TRIP_LAYOUT)
    table.replace(trips.selectExpr("*", "'old' AS note", "'old' AS tag"))
    changes_df = make_dataframe(
        spark, [change(1, trip(0, extra=1.0))], "trip_corrections"
    )
    merge_corrections(table, Corrections(changes_df.selectExpr("*", "'new' AS tag")))
    corrected_df = table.read().filter("record_id = 0")
    assert collect_rows(corrected_df, "extra", "note", "tag") == [(1.0, "old", "new")]


def test_processing_overwrites_only_input_months(spark, lake, trips):
    process_trip_months(trips, lake)
    out_of_month_df = make_dataframe(
        spark, [trip(7, "2009-01-01", source_month="2021-02")]
    )
    assert collect_values(process_trip_months(out_of_month_df, lake), "record_id") == [
        2
    ]
