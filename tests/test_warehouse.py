"""End-to-end tests for warehouse loads. The source files and their defects are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from farelake.plans.elt import load_and_transform
from farelake.plans.ingest import process_trips
from farelake.plans.warehouse import Warehouse, append_and_reset_cycle
from farelake.schema import PICKUP
from farelake.sinks.lake import Lake
from farelake.sinks.layout import NULL_PARTITION
from farelake.sources.landing import TRIPS_CSV, TRIPS_PARQUET, Landing, export_landing
from tests.builders import (
    at,
    make_csv_row,
    make_csv_text,
    list_data_files,
    gzipped,
    write_landing_files,
    payload,
    collect_rows,
    trip,
    collect_values,
    write_files,
    write_tables,
)
from tests.comparison import physical_plan

FIRST_MONTHS = ["2021-01", "2021-02"]


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, write_landing_files(tmp_path / "landing"))


def test_refresh_builds_all_layers(spark, landing, tmp_path):
    warehouse = Warehouse(Lake(spark, str(tmp_path / "lake"), "every_layer"))
    sources = warehouse.load(landing, FIRST_MONTHS)

    counts = [
        (source.rows_read, source.rows_kept, source.quarantined) for source in sources
    ]
    assert counts == [(6, 3, 1), (2, 1, 0), (3, 3, 0), (2, 2, 1)]
    enriched_df = warehouse.enriched()
    columns = [
        "total_amount",
        "pulocationid",
        "pickup_borough",
        "temp_max",
        "airport_fee",
    ]
    assert collect_rows(enriched_df, *columns) == [
        (1.0, 2, "North", 1.0, None),
        (2.0, 5, None, None, None),
        (5.0, 0, None, None, None),
        (7.0, 2, "North", 2.0, 1.25),
    ]
    malformed_df = spark.read.parquet(warehouse.lake.quarantine("trips_csv"))
    assert collect_values(malformed_df, "reasons") == [{"total_amount": "six"}]
    for file in Path(landing.root).rglob("*.*"):
        raw_copy = tmp_path / "lake/raw" / file.relative_to(landing.root)
        if file.parent.name.endswith("2021-03"):
            assert not raw_copy.exists()
        else:
            assert raw_copy.read_bytes() == file.read_bytes()

    single_day_plan = physical_plan(
        enriched_df.filter("pickup_date = DATE '2021-02-10'")
    )
    assert (
        "SortMergeJoin" not in single_day_plan
        and "hashpartitioning" not in single_day_plan
    )
    assert "PartitionFilters: [isnotnull(pickup_date" in single_day_plan


def test_replacing_month_removes_appended_duplicates(spark, lake, landing):
    Warehouse(lake).load(landing, FIRST_MONTHS)
    # Use a different database name to simulate a new session with an empty catalog.
    warehouse = Warehouse(Lake(spark, lake.root, f"{lake.database}_later"))
    files_before = list_data_files(warehouse.trips.path)

    def collect_march_trips() -> list:
        return collect_rows(
            warehouse.enriched().filter("total_amount = 8"), PICKUP, "temp_max"
        )

    assert collect_march_trips() == []
    warehouse.load(landing, ["2021-03", "2021-03"], mode="append")
    assert collect_march_trips() == [(at("2021-03-14 02:30"), 3.0)] * 4
    warehouse.load(landing, ["2021-03"], mode="replace")
    assert collect_march_trips() == [(at("2021-03-14 02:30"), 3.0)]
    assert files_before < list_data_files(warehouse.trips.path)
    assert "SortMergeJoin" not in physical_plan(warehouse.enriched())


def test_load_cycle_processes_each_month_once_and_keeps_edge_cases(
    spark, tmp_path, monkeypatch
):
    processed_months = []

    def spy_process_trips(landing, lake, source, month):
        processed_months.append(month)
        return process_trips(landing, lake, source, month)

    monkeypatch.setattr("farelake.plans.warehouse.process_trips", spy_process_trips)
    tables_dir = write_tables(
        tmp_path,
        trip_csv_rows=[
            make_csv_row(1),
            make_csv_row(1),
            make_csv_row(2, pulocationid=""),
            make_csv_row(3, extra="x"),
        ],
        trip_records=[
            trip(4, None, source_month="2021-02"),
            trip(5, "2021-03-14", dolocationid=None),
            trip(6, "2021-03-15", source_month=None),
        ],
        zone_lookup=[(2, "North", "Park", None), (2, None, None, None)],
        weather_docs=[(1, "2021-03", payload("2021-03-14"))],
    )
    assert collect_rows(append_and_reset_cycle(spark, tables_dir)) == [
        (1, 3, 1, 0, 2, 5),
        (2, 4, 2, 1, 2, 7),
        (3, 5, 2, 2, 2, 13),
        (4, 3, 1, 0, 2, 5),
    ]
    assert sorted(processed_months) == [*FIRST_MONTHS, "2021-03"]


def test_source_is_reprocessed_unless_marked_unchanged(lake, landing):
    warehouse = Warehouse(lake)
    _, february_source, *_ = warehouse.load(landing, FIRST_MONTHS)
    updated_csv = gzipped(make_csv_text([make_csv_row(0, total_amount="9")]))
    write_files(
        Path(landing.root), {"trips_csv/source_month=2021-01/trips.csv.gz": updated_csv}
    )
    files_before = list_data_files(lake.processed(TRIPS_PARQUET))
    sources = warehouse.load(landing, FIRST_MONTHS, unchanged=[february_source])
    assert [(source.rows_read, source.rows_kept) for source in sources[:2]] == [
        (1, 1),
        (2, 1),
    ]
    assert collect_values(warehouse.enriched(), "total_amount") == [7.0, 9.0]
    assert list_data_files(lake.processed(TRIPS_PARQUET)) == files_before


@pytest.mark.parametrize("records", [0, 1])
def test_reports_row_counts_for_clean_or_empty_month(spark, lake, tmp_path, records):
    content = {
        "trips_csv/source_month=2021-01/a.csv": make_csv_text(
            [make_csv_row(0)] * records
        )
    }
    landing = Landing(spark, write_files(tmp_path, content))
    result = process_trips(landing, lake, "trips_csv", "2021-01")
    assert (result.rows_read, result.rows_kept, result.quarantined) == (
        records,
        records,
        0,
    )


def test_export_partitions_trips_by_month_without_sorting(
    spark, lake, tmp_path, monkeypatch
):
    probe_table = lake.qualified("probe")
    spark.sql(
        f"CREATE TABLE {probe_table} (id long, month long) USING parquet PARTITIONED BY (month)"
    )
    write_parquet = DataFrameWriter.parquet
    sort_flags = []

    def partitioned_write_has_sort() -> bool:
        plan = spark.sql(
            f"EXPLAIN INSERT INTO {probe_table} SELECT id, id % 3 FROM range(9)"
        )
        return "Sort [" in plan.first()[0]

    def spy_write_parquet(self, path):
        sort_flags.append(partitioned_write_has_sort())
        write_parquet(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    export_landing(
        spark, write_tables(tmp_path, trip_records=[trip(0)]), [TRIPS_PARQUET]
    )
    assert sort_flags == [False]
    assert partitioned_write_has_sort()


def test_export_preserves_all_rows_of_interleaved_months(spark, tmp_path):
    records = [
        make_csv_row(n, source_month=f"2021-{n % 12 + 1:02}") for n in range(240)
    ]
    landing = export_landing(
        spark, write_tables(tmp_path, trip_csv_rows=records), [TRIPS_CSV]
    )
    expected = [(record["record_id"], record["source_month"]) for record in records]
    assert collect_rows(landing.csv_records(), "record_id", "source_month") == expected


def test_missing_or_invalid_input_fails_before_writing_tables(lake, landing):
    warehouse = Warehouse(lake)
    with pytest.raises(FileNotFoundError, match="2021-04"):
        warehouse.load(landing, ["2021-03", "2021-04"])
    with pytest.raises(ValueError, match="mode"):
        warehouse.load(landing, FIRST_MONTHS, mode="merge")
    Path(landing.root, "zones/zones.csv").write_text(
        "LocationID,Borough,Zone\n2,North\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        warehouse.load(landing, ["2021-03"])
    assert not warehouse.trips.exists() and not warehouse.weather.exists()


def test_borough_table_keeps_out_of_month_trips_and_drops_unknown_boroughs(
    lake, landing
):
    for _ in range(2):
        table = load_and_transform(landing, lake)
    assert collect_rows(table.read(), "total_amount", "zone") == [
        (1.0, "Park"),
        (3.0, "Park"),
        (4.0, "Park"),
    ]
    assert table.partitions() == {"2021-01-01", "2021-02-01", NULL_PARTITION}
    assert "N/A" in collect_values(lake.table("raw_zones").read(), "borough")
    inferred_types = dict(lake.table("raw_trips").read().dtypes)
    assert (inferred_types["total_amount"], inferred_types["passenger_count"]) == (
        "bigint",
        "double",
    )


def test_time_range_query_on_enriched_view_prunes_trip_partitions(lake, landing):
    warehouse = Warehouse(lake)
    warehouse.load(landing, FIRST_MONTHS)
    trips = warehouse.enriched_between(at("2021-01-31 23:00"), at("2021-02-10"))
    assert collect_rows(trips, "total_amount", "dropoff_borough") == [(2.0, "South")]
    filters = [
        line for line in physical_plan(trips).splitlines() if "PartitionFilters" in line
    ]
    assert any(">= 2021-01-31" in line and "<= 2021-02-09" in line for line in filters)
