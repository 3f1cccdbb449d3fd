"""End-to-end tests that run each CLI command as a scheduler would, using synthetic files."""

import uuid

import pytest
from pyspark.errors import PythonException

from farelake.cli import main
from farelake.sinks.database import Database
from tests.builders import (
    make_arrow_table,
    change,
    write_landing_files,
    payload,
    collect_rows,
    trip,
    collect_values,
    create_weather_mirror,
    write_files,
    write_tables,
)


@pytest.fixture
def database() -> str:
    return f"lake_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path, database, capsys):
    """Return a CLI runner that expands LAKE to the lake and database options and returns stdout."""

    def run_command(command: str) -> str:
        main(
            command.replace(
                "LAKE", f"--lake {tmp_path}/lake --database {database}"
            ).split()
        )
        return capsys.readouterr().out

    return run_command


def test_warehouse_refreshes_by_default_and_supports_append_and_compaction(
    spark, run, tmp_path, database
):
    load_cmd = (
        f"warehouse LAKE --landing {write_landing_files(tmp_path / 'landing')} --months"
    )
    (tmp_path / "landing/weather/source_month=2021-03/city.json").unlink()
    url = create_weather_mirror(tmp_path, {"2021-03": payload("2021-03-14", value=30)})
    report = run(
        f"{load_cmd} 2021-01 2021-03 --weather-url {url} --point 1.5 -2 --time-zone Etc/GMT+5"
    )
    assert "trips_csv/source_month=2021-01: read 6, kept 3, quarantined 1" in report
    assert run("verify LAKE") == ""
    run(f"{load_cmd} 2021-03 --mode append")
    assert run("compact LAKE") == "5 files became 4\n"
    march_df = spark.table(f"{database}.trips_enriched").filter("total_amount = 8")
    assert collect_values(march_df, "temp_max") == [30.0] * 4
    with pytest.raises(SystemExit, match="1 days differ"):
        run("verify LAKE")
    run(f"{load_cmd} 2021-01")
    assert run("verify LAKE") == ""


def test_exported_tables_are_loaded_and_corrected(spark, run, tmp_path, database):
    data_dir = write_tables(
        tmp_path / "data",
        trip_records=[trip(1), trip(2, "2021-02-11")],
        weather_docs=[(1, "2021-02", payload("2021-02-10"))],
    )
    corrections = make_arrow_table(
        "trip_corrections", [change(9, trip(1, total_amount=5.0))]
    )
    run(f"export --data {data_dir} --landing {tmp_path}/landing")
    run(f"warehouse LAKE --landing {tmp_path}/landing --months 2021-02")
    changes_dir = write_files(tmp_path / "changes", {"feed.parquet": corrections})
    assert run(f"correct LAKE --changes {changes_dir}") == "rewrote 1 days\n"
    enriched_df = spark.table(f"{database}.trips_enriched")
    assert collect_rows(enriched_df, "record_id", "change_id", "total_amount") == [
        (1, 9, 5.0),
        (2, None, 10.0),
    ]


def test_download_skips_months_already_in_landing_zone(run, tmp_path):
    landing_dir = write_landing_files(tmp_path / "landing")
    write_files(
        tmp_path, {"site/2021-04.parquet": b"april", "site/2021-05.csv.gz": b"may"}
    )
    download_cmd = (
        f"download --landing {landing_dir} --url {tmp_path.as_uri()}/site/{{month}}"
    )
    assert run(f"{download_cmd}.parquet --months 2021-01 2021-04") == "landed 1 files\n"
    assert run(f"{download_cmd}.csv.gz --months 2021-04 2021-05") == "landed 1 files\n"
    for source, content in [("trips_parquet", b"april"), ("trips_csv", b"may")]:
        (file,) = tmp_path.glob(f"landing/{source}/source_month=2021-0[45]/*")
        assert file.read_bytes() == content
    with pytest.raises(PythonException, match="URLError"):
        run(f"{download_cmd}.parquet --months 2021-06")


def test_elt_runs_custom_sql_file(spark, run, tmp_path, database):
    (tmp_path / "cheap.sql").write_text(
        "SELECT * FROM IDENTIFIER(:trips) WHERE total_amount < 3"
    )
    run(
        f"elt LAKE --landing {write_landing_files(tmp_path / 'landing')} --sql {tmp_path}/cheap.sql"
    )
    assert collect_values(spark.table(f"{database}.borough_trips"), "total_amount") == [
        1,
        2,
    ]


def test_elt_builds_second_table_with_custom_partitioning_and_clustering(
    spark, run, tmp_path, database
):
    elt_cmd = f"elt LAKE --landing {write_landing_files(tmp_path / 'landing')}"
    query = (
        "SELECT tpep_dropoff_datetime AS arrival, total_amount FROM IDENTIFIER(:trips)"
    )
    write_files(tmp_path, {"q.sql": query})
    run(elt_cmd)
    layout_options = "--by-day arrival --cluster-by total_amount"
    run(f"{elt_cmd} --sql {tmp_path}/q.sql --target arrivals {layout_options}")
    assert spark.table(f"{database}.borough_trips").count() == 3
    partition_dates = collect_values(
        spark.table(f"{database}.arrivals"), "string(arrival_date)"
    )
    assert partition_dates == [
        None,
        "2021-01-01",
        "2021-01-15",
        "2021-02-01",
        "2021-02-01",
    ]


def test_database_load_can_be_resumed(spark, run, tmp_path):
    load_cmd = (
        f"database --csv {write_landing_files(tmp_path / 'landing')}/trips_csv --chunk-rows 2"
        f" --quarantine {tmp_path}/bad --url {Database.of_session(spark).url} --user clerk"
    )
    assert run(load_cmd) == "trips: sent 3 chunks\n"
    assert run(f"{load_cmd} --resume") == "trips: sent 0 chunks\n"


def test_uploads_are_archived_and_processed(run, tmp_path):
    uploads_dir = f"{write_landing_files(tmp_path / 'landing')}/trips_csv"
    assert run(f"uploads LAKE --folder {uploads_dir}") == "1 file names, 3 trips\n"


def test_stream_resumes_and_uses_warehouse_zone_lookup(spark, run, tmp_path, database):
    zones = make_arrow_table("zone_lookup", [(2, "North", "Park", None)])
    write_files(tmp_path, {"lake/tables/zones/all.parquet": zones})
    for batch_id in range(2):
        batch = make_arrow_table("trip_records", [trip(batch_id)])
        feeds_dir = write_files(
            tmp_path / "feeds", {f"trip_records/{batch_id}.parquet": batch}
        )
        run(f"stream borough-totals LAKE --feeds {feeds_dir}")
    assert collect_rows(
        spark.table(f"{database}.borough_totals"), "borough", "trips"
    ) == [("North", 2)]


def test_run_command_prints_or_writes_job_output(spark, run, tmp_path, data_dir):
    assert "rule_name" in run(f"run flag_implausible_trips --data {data_dir}")
    run(f"run detect_csv_types --data {data_dir} --output {tmp_path}/types")
    assert spark.read.parquet(f"{tmp_path}/types").count() == 18


@pytest.mark.parametrize(
    "line",
    [
        "run unknown --data x",
        "warehouse LAKE --landing x --months 2021-01 --weather-url x",
    ],
)
def test_rejects_invalid_options(run, line):
    with pytest.raises(SystemExit):
        run(line)
