"""The command line: one command per job that a scheduler would run."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from farelake.jobs import discover_jobs
from farelake.plans.chunked import load_csv
from farelake.plans.corrections import Corrections, merge_corrections
from farelake.plans.elt import (
    BOROUGH_TRIPS,
    BOROUGH_TRIPS_LAYOUT,
    BOROUGH_TRIPS_QUERY,
    load_and_transform,
)
from farelake.plans.ingest import land_trips
from farelake.plans.upkeep import compact
from farelake.plans.uploads import (
    archive_uploads,
    read_archived_uploads,
    reprocess_uploads,
)
from farelake.plans.warehouse import MODES, Warehouse
from farelake.plans.weather import land_weather
from farelake.quality.revisions import compare_layers
from farelake.schema import PICKUP, to_ddl
from farelake.sinks.database import CHUNK_ROWS, ChunkedTable, Database
from farelake.sinks.lake import Lake
from farelake.sinks.layout import Layout
from farelake.sources.dataset import TABLE_TYPES
from farelake.sources.landing import Landing, export_landing
from farelake.sources.parquet import read_trip_parquet
from farelake.sources.uploads import read_upload_folder
from farelake.sources.weather_service import HttpService
from farelake.streaming.changes import drop_repeats, track_corrections
from farelake.streaming.feeds import read_parquet_stream
from farelake.streaming.ingest import ingest_trips, ingest_uploads
from farelake.streaming.totals import track_boroughs, track_spells, track_zone_demand
from farelake.streaming.weather import join_weather

# Read from the environment, since a command line is visible to every user of the machine.
PASSWORD_ENV_VAR = "FARELAKE_DB_PASSWORD"

# Each streaming job, and the feeds that it reads.
_STREAMING_JOBS = {
    "trips": (ingest_trips, "trip_records"),
    "uploads": (ingest_uploads, "trip_files"),
    "distinct-trips": (drop_repeats, "trip_records"),
    "corrections": (track_corrections, "trip_corrections"),
    "trip-weather": (join_weather, "trip_records", "weather_docs"),
    "borough-totals": (track_boroughs, "trip_records"),
    "zone-demand": (track_zone_demand, "trip_records"),
    "zone-spells": (track_spells, "trip_records"),
}

Options = argparse.Namespace


def _create_lake(spark: SparkSession, options: Options) -> Lake:
    return Lake(spark, options.lake, options.database)


def _download(spark: SparkSession, options: Options) -> None:
    """Download the months' trip files that have not landed yet."""
    landed = land_trips(Landing(spark, options.landing), options.url, options.months)
    print(f"landed {landed.count()} files")


def _warehouse(spark: SparkSession, options: Options) -> None:
    """Load months of trips and weather into the warehouse."""
    landing = Landing(spark, options.landing, options.multiline)
    if options.weather_url:
        service = HttpService(options.weather_url)
        land_weather(landing, service, options.months, options.point, options.time_zone)
    for source in Warehouse(_create_lake(spark, options)).load(
        landing, options.months, options.mode
    ):
        print(
            f"{source.folder}: read {source.rows_read}, kept {source.rows_kept},"
            f" quarantined {source.quarantined}"
        )


def _elt(spark: SparkSession, options: Options) -> None:
    """Load raw trip and zone CSV, then build a table from them with a SQL file."""
    query = options.sql.read_text() if options.sql else BOROUGH_TRIPS_QUERY
    layout = (
        None
        if options.unpartitioned
        else Layout.by_day(options.by_day, *options.cluster_by)
    )
    landing = Landing(spark, options.landing, options.multiline)
    table = load_and_transform(
        landing, _create_lake(spark, options), query, options.target, layout
    )
    size = (
        f"{len(table.partitions())} days" if layout else f"{table.read().count()} rows"
    )
    print(f"{table.name}: {size}")


def _database(spark: SparkSession, options: Options) -> None:
    """Replace a table of a relational database with the trips of CSV files."""
    url = (
        options.url
        or f"jdbc:postgresql://{options.host}:{options.port}/{options.dbname}"
    )
    login = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    given = {key: value for key, value in login.items() if value}
    database = Database(spark, url, given, options.connections)
    target = ChunkedTable(database, options.table, options.chunk_rows)
    sent = load_csv(
        options.csv, target, options.quarantine, options.resume, options.multiline
    )
    print(f"{target.name}: sent {len(sent)} chunks")


def _uploads(spark: SparkSession, options: Options) -> None:
    """Archive the fleets' gzip CSV uploads, and rebuild their processed copy."""
    lake = _create_lake(spark, options)
    manifest = archive_uploads(read_upload_folder(spark, options.folder), lake)
    trips = reprocess_uploads(read_archived_uploads(lake), lake)
    print(f"{manifest.count()} file names, {trips.count()} trips")


def _correct(spark: SparkSession, options: Options) -> None:
    """Merge a feed of corrections into the warehouse's trip table."""
    corrections = Corrections(read_trip_parquet(spark, options.changes))
    days = merge_corrections(Warehouse(_create_lake(spark, options)).trips, corrections)
    print(f"rewrote {len(days)} days")


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files of the warehouse's trip table."""
    days = compact(Warehouse(_create_lake(spark, options)).trips)
    before, after = days.selectExpr("sum(files_before)", "sum(files_after)").first()
    print(f"{before or 0} files became {after or 0}")


def _verify(spark: SparkSession, options: Options) -> None:
    """Fail if any day of the warehouse's trip table differs from the processed layer."""
    days = (
        compare_layers(Warehouse(_create_lake(spark, options)))
        .filter("NOT identical")
        .collect()
    )
    for day, processed, stored, _ in sorted(days):
        print(f"{day}: {processed} trips processed, {stored} stored")
    if days:
        raise SystemExit(f"{len(days)} days differ")


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the Parquet files that land in one folder per delivered table."""
    job, *feeds = _STREAMING_JOBS[options.job]
    inputs = [
        read_parquet_stream(spark, f"{options.feeds}/{name}", to_ddl(TABLE_TYPES[name]))
        for name in feeds
    ]
    lake = _create_lake(spark, options)
    if job is track_boroughs:
        inputs.append(Warehouse(lake).zones.read())
    job(*inputs, lake, options.every).awaitTermination()


def _export(spark: SparkSession, options: Options) -> None:
    """Write a folder of delivered tables out as a landing folder of source files."""
    export_landing(spark, options.data, root=options.landing)


def _run(spark: SparkSession, options: Options) -> None:
    """Run an audit, report, model or other job on a folder of delivered tables."""
    result = discover_jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable,
        in_lake: bool = False,
        csv: bool = False,
        details: str | None = None,
    ) -> Callable:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(handler=handler)
        if in_lake:
            added.add_argument("--lake", required=True, help="root folder of the lake")
            added.add_argument(
                "--database", default="farelake", help="its catalog database"
            )
        if csv:
            spanning = "quoted CSV fields may hold line breaks"
            added.add_argument("--multiline", action="store_true", help=spanning)
        return added.add_argument

    option = command(_download)
    option("--landing", required=True, help="folder of source files")
    option("--months", required=True, nargs="+", metavar="YYYY-MM")
    option("--url", required=True, help="address of a month's file, with {month} in it")

    option = command(_warehouse, in_lake=True, csv=True)
    option("--landing", required=True, help="folder of source files")
    option("--months", required=True, nargs="+", metavar="YYYY-MM")
    option("--mode", choices=MODES, default="full")
    option("--weather-url", help="fetch weather that has not landed from this service")
    option("--point", nargs=2, type=float, metavar=("LATITUDE", "LONGITUDE"))
    option("--time-zone", default="UTC", help="the zone whose days the weather is for")

    option = command(_elt, in_lake=True, csv=True)
    option("--landing", required=True, help="folder of source files")
    option(
        "--sql",
        type=Path,
        help="a query over IDENTIFIER(:trips) and IDENTIFIER(:zones)",
    )
    option("--target", default=BOROUGH_TRIPS, help="the table that the query replaces")
    option(
        "--by-day",
        default=PICKUP,
        metavar="COLUMN",
        help="the time that it is partitioned by",
    )
    option(
        "--cluster-by",
        nargs="*",
        default=BOROUGH_TRIPS_LAYOUT.cluster_by,
        metavar="COLUMN",
    )
    option(
        "--unpartitioned",
        action="store_true",
        help="write it without days or clustering",
    )

    option = command(_database, csv=True)
    option("--csv", required=True, help="CSV file or folder, plain or gzip")
    option(
        "--quarantine",
        required=True,
        help="folder for records that don't fit the types",
    )
    option("--table", default="trips")
    option("--url", help="any JDBC URL, in place of PostgreSQL's host, port and name")
    option("--host", default="localhost")
    option("--port", type=int, default=5432)
    option("--dbname", default="trips")
    option("--user", help=f"the password is taken from ${PASSWORD_ENV_VAR}")
    option("--connections", type=int, default=Database.connections)
    option("--chunk-rows", type=int, default=CHUNK_ROWS)
    option("--resume", action="store_true", help="go on with a load that stopped")

    option = command(_uploads, in_lake=True)
    option("--folder", required=True, help="holds source_month=YYYY-MM/*.csv.gz")

    option = command(_correct, in_lake=True)
    option("--changes", required=True, help="Parquet shaped like trip_corrections")

    command(_compact, in_lake=True)
    command(_verify, in_lake=True)

    option = command(_stream, in_lake=True)
    option("job", choices=_STREAMING_JOBS)
    option(
        "--feeds", required=True, help="holds trip_records/, weather_docs/ and so on"
    )
    option("--every", help='such as "1 minute"; without it, catch up and stop')

    option = command(_export)
    option("--data", required=True, help="folder of delivered tables")
    option("--landing", required=True, help="a new folder")

    summaries = {
        name: job.__doc__.splitlines()[0]
        for name, job in sorted(discover_jobs().items())
    }
    listed = "".join(
        f"\n  {name}\n      {summary}" for name, summary in summaries.items()
    )
    option = command(_run, details=f"jobs:{listed}")
    option("job", choices=summaries, metavar="JOB", help="one of the jobs below")
    option("--data", required=True, help="folder of delivered tables")
    option(
        "--output",
        help="a new folder for the result as Parquet; without it, show some rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "weather_url", None) and not options.point:
        parser.error("--weather-url needs --point")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    options.handler(SparkSession.builder.appName("farelake").getOrCreate(), options)
