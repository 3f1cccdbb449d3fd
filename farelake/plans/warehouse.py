"""Trip, zone and weather warehouse tables, and the enriched view that the dashboard reads."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake import files
from farelake.functions.clock import list_month_dates, in_month
from farelake.operators.conform import (
    picked_up_in_month,
    select_with_schema,
    union_by_name,
)
from farelake.operators.enrich import ENRICHMENT_TYPES, build_enrichment_query
from farelake.plans.ingest import (
    Processed,
    process_trips,
    process_weather,
    process_zones,
)
from farelake.plans.reads import trips_between
from farelake.runtime import run_concurrently
from farelake.schema import STORED_TRIP_TYPES
from farelake.sinks.lake import Lake
from farelake.sinks.layout import TRIP_LAYOUT, WEATHER_LAYOUT
from farelake.sinks.raw import copy_files
from farelake.sources.landing import (
    TRIP_SOURCES,
    WEATHER,
    ZONES,
    Landing,
    export_landing,
    month_folder,
)
from farelake.sources.parquet import read_trip_parquet

MODES = ("full", "append", "replace")
INITIAL_MONTHS = ("2021-01", "2021-02")
NEXT_MONTH = "2021-03"

ENRICHED_TYPES = {"record_id": "bigint"} | STORED_TRIP_TYPES | ENRICHMENT_TYPES

_LOADED_MARKER_PREFIX = "loaded-"

log = logging.getLogger(__name__)


class Warehouse:
    """Manages the warehouse tables and the enriched view in a lake.

    A full refresh, and each month of an append, archives and processes all its sources before
    writing to any table, so invalid input leaves the tables unchanged.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.spark = lake.spark
        self.trips = lake.table("trips", TRIP_LAYOUT)
        self.zones = lake.table(ZONES)
        self.weather = lake.table(WEATHER, WEATHER_LAYOUT)
        self.view = lake.qualified("trips_enriched")

    def load(
        self,
        landing: Landing,
        months: Sequence[str],
        mode: str = "full",
        unchanged: Sequence[Processed] = (),
    ) -> list[Processed]:
        """Load the given months and return the row counts for each source.

        - `full` rebuilds all three tables and the view. It is idempotent.
        - `append` adds the months' trips and weather. Rerunning it creates duplicates.
        - `replace` overwrites the months in place. It is idempotent.

        `unchanged` accepts results from previous loads of this lake whose landing files have not
        changed. Their trips are read from the processed layer instead of being reprocessed.
        """
        if mode not in MODES or not months:
            raise ValueError(
                f"Give at least one month, and a mode among {', '.join(MODES)}."
            )
        _require_landed(landing, months)
        if mode == "full":
            results = self._refresh(landing, sorted(set(months)), unchanged)
        else:
            replace = mode == "replace"
            results_by_month = (
                self._add_month(landing, month, replace, unchanged) for month in months
            )
            results = [
                result for month_results in results_by_month for result in month_results
            ]
        for result in results:
            log.info("Loaded %s", result)
        return results

    def append(self, trips: DataFrame, weather: DataFrame) -> None:
        """Append conformed trips and weather entries. Only trips may add new columns."""
        # Validate both batches before writing either, so a schema error can't cause a partial load.
        aligned_weather = self.weather.fitted(weather)
        aligned_trips = self.trips.fitted(trips, add_columns=True)
        run_concurrently(
            self.spark,
            lambda: self.trips.append(aligned_trips),
            lambda: self.weather.append(aligned_weather),
        )
        self.weather.measure()

    def replace_month(self, month: str, trips: DataFrame, weather: DataFrame) -> None:
        """Overwrite a month's partitions with conformed trips and weather entries.

        Days missing from the new data are cleared. Files for other months are not modified.
        """
        partition_dates = [day.isoformat() for day in list_month_dates(month)]
        month_weather = weather.filter(in_month(col("date"), lit(month)))
        run_concurrently(
            self.spark,
            lambda: self.trips.overwrite(
                trips.filter(picked_up_in_month(month)),
                partition_dates,
                add_columns=True,
            ),
            lambda: self.weather.overwrite(month_weather, partition_dates[:1]),
        )
        self.weather.measure()

    def publish(self) -> None:
        """Create or replace the view. It reflects later appends, including any new columns."""
        for table in (self.trips, self.zones, self.weather):
            table.require()
        self.weather.measure()
        query = build_enrichment_query(
            self.trips.name, self.zones.name, self.weather.name
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view} WITH SCHEMA EVOLUTION AS {query}"
        )

    def enriched(self) -> DataFrame:
        """Return the enriched view. Filters on `pickup_date` prune trip table partitions."""
        if not self.spark.catalog.tableExists(self.view):
            self.publish()
        return self.spark.table(self.view)

    def enriched_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return enriched trips picked up in [`start`, `end`), using partition pruning."""
        return trips_between(self.enriched(), start, end)

    def loaded_months(self) -> list[str]:
        """Return the months in the last full refresh, plus any whose load has started since."""
        markers = self.trips.done_steps()
        return [
            marker.removeprefix(_LOADED_MARKER_PREFIX)
            for marker in markers
            if marker.startswith(_LOADED_MARKER_PREFIX)
        ]

    def processed_trips(self) -> DataFrame:
        """Return processed-layer trips for the loaded months.

        The filter is needed because the layer retains months that a full refresh has dropped.
        """
        is_loaded = col("source_month").isin(self.loaded_months())
        paths = filter(
            partial(files.exists, self.spark), map(self.lake.processed, TRIP_SOURCES)
        )
        trip_dfs = [
            read_trip_parquet(self.spark, path).filter(is_loaded) for path in paths
        ]
        return union_by_name([self._no_trips(), *trip_dfs], fill_missing=True)

    def sizes(self) -> DataFrame:
        """Return one row with the table and view row counts and the number of pickup dates."""
        counts = {
            "trip_rows": self.trips.read().selectExpr("count(*)"),
            "trip_days": self.trips.read().selectExpr("count(DISTINCT pickup_date)"),
            "weather_rows": self.weather.read().selectExpr("count(*)"),
            "zone_rows": self.zones.read().selectExpr("count(*)"),
            "view_rows": self.enriched().selectExpr("count(*)"),
        }
        return self.spark.range(0, 1, 1, 1).select(
            *(count.scalar().alias(name) for name, count in counts.items())
        )

    def _refresh(
        self, landing: Landing, months: Sequence[str], unchanged: Sequence[Processed]
    ) -> list[Processed]:
        zones, weather, trip_batches, _ = run_concurrently(
            self.spark,
            lambda: process_zones(landing, self.lake),
            lambda: process_weather(landing, self.lake, months),
            lambda: self._process_trips(landing, months, unchanged),
            lambda: self._archive(landing, months, ZONES),
        )

        def load_trips() -> None:
            self.trips.replace(self._stacked(trip_batches))
            for month in months:
                self.trips.mark_done(_LOADED_MARKER_PREFIX + month)

        run_concurrently(
            self.spark,
            load_trips,
            lambda: self.zones.replace(zones.rows),
            lambda: self.weather.replace(weather.rows),
        )
        self.publish()
        return [*trip_batches, zones, weather]

    def _add_month(
        self,
        landing: Landing,
        month: str,
        replace: bool,
        unchanged: Sequence[Processed],
    ) -> list[Processed]:
        weather, trip_batches, _ = run_concurrently(
            self.spark,
            lambda: process_weather(landing, self.lake, [month]),
            lambda: self._process_trips(landing, [month], unchanged),
            lambda: self._archive(landing, [month]),
        )
        trips = self._stacked(trip_batches)
        self.trips.recover()
        self.trips.mark_done(_LOADED_MARKER_PREFIX + month)
        if replace:
            self.replace_month(month, trips, weather.rows)
        else:
            self.append(trips, weather.rows)
        return [*trip_batches, weather]

    def _process_trips(
        self, landing: Landing, months: Sequence[str], unchanged: Sequence[Processed]
    ) -> list[Processed]:
        unchanged_by_folder = {result.folder: result for result in unchanged}

        def get_or_process(source: str, month: str) -> Processed:
            previous_result = unchanged_by_folder.get(month_folder(source, month))
            return previous_result or process_trips(landing, self.lake, source, month)

        tasks = (
            partial(get_or_process, *batch_key)
            for batch_key in _list_trip_source_months(landing, months)
        )
        return run_concurrently(self.spark, *tasks)

    def _archive(
        self, landing: Landing, months: Sequence[str], *extra_folders: str
    ) -> None:
        batch_keys = [
            *_list_trip_source_months(landing, months),
            *((WEATHER, month) for month in months),
        ]
        folders = [
            *(month_folder(*batch_key) for batch_key in batch_keys),
            *extra_folders,
        ]
        manifest_path = self.lake.raw(f"manifests/{months[0]}_to_{months[-1]}")
        copy_files(self.spark, landing.root, folders, self.lake.raw(), manifest_path)

    def _stacked(self, trip_batches: Sequence[Processed]) -> DataFrame:
        trip_dfs = [batch.rows for batch in trip_batches] or [self._no_trips()]
        return union_by_name(trip_dfs, fill_missing=True)

    def _no_trips(self) -> DataFrame:
        return select_with_schema(self.spark.range(0), STORED_TRIP_TYPES)


def _list_trip_source_months(
    landing: Landing, months: Sequence[str]
) -> list[tuple[str, str]]:
    """Return the (source, month) pairs that have trip files, in the order of `months`."""
    candidates = ((source, month) for month in months for source in TRIP_SOURCES)
    return [
        batch_key
        for batch_key in candidates
        if landing.has_files(month_folder(*batch_key))
    ]


def _require_landed(landing: Landing, months: Sequence[str]) -> None:
    """Raise if a month lacks a trip or weather folder. An empty folder is valid and means no data."""
    for sources in (TRIP_SOURCES, [WEATHER]):
        landed_months = {
            month for source in sources for month in landing.months(source)
        }
        if missing := sorted(set(months) - landed_months):
            raise FileNotFoundError(
                f"{landing.root} has no {' or '.join(sources)} for {missing}."
            )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, months: Sequence[str] = INITIAL_MONTHS
) -> DataFrame:
    """Build the warehouse from CSV, Parquet, zone and weather files, and return its view."""
    warehouse = Warehouse(Lake.scratch(spark))
    warehouse.load(export_landing(spark, data_dir, months=months), months)
    return select_with_schema(warehouse.enriched(), ENRICHED_TYPES)


def warehouse_monthly_append(
    spark: SparkSession,
    data_dir: str,
    initial_months: Sequence[str] = INITIAL_MONTHS,
    month: str = NEXT_MONTH,
) -> DataFrame:
    """Append a month after an initial load, and return the view without recreating it."""
    landing = export_landing(spark, data_dir, months=[*initial_months, month])
    warehouse = Warehouse(Lake.scratch(spark))
    warehouse.load(landing, initial_months)
    warehouse.load(landing, [month], mode="append")
    return select_with_schema(warehouse.enriched(), ENRICHED_TYPES)


def append_and_reset_cycle(
    spark: SparkSession,
    data_dir: str,
    initial_months: Sequence[str] = INITIAL_MONTHS,
    month: str = NEXT_MONTH,
) -> DataFrame:
    """Refresh, append a month twice and refresh again, returning the row counts after each run.

    Shows that a repeated append duplicates the month's rows and that a full refresh removes them.
    """
    landing = export_landing(spark, data_dir, months=[*initial_months, month])
    warehouse = Warehouse(Lake.scratch(spark))
    history = warehouse.lake.table("run_history")
    runs = [
        (initial_months, "full"),
        ([month], "append"),
        ([month], "append"),
        (initial_months, "full"),
    ]
    # No new files arrive between runs, so each trip batch only needs to be processed once.
    processed = []
    for run_no, (months, mode) in enumerate(runs, start=1):
        processed += warehouse.load(landing, months, mode, unchanged=processed)
        history.append(warehouse.sizes().select(lit(run_no).alias("run_no"), "*"))
    return history.read()
