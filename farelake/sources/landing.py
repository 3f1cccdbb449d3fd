"""Access the landing zone for source files and export source tables to it.

<root>/trips_csv/source_month=2021-01/*.csv.gz
<root>/trips_parquet/source_month=2021-02/*.parquet
<root>/weather/source_month=2021-01/...        one JSON document per file, at any depth
<root>/zones/*.csv
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake import files
from farelake.functions.clock import MONTH_PATTERN
from farelake.runtime import (
    run_concurrently,
    create_scratch_dir,
    session_settings,
    ensure_parallelism,
)
from farelake.sources import dataset
from farelake.sources.csv import csv_writer, read_trip_csv

TRIPS_CSV = "trips_csv"
TRIPS_PARQUET = "trips_parquet"
TRIP_SOURCES = (TRIPS_CSV, TRIPS_PARQUET)
WEATHER = "weather"
ZONES = "zones"

# Maps each source to the dataset table that holds its content.
_TABLES = {
    TRIPS_CSV: "trip_csv_rows",
    TRIPS_PARQUET: "trip_records",
    WEATHER: "weather_docs",
    ZONES: "zone_lookup",
}

# Keeping one writer open per month lets a task skip sorting its rows by month before the write.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def month_folder(source: str, month: str) -> str:
    """Return a source's month partition path, relative to the landing zone or a lake layer."""
    return f"{source}/source_month={month}"


@dataclass(frozen=True)
class Landing:
    """A landing directory. Set `multiline` to allow line breaks in quoted trip CSV fields."""

    spark: SparkSession
    root: str
    multiline: bool = False

    def path(self, folder: str) -> str:
        """Return the full path of a source or one of its month partitions."""
        return f"{self.root}/{folder}"

    def months(self, source: str) -> list[str]:
        """List the months for which a source has a partition directory."""
        names = files.list_visible_names(self.spark, self.path(source))
        matches = (
            re.fullmatch(f"source_month=({MONTH_PATTERN})", name) for name in names
        )
        return [match[1] for match in matches if match]

    def csv_records(self, folder: str = TRIPS_CSV) -> DataFrame:
        """Read trip CSV records as strings, from all files or a single month partition."""
        return read_trip_csv(self.spark, self.path(folder), multiline=self.multiline)

    def has_files(self, folder: str) -> bool:
        """Return whether the folder contains any visible entries."""
        return bool(files.list_visible_names(self.spark, self.path(folder)))


def export_landing(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str] = tuple(_TABLES),
    months: Sequence[str] = (),
    root: str | None = None,
) -> Landing:
    """Export source tables to a landing zone, unchanged and in their original file formats.

    If `months` is given, only those months are written, and each gets a directory even if it has
    no rows. `root` defaults to a scratch directory. String columns may contain line breaks, so the
    exported CSV may be multiline.
    """
    landing = Landing(
        spark, root or create_scratch_dir(spark, "landing"), multiline=True
    )

    def export_source(source: str) -> None:
        df = dataset.table(spark, data_dir, _TABLES[source])
        selected_months = () if source == ZONES else months
        if selected_months:
            df = df.filter(col("source_month").isin(*selected_months))
        _write_files(df, source, landing.path(source))
        for month in selected_months:
            files.make_dirs(spark, landing.path(month_folder(source, month)))

    with session_settings(spark, _CONCURRENT_WRITER_CONF):
        run_concurrently(spark, *(partial(export_source, source) for source in sources))
    return landing


def _write_files(df: DataFrame, source: str, path: str) -> None:
    if source == ZONES:
        csv_writer(df, compression="none").save(path)
    elif source == TRIPS_CSV:
        writer = csv_writer(ensure_parallelism(df)).option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer.partitionBy("source_month").save(path)
        if not files.list_visible_names(df.sparkSession, path):
            # Write a header-only file when the source has no records.
            csv_writer(df.drop("source_month")).mode("append").save(path)
    elif source == TRIPS_PARQUET:
        df.write.partitionBy("source_month").parquet(path)
    else:
        # Sort first, since one partition per document exceeds the concurrent writer limit.
        partition_cols = ("source_month", "doc_id")
        df.sortWithinPartitions(*partition_cols).write.partitionBy(
            *partition_cols
        ).text(path)
