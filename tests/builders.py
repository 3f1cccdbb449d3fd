"""Builders for small test inputs. All trips, zones, responses and corrupt files are synthetic."""

import gzip
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake.functions.clock import list_month_dates
from farelake.schema import (
    CSV_COLUMNS,
    DROPOFF,
    PICKUP,
    TRIP_TYPES,
    WEATHER_ARRAYS,
    to_ddl,
)
from farelake.sources.dataset import TABLE_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    record_id: int, pickup="2021-02-10 12:00", minutes: float = 10, **values
) -> dict:
    """Build a trip with `values` as overrides. `source_month` defaults to the pickup month."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    defaults = dict.fromkeys(TRIP_TYPES, 0.0) | {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start and start + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 2,
        "dolocationid": 3,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
    }
    return (
        {"record_id": record_id, "source_month": start and f"{start:%Y-%m}"}
        | defaults
        | values
    )


def make_csv_row(record_id: int, pickup="2021-01-15 12:00", **overrides) -> dict:
    """Build a default trip with its CSV fields as strings, then apply `overrides`."""
    record = trip(record_id, pickup)
    fields = {
        name: "" if record[name] is None else str(record[name]) for name in CSV_COLUMNS
    }
    return {"record_id": record_id, "source_month": "2021-01"} | fields | overrides


def change(
    change_id: int, record: dict, changed_at="2021-04-01", withdrawn=False
) -> dict:
    return record | {
        "change_id": change_id,
        "changed_at": at(changed_at),
        "withdrawn": withdrawn,
    }


def make_csv_text(
    rows: Iterable[dict], header: Iterable[str] = CSV_COLUMNS, newline="\n"
) -> str:
    """Format rows as CSV with a case-insensitive header. Fields are not quoted or escaped."""
    lines = [
        header,
        *([str(row.get(name.lower(), "x")) for name in header] for row in rows),
    ]
    return "".join(",".join(line) + newline for line in lines)


def gzipped(text: str | bytes) -> bytes:
    return gzip.compress(text.encode() if isinstance(text, str) else text, mtime=0)


def make_upload(
    file_id: int, content: bytes, name="", month="2021-01", received="2021-02-01"
) -> tuple:
    return file_id, name or f"{file_id}.csv.gz", month, at(received), content


def payload(*dates: str, value: float | None = 1.0, **overrides) -> str:
    """Build weather JSON with `value` for every metric and date; `overrides` replaces arrays."""
    daily = {"time": list(dates)} | dict.fromkeys(WEATHER_ARRAYS, [value] * len(dates))
    return json.dumps({"daily": daily | overrides})


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], table_name="trip_records"
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_TYPES[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, contents: Mapping[str, str | bytes | pa.Table]) -> str:
    for name, content in contents.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, pa.Table):
            pq.write_table(content, path)
        else:
            path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def list_data_files(path: str) -> set[str]:
    """Return relative paths of the Parquet files under `path`, skipping hidden top-level paths."""
    root = Path(path.removeprefix("file:"))
    relative_paths = (str(file.relative_to(root)) for file in root.rglob("*.parquet"))
    return {name for name in relative_paths if not name.startswith(("_", "."))}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def create_weather_mirror(folder: Path, responses_by_month: Mapping[str, str]) -> str:
    """Stub the weather API for full-month requests at 1.5 N, 2 W and return its file: URL."""
    for month, response in responses_by_month.items():
        start_date, *_, end_date = list_month_dates(month)
        query = (
            f"latitude=1.5&longitude=-2.0&start_date={start_date}&end_date={end_date}"
        )
        write_files(
            folder,
            {
                f"archive?{query}&daily={','.join(WEATHER_ARRAYS)}&timezone=Etc/GMT+5": response
            },
        )
    return f"{folder.as_uri()}/archive"


def write_landing_files(root: Path) -> str:
    """Write three months of raw files with no record IDs, mixed-case columns and schema drift."""

    def make_raw_table(*trips: dict) -> pa.Table:
        table = make_arrow_table("trip_records", trips).drop_columns(
            ["record_id", "source_month"]
        )
        table = table.set_column(0, "VendorID", table["vendorid"].cast(pa.int32()))
        return table.select(table.column_names[::-1])

    zones_csv = 'LocationID,Borough,Zone\n2,North,Park\n3,South,Dock\n5,"N/A",Outside\n'
    january_rows = [
        make_csv_row(0, "2021-01-01 00:00", total_amount="1"),
        make_csv_row(0, "2021-01-31 23:59:59", total_amount="2", pulocationid="5"),
        make_csv_row(0, "2021-02-01 00:00", total_amount="3"),
        make_csv_row(0, None, total_amount="4"),
        make_csv_row(0, total_amount="5", pulocationid=""),
        make_csv_row(0, total_amount="six"),
    ]
    return write_files(
        root,
        {
            "trips_csv/source_month=2021-01/trips.csv.gz": gzipped(
                make_csv_text(january_rows, [name.title() for name in CSV_COLUMNS])
            ),
            "trips_parquet/source_month=2021-02/trips.parquet": make_raw_table(
                trip(0, "2021-02-10", total_amount=7.0, airport_fee=1.25),
                trip(0, "2009-01-01"),
            ),
            "trips_parquet/source_month=2021-03/trips.parquet": make_raw_table(
                trip(0, "2021-03-14 02:30", total_amount=8.0)
            ),
            "weather/source_month=2021-01/busy.json": '{"error": true}',
            "weather/source_month=2021-01/city.json": payload("2021-01-01", value=1),
            "weather/source_month=2021-02/city.json": payload("2021-02-10", value=2),
            "weather/source_month=2021-03/city.json": payload("2021-03-14", value=3),
            "zones/zones.csv": zones_csv,
        },
    )
