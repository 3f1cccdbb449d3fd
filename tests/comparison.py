"""Helpers for comparing a job's result with a DuckDB query over the same tables."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "trip_records",
    "trip_csv_rows",
    "trip_files",
    "trip_corrections",
    "zone_lookup",
    "weather_docs",
    "weather_requests",
    "weather_responses",
)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert column names and rows match the query, ignoring row order and float rounding error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    with database(data_dir) as connection:
        connection.register("actual", actual)
        connection.execute(f"CREATE TABLE expected AS {query}")
        expected = connection.table("expected")
        assert actual.column_names == expected.columns
        assert actual.num_rows == len(expected)

        float_cols = [
            field.name for field in actual.schema if pa.types.is_floating(field.type)
        ]
        exact_cols = [name for name in actual.column_names if name not in float_cols]
        order = ", ".join(f'"{name}"' for name in exact_cols + float_cols)
        match_conditions = [
            f'a."{name}" IS NOT DISTINCT FROM e."{name}"' for name in exact_cols
        ] + [
            f"""(a."{name}" IS NOT DISTINCT FROM e."{name}" OR isfinite(e."{name}")
                AND abs(a."{name}" - e."{name}") <= 1e-9 * greatest(abs(e."{name}"), 1))"""
            for name in float_cols
        ]
        mismatches = connection.sql(f"""
            SELECT a::VARCHAR, e::VARCHAR
            FROM (FROM actual ORDER BY {order}) a POSITIONAL JOIN (FROM expected ORDER BY {order}) e
            WHERE ({" AND ".join(match_conditions)}) IS NOT TRUE LIMIT 2""").fetchall()
        assert not mismatches, mismatches


def physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sql_rows(query: str, data_dir: str) -> list[tuple]:
    with database(data_dir) as connection:
        return connection.sql(query).fetchall()
