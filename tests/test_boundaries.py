"""Boundary tests for report and audit jobs against hand-computed rows and column types."""

import math
from datetime import date

import pytest

from farelake.jobs import discover_jobs
from tests.builders import (
    make_csv_row,
    collect_rows,
    trip,
    collect_values,
    write_tables,
)

ZONES = [(2, "North", "Park", "Core"), (4, "N/A", "Outside", None)]


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a job on trips, checks its column types and collects its rows."""

    def run_job(job_name: str, trips: list[dict], expected_types: str) -> list[tuple]:
        data_dir = write_tables(tmp_path, trip_records=trips, zone_lookup=ZONES)
        result_df = discover_jobs()[job_name](spark, data_dir)
        assert [dtype for _, dtype in result_df.dtypes] == expected_types.split()
        return collect_rows(result_df)

    return run_job


def test_trip_plausibility_limits_are_inclusive(result_of):
    trips = [
        trip(
            0, minutes=360, trip_distance=200.0, total_amount=0.0, passenger_count=9.0
        ),
        trip(1, minutes=360 + 1 / 60),
        trip(2, minutes=0, passenger_count=math.nan),
        trip(3, trip_distance=200.01, total_amount=-0.01, passenger_count=1.5),
        trip(4, "2021-03-01 00:00", source_month="2021-02"),
    ]
    assert result_of("flag_implausible_trips", trips, "bigint string") == [
        (1, "bad_duration"),
        (2, "bad_duration"),
        (3, "bad_distance"),
        (3, "bad_passengers"),
        (3, "bad_total"),
        (4, "outside_month"),
    ]


def test_duration_percentiles_include_trip_of_exactly_six_hours(result_of):
    trips = [
        trip(n, minutes=minutes) for n, minutes in enumerate([0, 1, 2, 4, 360, 361])
    ]
    expected_types = "bigint bigint bigint double double"
    p90 = pytest.approx(240 + 0.7 * (21_600 - 240))
    assert result_of("route_duration_percentiles", trips, expected_types) == [
        (2, 3, 4, 180.0, p90)
    ]


def test_fare_exactly_three_iqrs_beyond_quartile_is_not_an_outlier(result_of):
    fares = [3.5, 4.0, 10.0, 10.0, 11.0, 11.0, 11.0, 12.0, 12.0, 12.0, 18.0, 18.5]
    trips = [trip(n, fare_amount=fare) for n, fare in enumerate(fares)]
    assert result_of(
        "route_fare_outliers", trips, "bigint bigint bigint double double double"
    ) == [
        (0, 2, 3, 3.5, 10.0, 12.0),
        (11, 2, 3, 18.5, 10.0, 12.0),
    ]


def test_fare_reconciliation_has_half_cent_tolerance(result_of):
    totals = [0.005, -0.005, 0.0051, -0.01, math.inf]
    trips = [
        trip(n, fare_amount=math.nan, total_amount=total)
        for n, total in enumerate(totals)
    ]
    assert result_of(
        "reconcile_fare_totals", trips, "bigint bigint double double double"
    ) == [
        (2, 1, 0.0051, 0.0, 0.01),
        (3, 1, -0.01, 0.0, -0.01),
    ]


def test_top_routes_break_ties_by_zone_and_are_limited_to_ten(result_of):
    trips = [
        trip(n, dolocationid=zone) for n, zone in enumerate([*range(12, 0, -1), 12])
    ]
    expected_types = "string string int bigint bigint bigint double"
    assert result_of("top_routes_per_borough", trips, expected_types) == [
        ("2021-02", "North", 1, 2, 12, 2, 20.0),
        *(("2021-02", "North", zone + 1, 2, zone, 1, 10.0) for zone in range(1, 10)),
    ]


def test_daily_summary_counts_trips_excluded_from_averages(result_of):
    trips = [
        trip(0, "2021-02-10 00:00", fare_amount=4.0),
        trip(
            1, "2021-02-10 23:59:59", fare_amount=0.0, total_amount=-2.5, payment_type=2
        ),
        trip(2, pulocationid=4, fare_amount=None, total_amount=math.nan),
        trip(
            3,
            pulocationid=None,
            fare_amount=math.inf,
            total_amount=None,
            trip_distance=4.0,
        ),
    ]
    expected_types = "date string bigint bigint double double double"
    assert result_of("daily_borough_summary", trips, expected_types) == [
        (date(2021, 2, 10), None, 2, 2, 0.0, None, 3.0),
        (date(2021, 2, 10), "North", 2, 1, 7.5, 4.0, 2.0),
    ]


def test_passenger_count_just_below_two_truncates_to_one_across_jobs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        trip_csv_rows=[make_csv_row(0, passenger_count="1.99999999999999999")],
        trip_records=[trip(1)],
        zone_lookup=ZONES,
    )
    for job_name in ("elt_borough_table", "borough_query_result"):
        assert collect_values(
            discover_jobs()[job_name](spark, data_dir), "passenger_count"
        ) == [1]
    drift_df = discover_jobs()["monthly_distribution_drift"](spark, data_dir)
    assert collect_values(drift_df, "distance") == [0] * 4
