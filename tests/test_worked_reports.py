"""Test report jobs on small synthetic datasets against hand-computed rows and column types."""

import math
from datetime import date

import pytest

from farelake.jobs import discover_jobs
from tests.builders import at, make_csv_row, collect_rows, trip, write_tables

ZONES = [
    (2, "North", "Park", "Core"),
    (3, "South", "Runway", "Airport"),
    (4, "N/A", "Outside", None),
]


@pytest.fixture
def result_of(spark, tmp_path):
    """Provide a helper that runs a job, asserts its output column types and returns its rows."""

    def run_job(
        job_name: str, trips: list[dict], dtypes: str, **tables: list
    ) -> list[tuple]:
        tables = {"trip_records": trips, "zone_lookup": ZONES} | tables
        result_df = discover_jobs()[job_name](spark, write_tables(tmp_path, **tables))
        assert [dtype for _, dtype in result_df.dtypes] == dtypes.split()
        return collect_rows(result_df)

    return run_job


def test_back_to_back_trips_are_not_concurrent(result_of):
    trips = [
        trip(0, "2021-02-10 22:00", 60),
        trip(1, "2021-02-10 23:00", 90),
        trip(2, "2021-02-10 23:30", 30),
        trip(3, "2021-02-10 23:30", 361),
    ]
    assert result_of(
        "peak_concurrent_trips", trips, "date bigint timestamp_ntz double"
    ) == [
        (date(2021, 2, 10), 2, at("2021-02-10 23:30"), 2.5),
        (date(2021, 2, 11), 1, at("2021-02-11 00:00"), 0.5),
    ]


def test_next_pickup_is_strictly_after_dropoff_and_within_one_hour(result_of):
    next_trip_locations = {"pulocationid": 3, "dolocationid": None}
    trips = [
        trip(0, "2021-02-28 23:20"),
        trip(1, "2021-02-28 23:30", **next_trip_locations),
        trip(3, "2021-03-01 00:30", **next_trip_locations),
        trip(2, "2021-03-01 00:30", **next_trip_locations),
        trip(4, "2021-02-28 22:19:59"),
    ]
    assert result_of("wait_to_next_pickup", trips, "bigint bigint bigint double") == [
        (0, 3, 2, 3600.0),
        (4, 3, None, None),
    ]


def test_trips_exactly_five_minutes_apart_are_shareable_across_months(result_of):
    pickups = [
        "2021-02-28 23:57",
        "2021-02-28 23:57",
        "2021-03-01 00:02",
        "2021-03-01 00:07:01",
    ]
    trips = [*map(trip, range(4), pickups), trip(4, pickups[0], dolocationid=4)]
    assert result_of("shareable_trips", trips, "date bigint bigint bigint bigint") == [
        (date(2021, 2, 28), 2, 3, 2, 4),
        (date(2021, 3, 1), 2, 2, 1, 2),
    ]


def test_fare_reversals_match_originals_one_to_one_regardless_of_order(result_of):
    totals = [-7.5, 7.5, -7.5, 7.5, -7.5, 7.51, -math.inf]
    trips = [
        trip(i, vendorid=None, total_amount=total) for i, total in enumerate(totals)
    ]
    assert result_of("match_fare_reversals", trips, "bigint double bigint") == [
        (0, -7.5, 1),
        (2, -7.5, 3),
        (4, -7.5, None),
    ]


def test_cumulative_net_flow_resets_at_midnight(result_of):
    trips = [trip(0, "2021-02-28 22:00"), trip(1, "2021-02-28 23:50")]
    dtypes = "bigint timestamp_ntz bigint bigint bigint"
    assert result_of("zone_hourly_net_flow", trips, dtypes) == [
        (2, at("2021-02-28 22:00"), 1, 0, -1),
        (2, at("2021-02-28 23:00"), 1, 0, -2),
        (3, at("2021-02-28 22:00"), 0, 1, 1),
        (3, at("2021-03-01 00:00"), 0, 1, 1),
    ]


def test_rolling_mean_includes_days_without_trips(result_of):
    trips = list(map(trip, range(3), ["2021-02-01", "2021-02-01", "2021-02-08"]))
    assert result_of(
        "rolling_zone_demand", trips, "bigint date bigint double bigint"
    ) == [
        (2, date(2021, 2, 1), 2, 2.0, None),
        *(
            (2, date(2021, 2, day), 0, pytest.approx(2 / day), None)
            for day in range(2, 8)
        ),
        (2, date(2021, 2, 8), 1, pytest.approx(1 / 7), 2),
    ]


def test_growth_compares_daily_averages_of_consecutive_months_only(result_of):
    january_rows = [make_csv_row(0), make_csv_row(1, pulocationid="3")]
    trips = [trip(2), trip(3), trip(4, "2021-03-05", pulocationid=3)]
    dtypes = "bigint string bigint double int double"
    assert result_of(
        "zone_monthly_growth", trips, dtypes, trip_csv_rows=january_rows
    ) == [
        (2, "2021-01", 1, 1 / 31, 1, None),
        (2, "2021-02", 2, 2 / 28, 1, pytest.approx(31 / 14)),
        (3, "2021-01", 1, 1 / 31, 1, None),
        (3, "2021-03", 1, 1 / 31, 1, None),
    ]


def test_tip_rates_include_zero_tips_and_exclude_cash_payments(result_of):
    payments = [
        (10.0, 0.0),
        (8.0, 1.0),
        (8.0, 2.0),
        (14.0, 7.0),
        (0.0, 5.0),
        (10.0, -1.0),
    ]
    trips = [
        trip(i, fare_amount=fare, tip_amount=tip)
        for i, (fare, tip) in enumerate(payments)
    ]
    trips.append(trip(6, payment_type=2))
    dtypes = "bigint bigint double double double"
    assert result_of("zone_tip_rates", trips, dtypes) == [(2, 4, 0.75, 0.25, 0.1875)]


def test_late_arrival_thresholds_are_exclusive(result_of):
    trips = [
        trip(0, "2021-02-20 12:00", vendorid=None),
        trip(1, "2021-03-09 00:00", source_month="2021-02"),
        trip(2, "2021-02-20 11:00"),
        trip(3, "2021-02-19 12:00"),
        trip(4, "2021-02-13 11:59:59"),
    ]
    dtypes = "string bigint bigint bigint bigint bigint double"
    assert result_of("late_arrival_profile", trips, dtypes) == [
        ("2021-02", 0, 1, 0, 0, 0, 0.0),
        ("2021-02", 1, 3, 2, 1, 1, 604_801.0),
    ]


def test_speed_is_total_distance_over_total_time(result_of):
    trips = [
        trip(0, "2021-03-14 02:30", 15, trip_distance=1.0),
        trip(1, "2021-03-14 02:59:59", 45, trip_distance=11.0),
        trip(2, "2021-03-07 03:00", trip_distance=0.0),
    ]
    assert result_of("weekday_hour_demand", trips, "int int bigint double double") == [
        (7, 2, 2, 1.0, 12.0),
        (7, 3, 1, 0.5, None),
    ]


def test_unmatched_zones_and_unknown_boroughs_are_grouped_as_null(result_of):
    trips = [trip(i, dolocationid=zone) for i, zone in enumerate([3, 4, 99, None])]
    assert result_of(
        "borough_flow_matrix", trips, "string string bigint double double"
    ) == [
        ("North", None, 3, 30.0, 0.75),
        ("North", "South", 1, 10.0, 0.25),
    ]


def test_null_airport_fee_is_not_treated_as_zero(result_of):
    trips = [trip(1), trip(2, pulocationid=3, airport_fee=1.25)]
    tables = {"trip_csv_rows": [make_csv_row(0)], "zone_lookup": ZONES * 2}
    dtypes = "bigint string string bigint double bigint double"
    assert result_of("airport_trip_summary", trips, dtypes, **tables) == [
        (3, "from", "2021-02", 1, 10.0, 1, 1.25),
        (3, "to", "2021-01", 1, 10.0, 0, None),
        (3, "to", "2021-02", 2, 20.0, 2, 1.25),
    ]


def test_exactly_five_times_baseline_demand_is_not_a_spike(result_of):
    zones = [2] * 5 + [3] * 6
    trips = [trip(i, pulocationid=zone) for i, zone in enumerate(zones)]
    trips += [trip(20 + zone, "2021-02-11 12:59", pulocationid=zone) for zone in (2, 3)]
    assert result_of(
        "hourly_demand_spikes", trips, "bigint timestamp_ntz bigint double"
    ) == [(3, at("2021-02-10 12:00"), 6, 1.0)]


def test_zone_in_lookup_is_matched_even_without_a_borough(result_of):
    trips = [
        trip(0, "2021-02-03", pulocationid=None, dolocationid=None),
        trip(1, "2021-03-09", pulocationid=0, dolocationid=4),
    ]
    assert result_of(
        "unmatched_location_ids", trips, "string bigint bigint date date"
    ) == [
        ("dropoff", None, 1, date(2021, 2, 3), date(2021, 2, 3)),
        ("pickup", 0, 2, date(2021, 2, 3), date(2021, 3, 9)),
    ]


def test_cube_distinguishes_null_dimension_values_from_subtotals(result_of):
    trips = [
        trip(0, vendorid=None, passenger_count=1.9),
        trip(1, total_amount=math.nan),
    ]
    rows = result_of(
        "filter_key_cube", trips, "bigint bigint bigint bigint bigint double"
    )
    assert rows == [
        (vendor, zone, payment_type, passenger_count, *totals)
        for vendor, totals in ((None, (2, 10.0)), (0, (1, 10.0)), (1, (1, 0.0)))
        for zone in (None, 2)
        for payment_type in (None, 1)
        for passenger_count in (None, 1)
    ]
