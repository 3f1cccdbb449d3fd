"""Tests comparing approximate aggregates and stratified samples with exact SQL results."""

import math
from collections import Counter

import pytest

from farelake.reports.estimates import (
    approx_distinct_routes,
    approx_fare_quantiles,
    sample_dashboard_extract,
)
from farelake.sources.duckdb_sql import HAS_ROUTE, TRIPS
from tests.builders import collect_rows
from tests.comparison import sql_rows


def test_approx_fare_quantiles_are_observed_fares_within_rank_tolerance(
    spark, any_data
):
    groups = sql_rows(
        f"""SELECT source_month, zone_id, list(fare_amount ORDER BY fare_amount) FROM {TRIPS}
        WHERE isfinite(fare_amount) GROUP BY 1, ROLLUP (2) ORDER BY 1, 2 NULLS FIRST""",
        any_data,
    )
    estimates = collect_rows(approx_fare_quantiles(spark, any_data))
    assert [row[:3] for row in estimates] == [
        (month, zone, len(fares)) for month, zone, fares in groups
    ]
    for row, (*_, fares) in zip(estimates, groups):
        size = len(fares)
        for probability, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            fares_within_tolerance = [
                fare
                for rank, fare in enumerate(fares, 1)
                if abs(rank - probability * size) <= size / 1000 + 1
            ]
            assert estimate in fares_within_tolerance


def test_approx_distinct_routes_are_within_five_percent(spark, any_data):
    exact_counts = sql_rows(
        f"""SELECT kind, date_trunc(kind, pickup_date)::DATE, count(*),
            count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM {TRIPS} WHERE {HAS_ROUTE})
        GROUP BY ALL ORDER BY ALL""",
        any_data,
    )
    assert collect_rows(approx_distinct_routes(spark, any_data)) == [
        (*period, pytest.approx(routes, rel=0.05, abs=3))
        for *period, routes in exact_counts
    ]


def test_dashboard_extract_samples_every_stratum_without_order_bias(spark, any_data):
    records = sql_rows(
        f"""SELECT record_id, pickup_date, coalesce(payment_type, 0) AS paid, count(*) OVER stratum,
            row_number() OVER (stratum ORDER BY record_id)
        FROM {TRIPS} WINDOW stratum AS (PARTITION BY pickup_date, paid)""",
        any_data,
    )
    records_by_id = {record_id: rest for record_id, *rest in records}
    sample = sample_dashboard_extract(spark, any_data).collect()
    assert len({row.record_id for row in sample}) == len(sample)
    assert Counter((row.pickup_date, row.payment_type) for row in sample) == {
        (day, payment): math.ceil(size / 100)
        for day, payment, size, _ in records_by_id.values()
    }
    relative_ranks = []
    for row in sample:
        *_, size, rank = records_by_id[row.record_id]
        assert row.sample_weight == size / math.ceil(size / 100)
        relative_ranks.append((rank - 0.5) / size)
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )
