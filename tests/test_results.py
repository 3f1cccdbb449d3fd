"""Tests that report jobs scan the trips table once and prune unused columns."""

import re

import pytest

from farelake.jobs import discover_jobs
from farelake.schema import DROPOFF, PICKUP
from tests.comparison import physical_plan


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("borough_flow_matrix", {"pulocationid", "dolocationid", "total_amount"}),
        ("peak_concurrent_trips", {DROPOFF}),
        ("shareable_trips", {"pulocationid", "dolocationid"}),
    ],
)
def test_report_scans_trips_once_with_column_pruning(spark, data_dir, job, columns):
    plan = physical_plan(discover_jobs()[job](spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(source_month.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {"source_month", PICKUP, *columns}
