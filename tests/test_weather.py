"""Tests for weather validation, fetching, and the point weather table, using mock responses."""

import io
import json
from contextlib import suppress
from datetime import date
from types import NoneType
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow as pa
import pytest

from farelake.plans.weather import (
    POINT_WEATHER_LAYOUT,
    fetch_weather,
    land_weather,
    upsert_responses,
)
from farelake.schema import WEATHER_ARRAYS
from farelake.sources import weather_service
from farelake.sources.landing import Landing
from farelake.sources.weather import validate_documents, read_documents
from farelake.sources.weather_service import HttpService
from tests.awkward import VALID_PAYLOAD, PAYLOAD_VERDICTS
from tests.builders import (
    at,
    make_dataframe,
    payload,
    collect_rows,
    collect_values,
    create_weather_mirror,
)


def test_validation_returns_expected_verdict_for_each_payload(spark):
    expected = PAYLOAD_VERDICTS | {
        VALID_PAYLOAD.replace("1.0", "NaN"): "not_json",
        VALID_PAYLOAD.replace("]}", "],}"): "not_json",
        f'{VALID_PAYLOAD},{{"seal": 0}}]': "not_json",
        f'{{"twice": 1, "twice": 2, "seal": "text", {VALID_PAYLOAD[1:]}': "valid",
        VALID_PAYLOAD.replace(
            '"time"', '"x": 1, "x": {"y": 1, "y": 2}, "time"'
        ): "valid",
        json.dumps(
            {"daily": json.dumps(json.loads(VALID_PAYLOAD)["daily"])}
        ): "no_daily",
    }
    validated_df = validate_documents(
        spark.createDataFrame([(text,) for text in expected], ["payload"])
    )
    assert dict(collect_rows(validated_df, "payload", "verdict")) == expected


def reference_verdict(text: str) -> str:
    try:
        # Python's parser accepts NaN and Infinity, which are not valid JSON; `int` rejects them.
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    if not isinstance(daily := document.get("daily"), dict):
        return "no_daily"
    days, *metrics = arrays = [daily.get(name) for name in ("time", *WEATHER_ARRAYS)]
    if not all(isinstance(array, list) for array in arrays):
        return "missing_array"
    if len(set(map(len, arrays))) > 1:
        return "ragged"
    with suppress(ValueError, TypeError):
        has_valid_metrics = all(
            type(value) in (int, float, NoneType) for value in sum(metrics, [])
        )
        if has_valid_metrics and all(
            str(date.fromisoformat(day)) == day for day in days
        ):
            return "valid"
    return "bad_value"


def test_validation_of_mutated_payloads_matches_reference_parser(spark):
    original = f'{{"units": {{"a": ["b", -1e3]}}, {VALID_PAYLOAD[1:]}'
    edits = ["", *'{}[],:"\\ \t\0\f-+.0e/', "null", "true", "NaN", "\ufeff", "\u00a0"]
    mutated_payloads = {
        original[:offset] + edit + original[offset + num_removed :]
        for offset in range(len(original) + 1)
        for edit in edits
        for num_removed in (0, 1, 3)
    }
    validated_df = validate_documents(
        spark.createDataFrame(pa.table({"payload": sorted(mutated_payloads)}))
    )
    verdicts = collect_rows(validated_df, "payload", "verdict")
    assert len(verdicts) == len(mutated_payloads)
    assert [
        (text, verdict)
        for text, verdict in verdicts
        if verdict != reference_verdict(text)
    ] == []


def test_fetch_stores_raw_responses_and_quarantines_failures(spark, lake, tmp_path):
    url = create_weather_mirror(
        tmp_path, {"2021-02": VALID_PAYLOAD, "2021-03": '{"error": true}'}
    )
    requests = [
        (
            month,
            1.5,
            -2.0,
            date(2021, month, 1),
            date(2021, month, last_day),
            "Etc/GMT+5",
        )
        for month, last_day in [(2, 28), (3, 31), (4, 30)]
    ]
    service = HttpService(url, connections=2, pause_seconds=0)
    daily_df = fetch_weather(
        make_dataframe(spark, requests, "weather_requests"), service, lake, "spring"
    )
    assert collect_rows(daily_df, "request_id", "date") == [
        (2, at("2021-02-01")),
        (2, at("2021-02-02")),
    ]
    folder = "weather_windows/spring"
    assert collect_values(spark.read.parquet(lake.raw(folder)), "payload") == [
        VALID_PAYLOAD
    ]
    assert collect_values(
        spark.read.parquet(lake.quarantine(folder)), "request_id"
    ) == [3, 4]


@pytest.mark.parametrize(
    ("answers", "attempts"),
    [([None, 429, 503, 200, 200], 4), ([404, 200], 1), ([500] * 9, 5)],
)
def test_retries_only_transient_failures(monkeypatch, answers, attempts):
    statuses = iter(answers)

    def fake_urlopen(url, timeout):
        if (status := next(statuses)) is None:
            raise TimeoutError(timeout)
        if status != 200:
            raise HTTPError(url, status, "refused", {}, io.BytesIO(b"refused"))
        return addinfourl(io.BytesIO(b"{}"), {}, url, status)

    monkeypatch.setattr(weather_service, "urlopen", fake_urlopen)
    requests = pa.record_batch({"request_id": [1], "query": ["q"]})
    service = HttpService("https://weather.invalid", attempts=5, pause_seconds=0)
    responses = pa.Table.from_batches(service.fetch([requests]))
    assert responses["http_status"].to_pylist() == answers[:attempts]


def test_land_weather_writes_all_months_or_none(spark, tmp_path):
    service = HttpService(
        create_weather_mirror(tmp_path, {"2021-02": VALID_PAYLOAD}), attempts=1
    )
    landing = Landing(spark, str(tmp_path / "landing"))
    with pytest.raises(RuntimeError, match="2021-03"):
        land_weather(landing, service, ["2021-02", "2021-03"], (1.5, -2.0), "Etc/GMT+5")
    assert landing.months("weather") == []
    for _ in range(2):
        land_weather(landing, service, ["2021-02"], (1.5, -2.0), "Etc/GMT+5")
    assert landing.months("weather") == ["2021-02"]
    documents_df = read_documents(spark, landing.path("weather"))
    assert collect_values(documents_df, "payload") == [f"{VALID_PAYLOAD}\n"]


def test_upsert_keeps_newer_response_over_stale_or_duplicate_ones(spark, lake):
    request = (1, 1.0, 2.0, date(2021, 2, 1), date(2021, 2, 2), "UTC")
    newer = (1, 1, at("2021-04-02"), 200, payload("2021-02-01", value=None))
    older = (2, 1, at("2021-04-01"), 200, payload("2021-02-01", "2021-03-01", value=5))
    table = lake.table("points", POINT_WEATHER_LAYOUT)
    for response in (newer, older, older):
        responses_df = make_dataframe(spark, [response], "weather_responses")
        upsert_responses(
            table, responses_df, make_dataframe(spark, [request], "weather_requests")
        )
    assert collect_rows(table.read(), "month(date)", "response_id", "temp_max") == [
        (2, 1, None),
        (3, 2, 5.0),
    ]
