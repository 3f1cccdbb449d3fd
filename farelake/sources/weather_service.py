"""Fetch daily metrics from a weather archive API, one request per location and date window.

A service takes requests (`request_id`, `query`) and returns one row per attempt: `response_id`,
`request_id`, `fetched_at`, `http_status` and `payload`.
"""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, url_encode, xxhash64

from farelake.schema import WEATHER_ARRAYS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Service = Callable[[DataFrame], DataFrame]

_ATTEMPT_COLUMNS = (
    "request_id bigint, fetched_at timestamp_ntz, http_status int, payload string"
)
_ATTEMPT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "payload": pa.string(),
    }
)
_TOO_MANY_REQUESTS = 429


def with_query(windows: DataFrame) -> DataFrame:
    """Add `query`: the URL query string for a window's location, dates, time zone and metrics."""
    query = format_string(
        "latitude=%s&longitude=%s&start_date=%s&end_date=%s&daily=%s&timezone=%s",
        "latitude",
        "longitude",
        col("start_date").cast("string"),
        col("end_date").cast("string"),
        lit(",".join(WEATHER_ARRAYS)),
        url_encode("time_zone"),
    )
    return windows.withColumn("query", query)


@dataclass(frozen=True)
class RecordedService:
    """Replays the recorded responses for each request."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return self.responses.join(requests, "request_id", "left_semi")


@dataclass(frozen=True)
class HttpService:
    """Fetches `<url>?<query>` on the executors, with at most `connections` concurrent requests.

    Timeouts, rate limiting and server errors are retried with exponential backoff.
    """

    url: str
    connections: int = 8
    attempts: int = 3
    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Return one row per attempt. Persist the result, or each action calls the API again."""
        return (
            requests.select("request_id", "query")
            .repartition(self.connections, "request_id")
            .mapInArrow(self.fetch, _ATTEMPT_COLUMNS)
            .withColumn("response_id", xxhash64("request_id", "fetched_at"))
        )

    def fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests sequentially, yielding one row per attempt."""
        for request in (request for batch in batches for request in batch.to_pylist()):
            for attempt in range(self.attempts):
                if attempt:
                    time.sleep(self.pause_seconds * 2 ** (attempt - 1))
                status, body = _get(
                    f"{self.url}?{request['query']}", self.timeout_seconds
                )
                response_row = (
                    request["request_id"],
                    datetime.now(UTC).replace(tzinfo=None),
                    status,
                    body,
                )
                yield pa.record_batch(
                    [[value] for value in response_row], _ATTEMPT_SCHEMA
                )
                if status is not None and status != _TOO_MANY_REQUESTS and status < 500:
                    break


def _get(url: str, timeout: float) -> tuple[int | None, str | None]:
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            # Responses from a local mirror (file: URL) have no status code.
            return response.status or 200, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None
