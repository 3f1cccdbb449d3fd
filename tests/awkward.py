"""Edge-case rows for every rule, which the tests append to the sample tables.

All data is synthetic, including the corrupted CSV, JSON and gzip content.
"""

import math
import random
from datetime import date, timedelta

from farelake.schema import CSV_COLUMNS, DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_TYPES
from tests.builders import (
    at,
    change,
    make_csv_row,
    make_csv_text,
    gzipped,
    payload,
    trip,
    make_upload,
)

VALID_PAYLOAD = payload("2021-02-01", "2021-02-02")

# Maps each payload to its expected validation result.
PAYLOAD_VERDICTS = {
    VALID_PAYLOAD: "valid",
    f"\n  {VALID_PAYLOAD}\r\n": "valid",
    payload(): "valid",
    payload("2021-03-14", "2021-03-14", value=None): "valid",
    payload(
        "2021-02-03", "2021-02-03", precipitation_sum=[-3, 1.5e-7], other=["x"]
    ): "valid",
    payload("2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31", value=10): "valid",
    "": "not_json",
    "null": "not_json",
    "<html>busy</html>": "not_json",
    VALID_PAYLOAD[:-1]: "not_json",
    f"{VALID_PAYLOAD} and more": "not_json",
    f"{VALID_PAYLOAD}]": "not_json",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "not_json",
    f"[{VALID_PAYLOAD}]": "not_json",
    VALID_PAYLOAD.replace('"', "'"): "not_json",
    "{}": "no_daily",
    '{"daily": null}': "no_daily",
    '{"daily": []}': "no_daily",
    '{"daily": "{}"}': "no_daily",
    VALID_PAYLOAD.replace("daily", "Daily"): "no_daily",
    '{"daily": {}}': "missing_array",
    VALID_PAYLOAD.replace("time", "Time"): "missing_array",
    payload("2021-02-01", precipitation_sum="[1]"): "missing_array",
    payload("2021-02-01", precipitation_sum=None): "missing_array",
    payload("2021-02-01", precipitation_sum=[]): "ragged",
    payload("soon", precipitation_sum=["wet", {}]): "ragged",
    payload("2021-02-30"): "bad_value",
    payload("2021-2-01"): "bad_value",
    payload("2021-02-01T00:00"): "bad_value",
    payload("2021-02-01\n"): "bad_value",
    payload("0000-01-01"): "bad_value",
    payload("x", time=[None]): "bad_value",
    payload("x", time=[20210201]): "bad_value",
    payload("x", time=[["2021-02-01"]]): "bad_value",
    payload("2021-02-01", precipitation_sum=["1.5"]): "bad_value",
    payload("2021-02-01", precipitation_sum=[True]): "bad_value",
    payload("2021-02-01", precipitation_sum=[[1]]): "bad_value",
    payload("2021-02-01", "2021-02-02", precipitation_sum=[1, "wet"]): "bad_value",
}

_NUMBER_TEXTS = (
    *(
        "1.",
        ".5",
        "-.5",
        "+3",
        "-1.9",
        "1.0",
        "007",
        "9" * 15,
        "NaN",
        "1.#IND",
        "",
        None,
    ),
    *(
        ".",
        "-",
        " 1",
        "1 ",
        "1\n",
        "1e3",
        "0x1",
        "1d",
        "Infinity",
        "１",
        "12,50",
        "9" * 16,
    ),
)
_TIME_TEXTS = (
    *(
        "2021-01-01 00:00:00",
        "2021-01-31 23:59:59",
        "2021-02-01 00:00:00",
        "2021-03-14 02:30:00",
    ),
    *(
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
        "2021-11-07 05:30:00",
    ),
    *(
        "1970-01-01 00:00:00",
        "NULL",
        None,
        "2021-02-29 10:00:00",
        "2021-01-15 24:00:00",
    ),
    *(
        "2021-01-15 10:00:60",
        "2021-01-15T10:00:00",
        "2021-01-15",
        "0000-01-15 10:00:00",
    ),
)
_FLAG_TEXTS = (
    'Y, "again"',
    " Y ",
    "two\nlines",
    "a\r\nb",
    "\\",
    '"',
    "#",
    "nan",
    "é" * 5000,
)
_DOUBLES = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.9, 200.0, 200.5)


def _trips() -> list[dict]:
    trips = [trip(0, source_month=month) for month in ("2021-2", "", "9999-12")]
    trips.append(trip(0, None, source_month="2021-02"))
    for name, dtype in TRIP_TYPES.items():
        values = _DOUBLES if dtype == "double" else [None]
        trips += [trip(0) | {name: value} for value in values for _copy in range(2)]
    trips += [trip(0, passenger_count=count) for count in (2.0**63, -1e300, 9.0, 10.0)]
    for pickup in (
        "02-01 00:00",
        "02-28 23:59:59.999999",
        "03-01 00:00",
        "03-14 02:30",
        "04-01",
    ):
        for month in ("2021-02", "2021-03"):
            trips.append(trip(0, f"2021-{pickup}", source_month=month))
    trips += [
        trip(0, "2021-03-31 18:00", minutes)
        for minutes in (-1, 0, 0.001, 360, 360.0001)
    ]
    trips += [
        trip(0, pickup)
        for pickup in ("2021-02-26 18:00", "2021-03-15 06:00", "2021-05-02")
    ]

    # Many duplicates and reversals of a single trip.
    trips += [trip(0, total_amount=-10.0 if i % 3 else 10.0) for i in range(1500)]

    # High-volume zones at five-minute intervals, so gaps land exactly on the thresholds or one
    # microsecond off. The trips span a month boundary and the hour skipped by daylight saving.
    rng = random.Random(1)
    for start in ("2021-02-28 18:00", "2021-03-13 20:00"):
        for _ in range(250):
            offset = timedelta(
                minutes=5 * rng.randrange(170), microseconds=rng.randrange(2)
            )
            zones = {
                column: rng.choice([0, 58, 900])
                for column in ("pulocationid", "dolocationid")
            }
            trips.append(trip(0, at(start) + offset, 5 * rng.randrange(1, 4), **zones))
    rng.shuffle(trips)
    ids = [-(2**63), 2**63 - 1, 2**63 - 2, *range(len(trips))]
    return [record | {"record_id": record_id} for record, record_id in zip(trips, ids)]


def _build_csv_rows() -> list[dict]:
    numeric_columns = ("passenger_count", "pulocationid", "ratecodeid", "total_amount")
    cases = [{name: text} for name in numeric_columns for text in _NUMBER_TEXTS]
    cases += [{name: text} for name in (PICKUP, DROPOFF) for text in _TIME_TEXTS]
    cases += [{"store_and_fwd_flag": text} for text in _FLAG_TEXTS]
    cases += [dict.fromkeys(CSV_COLUMNS), dict.fromkeys(CSV_COLUMNS, "?")]
    cases += [{"source_month": "2021-02", PICKUP: "2021-02-05 10:00:00"}]
    return [make_csv_row(2**62 + i, **overrides) for i, overrides in enumerate(cases)]


def _build_uploads() -> list[tuple]:
    rows = [
        make_csv_row(0),
        make_csv_row(0, total_amount="12,50"),
        make_csv_row(0, passenger_count="two"),
    ]
    base_csv = make_csv_text(
        [*rows, make_csv_row(0, "2021-02-01 00:00"), make_csv_row(0, vendorid="NA")]
    )
    quoting_cases = (
        '"a,""b"""',
        '""',
        '"open',
        '"shut"x',
        'in"side',
        'in""side',
        '"NULL"',
    )
    contents = [
        gzipped(base_csv),
        gzipped(base_csv),
        gzipped("\n\r\n" + base_csv.replace("\n", "\r\n\r\n").rstrip()),
        gzipped(base_csv[:200]) + gzipped(base_csv[200:]),
        gzipped(
            make_csv_text(
                [make_csv_row(0, store_and_fwd_flag=flag) for flag in quoting_cases]
            )
        ),
        gzipped(
            make_csv_text(rows, [name.upper() for name in reversed(TRIP_COLUMNS[:-1])])
        ),
        gzipped(
            f'"Extra",Ärger, extra,EXTRA,,{PICKUP}\n1,x,2,3,,2021-01-05 10:00:00\n1,2\n \n'
        ),
        gzipped(make_csv_text([])),
        gzipped(base_csv)[:-4],
        gzipped(base_csv) + b"tail",
        gzipped(base_csv.encode() + b"\xff"),
        gzipped("\n\r\n"),
        base_csv.encode(),
        b"",
    ]
    files = [make_upload(-i, content) for i, content in enumerate(contents, start=1)]
    name = "../Café /a.csv.gz"
    return files + [
        make_upload(
            -101,
            gzipped(make_csv_text([make_csv_row(0, extra="1")])),
            name,
            received="2021-02-02",
        ),
        make_upload(
            -102,
            gzipped(make_csv_text([make_csv_row(0, extra="2")])),
            name,
            received="2021-02-02",
        ),
        make_upload(-103, b"broken", name, received="2021-02-03"),
        make_upload(-104, gzipped(base_csv), name.upper(), month="2021-02"),
    ]


def _build_corrections() -> list[dict]:
    tombstone = dict.fromkeys(TRIP_COLUMNS) | {"source_month": "2021-02"}
    return [
        change(-1, trip(1, "2021-03-05 10:00", passenger_count=math.nan)),
        change(-1, trip(1, "2021-03-05 10:00", passenger_count=math.nan)),
        change(-2, tombstone | {"record_id": 2}, withdrawn=True),
        change(-3, trip(2, total_amount=77.0), "2021-04-02"),
        change(-4, tombstone | {"record_id": 3}, withdrawn=True),
        change(-5, trip(3, total_amount=88.0)),
        change(-6, trip(4, "2021-06-01", source_month="2021-02")),
        change(
            -7, trip(-77, "2021-07-04 10:00", pulocationid=None, total_amount=math.inf)
        ),
    ]


def rows() -> dict[str, list]:
    """Return the edge-case rows to append, keyed by table name."""
    payloads = list(enumerate(PAYLOAD_VERDICTS, start=1))
    fetched_at = at("2021-04-01")
    return {
        "trip_records": _trips(),
        "trip_csv_rows": _build_csv_rows(),
        "trip_files": _build_uploads(),
        "trip_corrections": _build_corrections(),
        "zone_lookup": [
            (0, "Nowhere", "Two\nlines", "Airport"),
            (2, None, None, None),
            (2, " N/A", 'Back\\slash "quoted"', "airport"),
            (58, "NULL", "007", "Airport"),
        ],
        "weather_docs": [(-i, "2021-02", text) for i, text in payloads],
        "weather_requests": [
            (-1, 0.0, 1.5, date(2021, 1, 30), date(2021, 2, 6), "Europe/Oslo"),
            (-2, 0.0, 1.5, date(2021, 3, 13), date(2021, 3, 15), "Etc/GMT+5"),
            (-3, 0.0, 1.5, date(2021, 3, 2), date(2021, 3, 1), "UTC"),
        ],
        "weather_responses": [
            *((-i, -1 - i % 2, fetched_at, 200, text) for i, text in payloads),
            (-101, -1, fetched_at, None, None),
            (-102, -1, fetched_at, 200, None),
            (-103, -1, fetched_at, 500, payload("2021-02-05")),
            (-104, -99, fetched_at, 200, VALID_PAYLOAD),
        ],
    }
