"""Tests for parsing and conforming trips, using hand-computed results and synthetic bad fields."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from farelake.functions import clock
from farelake.operators.conform import (
    conform_trips,
    conform_zones,
    is_in_delivery_month,
    picked_up_in_month,
)
from farelake.operators.enrich import enrich
from farelake.operators.records import (
    RecordFormat,
    detect_types,
    cast_to_detected_types,
)
from farelake.runtime import session_settings
from farelake.schema import FLAG, PICKUP
from tests.builders import at, make_dataframe, collect_rows, trip, collect_values


def parse_valid_values(spark, texts, data_type, **options):
    """Map each string that is valid for `data_type` to its parsed value."""
    raw_df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, value string"
    )
    return dict(RecordFormat({"value": data_type}, **options).read(raw_df).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("either_mode")
def test_integer_parsing_truncates_toward_zero(spark):
    valid = {
        "1.9": 1,
        "-1.9": -1,
        ".5": 0,
        "-.5": 0,
        "+7.": 7,
        "0." + "9" * 30: 0,
        "1.#IND": None,
    }
    invalid = ["1e3", " 1", "1\n", "１", ".", "1" * 16, "Infinity"]
    assert parse_valid_values(spark, [*valid, *invalid], "bigint") == valid


def test_strict_integer_parsing_rejects_nonzero_fractions(spark):
    texts = ["1", "1.", "1.000", "1.001", ".5", "1.#QNAN"]
    expected = {"1": 1, "1.": 1, "1.000": 1, "1.#QNAN": None}
    assert parse_valid_values(spark, texts, "bigint", cut_fractions=False) == expected


def test_missing_value_markers_parse_as_null_not_nan(spark):
    assert parse_valid_values(spark, ["NaN", "-nan", "NAN", ".80"], "double") == {
        "NaN": None,
        "-nan": None,
        ".80": 0.8,
    }


def test_timestamp_parsing_rejects_invalid_values_and_preserves_local_time(spark):
    valid = ["2021-03-14 02:30:00", "2020-02-29 23:59:59", "1500-01-02 00:00:00"]
    invalid = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-1-01 00:00:00",
        "2021-01-01",
    ]
    assert parse_valid_values(spark, valid + invalid, "timestamp_ntz") == {
        text: at(text) for text in valid
    }


def test_rejected_record_keeps_raw_values_and_lists_invalid_fields(spark):
    raw_df = spark.createDataFrame(
        [("x", "2", "3 mi"), ("1", "NA", "3")], "a string, b string, c string"
    )
    record_format = RecordFormat(dict.fromkeys("abc", "double"))
    checked_df = record_format.check(raw_df)
    assert collect_rows(record_format.accepted(checked_df)) == [(1.0, None, 3.0)]
    assert collect_rows(record_format.rejected(checked_df)) == [
        ("x", "2", "3 mi", {"a": "x", "c": "3 mi"})
    ]


def test_type_inference_uses_all_values(spark):
    timestamp = "2021-01-01 00:00:00"
    columns = {
        "whole": (["1", "N/A"], "bigint"),
        "dotted.name": (["1", "1.0"], "double"),
        "time": ([timestamp, None], "timestamp_ntz"),
        "mixed": ([timestamp, "1"], "string"),
        "words": (["N/A", "Park"], "string"),
        "blank": (["", "nan"], "string"),
    }
    raw_df = spark.createDataFrame(
        list(zip(*(values for values, _ in columns.values()))), list(columns)
    )
    typed_df = cast_to_detected_types(raw_df)
    assert dict(typed_df.dtypes) == {
        name: dtype for name, (_, dtype) in columns.items()
    }
    assert collect_rows(typed_df, "whole", "words") == [(None, "Park"), (1, "N/A")]
    assert collect_rows(detect_types(raw_df.limit(0), ["whole"])) == [
        ("whole", "string", 0, 0, 0, 0, 0)
    ]


@pytest.mark.usefixtures("either_mode")
def test_fills_missing_values_only_in_clustering_keys(spark):
    passenger_counts = [None, math.nan, 1.9, -1.9, math.inf, 2.0**63]
    null_fields = dict.fromkeys(["vendorid", "dolocationid", "ratecodeid", FLAG])
    trips_df = conform_trips(
        make_dataframe(
            spark,
            [
                trip(n, passenger_count=count, **null_fields)
                for n, count in enumerate(passenger_counts)
            ],
        )
    )
    assert collect_rows(trips_df, "record_id", "passenger_count") == list(
        enumerate([0, 0, 1, -1, 0, 0])
    )
    assert set(collect_rows(trips_df, *null_fields)) == {(0, None, None, None)}


def test_conform_casts_mismatched_types_and_raises_on_invalid_timestamps(spark):
    schema = f"""{PICKUP} string, vendorid int, payment_type string, {FLAG} int, ratecodeid int,
        note string"""
    trips_df = conform_trips(
        spark.createDataFrame([("2021-03-14T02:30", 1, "2.0", 0, 1, "kept")], schema)
    )
    assert collect_rows(trips_df) == [(at("2021-03-14 02:30"), 1, 2, "0", 1.0, "kept")]
    with pytest.raises(PySparkException, match="Not a date or time: soon"):
        conform_trips(
            spark.createDataFrame([("soon", 1, "1", 0, 1, "")], schema)
        ).collect()


def test_month_filter_includes_start_and_excludes_end(spark):
    pickups = [
        "2021-01-01",
        "2021-01-31 23:59:59.999999",
        "2021-02-01",
        "2008-01-15",
        None,
    ]
    trips_df = make_dataframe(
        spark,
        [trip(n, pickup, source_month="2021-01") for n, pickup in enumerate(pickups)],
    )
    for condition in (is_in_delivery_month(), picked_up_in_month("2021-01")):
        assert collect_values(trips_df.filter(condition), "record_id") == [0, 1]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    before_dst, in_dst_gap = map(
        clock.wall_clock, (at("2021-03-14 01:30"), at("2021-03-14 02:30:00.25"))
    )
    result_df = spark.range(1).select(
        clock.hour_start(in_dst_gap),
        clock.seconds(in_dst_gap - before_dst),
        clock.to_microseconds(in_dst_gap) - clock.to_microseconds(before_dst),
        clock.time_bucket_index(in_dst_gap, timedelta(hours=1)) % 24,
    )
    assert collect_rows(result_df) == [
        (at("2021-03-14 02:00"), 3600.25, 3_600_250_000, 2)
    ]


def test_enrichment_keeps_unmatched_trips_and_fans_out_on_duplicate_join_keys(spark):
    trips = [
        trip(1, "2021-02-01 23:59"),
        trip(2, "2021-02-02", pulocationid=99, dolocationid=None),
        trip(3, "2021-02-03", pulocationid=5),
    ]
    zones = [
        (2, "North", "Park", None),
        (3, "South", "Dock", None),
        (5, "N/A", "Outside", None),
    ]
    weather_df = spark.createDataFrame(
        [
            (at(f"2021-02-0{day}"), temp_max, 0.0, 0.0, 0.0)
            for day, temp_max in [(1, 5.0), (3, 6.0), (3, 7.0)]
        ],
        "date timestamp_ntz, temp_max double, temp_min double, precipitation double,"
        " wind_speed_max double",
    )
    enriched_df = enrich(
        make_dataframe(spark, trips),
        conform_zones(make_dataframe(spark, zones, "zone_lookup")),
        weather_df,
    )
    assert collect_rows(
        enriched_df, "record_id", "pickup_borough", "dropoff_zone", "temp_max"
    ) == [
        (1, "North", "Dock", 5.0),
        (2, None, None, None),
        (3, None, "Dock", 6.0),
        (3, None, "Dock", 7.0),
    ]
