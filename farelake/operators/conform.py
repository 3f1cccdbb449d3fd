"""Cleaning rules that conform each delivery to the trip table schema."""

from collections.abc import Iterable
from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from farelake.functions import clock
from farelake.functions.numbers import is_finite, is_positive, zero_if_null, whole
from farelake.functions.text import null_if_missing, quoted
from farelake.schema import (
    CARD_PAYMENT,
    CLUSTER_KEYS,
    DROPOFF,
    PICKUP,
    STORED_TRIP_TYPES,
    Types,
)

MAX_TRIP_DURATION = timedelta(hours=6)
MAX_TRIP_MILES = 200.0


def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return col(PICKUP).cast("date").alias("pickup_date")


def pickup_zone() -> Column:
    """Return the pickup zone id with null replaced by 0, as in the trip table."""
    return zero_if_null("pulocationid").alias("pulocationid")


def duration() -> Column:
    """Return the wall-clock interval from pickup to drop-off."""
    return col(DROPOFF) - col(PICKUP)


def is_in_delivery_month() -> Column:
    """Check whether the pickup falls in the record's `source_month`."""
    return clock.in_month(col(PICKUP), col("source_month"))


def picked_up_between(start: datetime, end: datetime) -> Column:
    """Check whether the pickup is in [start, end). Supports Parquet predicate pushdown."""
    return (col(PICKUP) >= clock.wall_clock(start)) & (
        col(PICKUP) < clock.wall_clock(end)
    )


def picked_up_in_month(month: str) -> Column:
    """Check whether the pickup falls in `month`, formatted as yyyy-MM."""
    start_date, *_, end_date = clock.list_month_dates(month)
    bounds = (
        datetime.combine(start_date, time.min),
        datetime.combine(end_date, time.max),
    )
    return col(PICKUP).between(*map(clock.wall_clock, bounds))


def has_route() -> Column:
    """Check whether the pickup and drop-off zone ids are both non-null."""
    return col("pulocationid").isNotNull() & col("dolocationid").isNotNull()


def has_plausible_duration(max_duration: timedelta = MAX_TRIP_DURATION) -> Column:
    """Check whether the trip duration is positive and at most `max_duration`."""
    return (col(DROPOFF) > col(PICKUP)) & (duration() <= lit(max_duration))


def has_plausible_distance(max_miles: float = MAX_TRIP_MILES) -> Column:
    """Check whether the trip distance is positive and at most `max_miles`."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= max_miles)


def filter_delivery_month(df: DataFrame, month: str) -> DataFrame:
    """Return the records from the given month's delivery."""
    return df.filter(col("source_month") == month)


def filter_card_payments(trips: DataFrame) -> DataFrame:
    """Return trips with a known tip: card payments with a positive fare and a finite tip >= 0."""
    tip = col("tip_amount")
    is_card_payment = col("payment_type") == CARD_PAYMENT
    return trips.filter(
        is_card_payment & is_positive(col("fare_amount")) & is_finite(tip) & (tip >= 0)
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names, since casing varies between sources."""
    return df.toDF(*(name.lower() for name in df.columns))


def select_with_schema(df: DataFrame, schema: Types) -> DataFrame:
    """Select and cast the `schema` columns, matched case-insensitively. Missing ones are null."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name.lower() in existing_cols else 'NULL'} AS {dtype}) {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns become null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def conform_trips(trips: DataFrame) -> DataFrame:
    """Cast any trip columns present to the trip table's types; other columns pass through.

    Clustering keys are truncated toward zero and never null: null, NaN and values outside the
    bigint range become 0. Nulls in other columns are not filled.
    """
    casts = {}
    for name, source_type in trips.dtypes:
        target_type = STORED_TRIP_TYPES.get(name, source_type)
        if name in CLUSTER_KEYS:
            casts[name] = zero_if_null(
                name if source_type == target_type else whole(col(name).cast("double"))
            )
        elif source_type != target_type and name in (PICKUP, DROPOFF):
            casts[name] = clock.to_timestamp_ntz(col(name))
        elif source_type != target_type:
            casts[name] = col(name).cast(target_type)
    return trips.withColumns(casts)


def conform_zones(zones: DataFrame) -> DataFrame:
    """Replace missing-value markers such as N/A with null in every string column."""
    string_cols = [name for name, dtype in zones.dtypes if dtype == "string"]
    return zones.withColumns(
        {name: expr(null_if_missing(quoted(name))) for name in string_cols}
    )
