"""Trip-level data quality checks: duplicates, implausible values, reversals and billing errors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnan,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from farelake.functions.numbers import (
    round_to_cents,
    finite,
    is_finite,
    is_positive,
    zero_if_null,
)
from farelake.operators.conform import (
    MAX_TRIP_MILES,
    MAX_TRIP_DURATION,
    has_route,
    is_in_delivery_month,
    has_plausible_distance,
    has_plausible_duration,
)
from farelake.operators.ordering import with_blocks, with_running_sum
from farelake.operators.quantiles import GROUP_SIZE, histogram, values_at_positions
from farelake.operators.winners import distinct_trips
from farelake.runtime import materialize
from farelake.schema import CHARGES, DROPOFF, PICKUP, ROUTE
from farelake.sources import dataset

_HALF_CENT = 0.005


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct trip, with the number of times it was delivered."""
    return distinct_trips(dataset.table(spark, data_dir, "trip_records"))


def flag_implausible_trips(
    spark: SparkSession,
    data_dir: str,
    max_duration: timedelta = MAX_TRIP_DURATION,
    max_miles: float = MAX_TRIP_MILES,
    max_passengers: int = 9,
) -> DataFrame:
    """Return one row per record and violated plausibility rule."""
    passengers = col("passenger_count")
    total = col("total_amount")
    is_valid_count = passengers.between(0, max_passengers) & (
        passengers == rint(passengers)
    )
    rules = {
        "outside_month": is_in_delivery_month(),
        "bad_duration": has_plausible_duration(max_duration),
        "bad_distance": has_plausible_distance(max_miles),
        "bad_total": is_finite(total) & (total >= 0),
        "bad_passengers": passengers.isNull() | isnan(passengers) | is_valid_count,
    }
    violations = array(
        *(when(passed, None).otherwise(name) for name, passed in rules.items())
    )
    records = dataset.table(spark, data_dir, "trip_records")
    return records.select("record_id", explode(violations).alias("rule_name")).dropna()


def reconcile_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose total differs from the sum of their charges by more than half a cent."""
    charges = sum(zero_if_null(finite(col(name))) for name in CHARGES)
    difference = col("total_amount") - charges
    return (
        dataset.table(spark, data_dir, "trip_records")
        .filter(is_finite(col("total_amount")) & (F.abs(difference) > _HALF_CENT))
        .select(
            "record_id",
            "vendorid",
            "total_amount",
            round_to_cents(charges).alias("charges"),
            round_to_cents(difference).alias("difference"),
        )
    )


def match_fare_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal (negative total) to its original trip, or to null if none remains.

    Within a match key, the k-th reversal pairs with the k-th original, so no original is reused.
    """
    total = col("total_amount")
    match_key = struct(
        PICKUP, DROPOFF, "vendorid", *ROUTE, F.abs(total).alias("amount")
    )
    records = (
        dataset.table(spark, data_dir, "trip_records")
        .filter(is_finite(total) & (total != 0))
        .select("record_id", match_key.alias("trip"), (total < 0).alias("is_reversal"))
        .withColumn("digest", xxhash64("trip"))
    )
    # Reversals are rare, so prefilter with a semi join on the key's hash before sorting. A hash
    # collision only adds a candidate that the exact key comparison below leaves unmatched.
    reversal_hashes = materialize(
        records.filter("is_reversal").select("digest").distinct()
    )
    candidates = materialize(
        records.join(reversal_hashes, "digest", "left_semi").drop("digest")
    )
    ranked = with_running_sum(
        with_blocks(candidates, "record_id"),
        ["trip", "is_reversal"],
        "record_id",
        lit(1),
        "rank",
    )
    return (
        ranked.groupBy("trip", "rank")
        .agg(
            expr("max(record_id) FILTER (WHERE is_reversal) AS record_id"),
            expr("max(record_id) FILTER (WHERE NOT is_reversal) AS original_record_id"),
        )
        .filter("record_id IS NOT NULL")
        .selectExpr("record_id", "-trip.amount AS total_amount", "original_record_id")
    )


def route_fare_outliers(
    spark: SparkSession, data_dir: str, min_trips: int = 5, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return fares more than `iqr_multiplier` IQRs below their route's Q1 or above its Q3.

    The interquartile range (IQR) is floored at 1 to ignore small deviations on flat-fare routes.
    """
    fare = col("fare_amount")
    trips = dataset.month_trips(spark, data_dir).filter(has_route() & is_positive(fare))
    group_size = col(GROUP_SIZE)
    positions = {"q1": ceil(group_size / 4), "q3": ceil(3 * group_size / 4)}
    quartiles = values_at_positions(
        histogram(trips, ROUTE, fare), ROUTE, positions
    ).filter(group_size >= min_trips)
    margin = iqr_multiplier * greatest(col("q3") - col("q1"), lit(1.0))
    return (
        trips.join(materialize(quartiles), list(ROUTE))
        .filter((fare > col("q3") + margin) | (fare < col("q1") - margin))
        .select("record_id", *ROUTE, "fare_amount", "q1", "q3")
    )
