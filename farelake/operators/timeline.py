"""As-of joins, neighbour counts and sessionization without enumerating event pairs.

Events are first aggregated to one row per key and timestamp. Windows are then partitioned by key
and by periods of a few hours, each padded with copies of the events just outside its bounds. This
limits skew by spreading a hot key over as many tasks as there are periods.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    last,
    lit,
    sequence,
    when,
)

from farelake.functions.clock import to_microseconds, time_bucket_index
from farelake.functions.numbers import zero_if_null

# Period length as a multiple of the search window, which bounds the fraction of replicated events.
_WINDOWS_PER_PERIOD = 12

_SALT_BUCKETS = 64


def _explode_to_periods(
    df: DataFrame, lookback: timedelta, lookahead: timedelta
) -> DataFrame:
    """Replicate each row to every `period` within range of it; `is_own` flags the original."""
    period_length = max(
        _WINDOWS_PER_PERIOD * max(lookback, lookahead), timedelta(minutes=1)
    )
    instant = col("instant")
    periods = sequence(
        time_bucket_index(instant - lit(lookahead), period_length),
        time_bucket_index(instant + lit(lookback), period_length),
    )
    exploded_df = df.withColumn("period", explode(periods))
    return exploded_df.withColumn(
        "is_own", col("period") == time_bucket_index(instant, period_length)
    )


def with_next_event(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """As-of join each probe row to its key's earliest strictly later event within `tolerance`.

    Both inputs need the join keys and an `instant`. Events also need an `event_id`; ties resolve to
    the smallest. The tolerance is inclusive. Adds `next_id` and `next_instant`, which are null if
    no event matches. Null keys never match.
    """
    # Salt the probes so that rows sharing a timestamp are spread across tasks in the final join.
    salted_df = probes_df.withColumn(
        "salt", expr(f"pmod(xxhash64(*), {_SALT_BUCKETS})")
    )
    join_keys = [*keys, "instant", "salt"]
    timeline_df = (
        events_df.select(*keys, "instant", "event_id")
        .unionByName(salted_df.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.min("event_id").alias("event_id"))
    )
    # Descending order gives an expanding frame, which Spark evaluates in one pass. Events have a
    # null salt, so they sort after probes with the same timestamp and stay out of their frames.
    lookahead_window = (
        Window.partitionBy(*keys, "period")
        .orderBy(desc("instant"), asc_nulls_last("salt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    event_instant = when(col("event_id").isNotNull(), col("instant"))
    matches_df = (
        _explode_to_periods(timeline_df, timedelta(0), tolerance)
        .withColumn(
            "next_id", last("event_id", ignorenulls=True).over(lookahead_window)
        )
        .withColumn(
            "next_instant", last(event_instant, ignorenulls=True).over(lookahead_window)
        )
        .filter("is_own AND salt IS NOT NULL")
        .filter(col("next_instant") - col("instant") <= lit(tolerance))
        .select(*join_keys, "next_id", "next_instant")
    )
    return salted_df.join(matches_df, join_keys, "left").drop("salt")


def count_neighbours(
    events_df: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """Count the `events` per key and `instant`, and the other events within `tolerance` of each."""
    counts_df = events_df.groupBy(*keys, "instant").agg(count("*").alias("events"))
    tolerance_us = tolerance // timedelta(microseconds=1)
    window = Window.partitionBy(*keys, "period").orderBy("microsecond")
    # Two expanding frames run in linear time, whereas a sliding frame is recomputed for every row.
    count_through_end = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, tolerance_us)
    )
    count_before_start = F.sum("events").over(
        window.rangeBetween(Window.unboundedPreceding, -tolerance_us - 1)
    )
    return (
        _explode_to_periods(counts_df, tolerance, tolerance)
        .withColumn("microsecond", to_microseconds(col("instant")))
        .withColumn(
            "neighbours", count_through_end - zero_if_null(count_before_start) - 1
        )
        .filter("is_own")
        .select(*keys, "instant", "events", "neighbours")
    )


def build_partial_sessions(
    events_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Build one partial session (`first`, `last`, `events`) per key and period of length `gap`.

    Events in the same period cannot be more than `gap` apart, so no session boundary is lost. Each
    key has at most one row per period, regardless of its event count.
    """
    return (
        events_df.groupBy(*keys, time_bucket_index(col("instant"), gap).alias("period"))
        .agg(
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            count("*").alias("events"),
        )
        .drop("period")
    )


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn("opens", col("first") - max_previous_end > lit(gap))
        .withColumn("spell", count_if("opens").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("spell")
    )
