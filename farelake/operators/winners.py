"""Deduplication by key. Map-side partial aggregation keeps hot keys cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from farelake.schema import PICKUP, TRIP_COLUMNS


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order`, optionally with its row count in `count_col`."""
    return _select_per_key(min_by, df, keys, order, count_col)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the last row per key by `order`, optionally with its row count in `count_col`."""
    return _select_per_key(max_by, df, keys, order, count_col)


def distinct_trips(df: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the first record of each and adding a `copies` count.

    The source has no primary key, so records are duplicates if all their trip columns match.
    """
    # The aggregation sorts by key, which is fastest when the leading key has high cardinality.
    keys = [PICKUP, *(name for name in TRIP_COLUMNS if name != PICKUP)]
    return first_per_key(df, keys, ["record_id"], "copies")


def not_stored(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose keys are not in `existing_df`, which may be much larger.

    A plain anti join can't broadcast its left side, so it would shuffle all existing keys.
    Semi-joining against the few incoming keys first only requires a scan of the existing ones.
    """
    matched_keys_df = existing_df.select(*keys).join(
        incoming_df.select(*keys), list(keys), "left_semi"
    )
    return incoming_df.join(matched_keys_df, list(keys), "left_anti")


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None,
) -> DataFrame:
    selected_row = agg_func(struct(*df.columns), struct(*order)).alias("winner")
    grouped = df.groupBy(*keys)
    if count_col is None:
        return grouped.agg(selected_row).select("winner.*")
    return grouped.agg(selected_row, count("*").alias(count_col)).select(
        "winner.*", count_col
    )
