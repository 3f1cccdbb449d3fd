"""Exact per-group quantiles that scale to arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from farelake.operators.ordering import with_blocks, with_running_sum
from farelake.runtime import materialize

GROUP_SIZE = "group_total"


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the `frequency` of each `value` per group, plus any extra aggregates.

    This is the only scan of the input; the functions below use its materialized result.
    """
    grouped = df.groupBy(*keys, value.alias("value"))
    return materialize(grouped.agg(count("*").alias("frequency"), *extra_aggs))


def values_at_positions(
    histogram_df: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's size and its values at the named 1-based positions in sort order.

    Each position is an expression over the `GROUP_SIZE` column.
    """
    blocked = with_blocks(histogram_df, "value")
    ranked_df = with_running_sum(blocked, keys, "value", col("frequency"), "last")
    first_rank = col("last") - col("frequency") + 1
    return ranked_df.groupBy(*keys, GROUP_SIZE).agg(
        *(
            F.max(when(position.between(first_rank, col("last")), col("value"))).alias(
                name
            )
            for name, position in positions.items()
        )
    )


def quantiles(
    histogram_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size and named quantiles from a histogram by linear interpolation."""
    positions, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        position = (col(GROUP_SIZE) - 1) * probability
        positions[f"{name}_below"] = floor(position) + 1
        positions[f"{name}_above"] = ceil(position) + 1
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        quantile_exprs.append(
            (lower + (upper - lower) * (position - floor(position))).alias(name)
        )
    return values_at_positions(histogram_df, keys, positions).select(
        *keys, GROUP_SIZE, *quantile_exprs
    )
