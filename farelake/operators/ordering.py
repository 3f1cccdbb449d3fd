"""Row numbers and running aggregates that scale to arbitrarily large groups.

A standard window sorts an entire group in one task. Here the sort column is first range-partitioned
into blocks, so all rows in a lower block precede those in a higher one. Window functions then run
within each block, and per-block aggregates propagate the result across blocks.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, percentile_approx, struct

from farelake.functions.numbers import zero_if_null
from farelake.runtime import get_shuffle_partitions

BLOCK = "block"

# Blocks are hash-partitioned; using several per task reduces skew from hash collisions.
_BLOCKS_PER_TASK = 4

_SAMPLES_PER_PARTITION = 50
_MIN_SAMPLE_SIZE = 10_000


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> list:
    """Return sorted bounds that split a numeric column into up to `num_ranges` balanced ranges.

    The bounds only affect load balancing, so they are estimated from a bounded sample. A quantile
    sketch of all rows would send a large summary from every input split to a single merge task.
    """
    values_df = df.select(column)
    sample_size = max(_SAMPLES_PER_PARTITION * num_ranges, _MIN_SAMPLE_SIZE)
    sample_df = values_df.sample(
        sample_size / max(values_df.count(), sample_size), seed=0
    )
    probabilities = (
        ", ".join(str(i / num_ranges) for i in range(1, num_ranges)) or "1.0"
    )
    bounds = percentile_approx(
        column, expr(f"array({probabilities})"), max(10 * num_ranges, 100)
    )
    return sorted(set(sample_df.agg(bounds).first()[0] or []))


def split_by_range(df: DataFrame, column: str, num_ranges: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of a non-null numeric column."""
    range_dfs = []
    for low, high in pairwise(
        [None, *compute_range_bounds(df, column, num_ranges), None]
    ):
        filtered_df = df if low is None else df.filter(col(column) > low)
        range_dfs.append(
            filtered_df if high is None else filtered_df.filter(col(column) <= high)
        )
    return range_dfs


def with_blocks(df: DataFrame, column: str) -> DataFrame:
    """Add a `block` ID by bucketing a numeric column into ranges of roughly equal row count.

    The column must not contain nulls or NaNs. Bounds are computed eagerly, so a retried task
    assigns every row to the same block.
    """
    bounds = compute_range_bounds(
        df, column, _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    splits = sorted({float("-inf"), 0.0, *map(float, bounds), float("inf")})
    blocked = Bucketizer(splits=splits, inputCol=column, outputCol=BLOCK).transform(df)
    return blocked.withColumn(BLOCK, col(BLOCK).cast("int"))


def with_index(df: DataFrame, order: str, name: str = "index") -> DataFrame:
    """Add a 0-based row index ordered by a unique numeric column, which is scanned repeatedly."""
    blocked = with_blocks(df, order)
    block_sizes = dict(blocked.groupBy(BLOCK).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    block_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(BLOCK)
    ]
    row_number = F.row_number().over(Window.partitionBy(BLOCK).orderBy(order))
    return blocked.select((block_offset + row_number - 1).alias(name), "*").drop(BLOCK)


def with_running_sum(
    blocked: DataFrame, keys: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add the inclusive running sum of `value` per group, along with `group_total`."""
    return (
        _running_aggregate(blocked, keys, order, value, F.sum)
        .withColumn(name, col("in_block") + zero_if_null("before_block"))
        .drop("in_block", "before_block")
    )


def with_running_max(
    blocked: DataFrame, keys: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add the inclusive running maximum of `value` per group."""
    return (
        _running_aggregate(blocked, keys, order, value, F.max)
        .withColumn(name, greatest("in_block", "before_block"))
        .drop("in_block", "before_block", "group_total")
    )


def _running_aggregate(
    blocked: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    keyed_df = blocked.withColumn("group", struct(*keys)).drop(*keys)
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_aggs_df = (
        keyed_df.groupBy("group", BLOCK)
        .agg(agg_func(value).alias("of_block"))
        .select(
            "group",
            BLOCK,
            agg_func("of_block").over(preceding_window).alias("before_block"),
            agg_func("of_block").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy("group", BLOCK)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = keyed_df.withColumn(
        "in_block", agg_func(value).over(running_window)
    ).join(block_aggs_df, ["group", BLOCK])
    return joined_df.select("group.*", "*").drop("group", BLOCK)
