"""Exact-size stratified sampling that scales to arbitrarily large strata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, shiftright, xxhash64

from farelake.runtime import materialize

# Number of leading hash bits that determine a row's bin.
_BIN_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample ceil(n / downsample_factor) rows from each stratum of size n, adding `sample_weight`.

    Selects the rows with the lowest hash of seed and ID, so reruns and task retries are
    deterministic. Row counts per hash bin identify the bins containing sampled rows; only those
    bins are shuffled, and each is ranked independently. `id_col` must be unique, and strata columns
    must not be null.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), id_col)
    hashed_df = df.withColumns(
        {"lot": row_hash, "bin": shiftright(row_hash, 64 - _BIN_BITS)}
    )
    stratum_window = Window.partitionBy(*strata)
    bin_quotas_df = (
        hashed_df.groupBy(*strata, "bin")
        .agg(count("*").alias("size"))
        .withColumn("population", F.sum("size").over(stratum_window))
        .withColumn(
            "before", F.sum("size").over(stratum_window.orderBy("bin")) - col("size")
        )
        .selectExpr(
            "*",
            f"(population + {downsample_factor - 1}) div {downsample_factor} AS quota",
        )
        .filter("before < quota")
        .selectExpr(
            *strata,
            "bin",
            "quota - before AS wanted",
            "population / quota AS sample_weight",
        )
    )
    rank = row_number().over(Window.partitionBy(*strata, "bin").orderBy("lot", id_col))
    return (
        hashed_df.join(materialize(bin_quotas_df), [*strata, "bin"])
        .withColumn("rank", rank)
        .filter("rank <= wanted")
        .select(*df.columns, "sample_weight")
    )
