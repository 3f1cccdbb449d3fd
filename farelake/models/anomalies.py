"""Trip anomaly scoring based on the frequency of each feature value among comparable trips.

Each aspect buckets a value and counts the buckets within a context, such as distance on the same
route. Frequency counts assume no distribution, are robust to outliers, and put null and negative
values in separate buckets.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from farelake.models.features import clamp
from farelake.operators.ordering import with_blocks, with_running_sum
from farelake.runtime import materialize
from farelake.schema import CHARGES, DROPOFF, PICKUP
from farelake.sources import dataset

# Pseudo-count that smooths sparse contexts toward the citywide bucket distribution.
_PRIOR_TRIPS = 20


def _log_bucket(expr: str) -> str:
    """Return SQL for signed log buckets that widen by about 40% each; null for null or NaN."""
    return f"bigint({clamp(f'rint(sign({expr}) * 3 * log1p(abs({expr})))', -60, 60, 'NULL')})"


_MEASURES = {
    "miles_band": _log_bucket("trip_distance"),
    "minutes_band": _log_bucket(f"bigint({DROPOFF} - {PICKUP}) / 60"),
    "fare_band": _log_bucket("fare_amount"),
    "tip_band": _log_bucket("tip_amount"),
    "unbilled_band": _log_bucket(
        " - ".join(["total_amount", *(f"nvl({name}, 0)" for name in CHARGES)])
    ),
    "hour": f"bigint(hour({PICKUP}))",
}

# Maps each aspect to its context (grouping) columns and the column scored within that context.
_ASPECTS = {
    "route": ("pulocationid", "dolocationid"),
    "time": ("pulocationid", "hour"),
    "distance": ("pulocationid, dolocationid", "miles_band"),
    "duration": ("miles_band", "minutes_band"),
    "fare": ("miles_band, ratecodeid", "fare_band"),
    "tip": ("fare_band, payment_type", "tip_band"),
    "total": ("vendorid", "unbilled_band"),
}


def _with_aspect_keys(trips: DataFrame) -> DataFrame:
    bucketed_df = trips.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _MEASURES.items())
    )
    return bucketed_df.selectExpr(
        *trips.columns,
        *(
            f"xxhash64({context_cols}) AS {name}_context"
            for name, (context_cols, _) in _ASPECTS.items()
        ),
        *(
            f"xxhash64({value_col}) AS {name}_value"
            for name, (_, value_col) in _ASPECTS.items()
        ),
    )


def _compute_surprisal(keyed_df: DataFrame) -> DataFrame:
    """Compute -log P(a value at least this rare) for each aspect, context and value."""
    stack_args = ", ".join(
        f"'{name}', {name}_context, {name}_value" for name in _ASPECTS
    )
    unpivoted_df = keyed_df.selectExpr(
        f"stack({len(_ASPECTS)}, {stack_args}) AS (aspect, context, value)"
    )
    counts_df = materialize(unpivoted_df.groupBy(*unpivoted_df.columns).count())
    citywide_df = (
        counts_df.groupBy("aspect", "value")
        .agg(F.sum("count").alias("trips"))
        .selectExpr(
            "aspect", "value", "trips / sum(trips) OVER (PARTITION BY aspect) AS share"
        )
    )
    context_window = Window.partitionBy("aspect", "context")
    cumulative_weight = F.sum("weight").over(context_window.orderBy("weight"))
    # Use leave-one-out counts so that each trip is scored against the other trips.
    return (
        counts_df.join(citywide_df, ["aspect", "value"])
        .selectExpr("*", f"count - 1 + {_PRIOR_TRIPS} * share AS weight")
        .select(
            *unpivoted_df.columns,
            log(F.sum("weight").over(context_window) / cumulative_weight).alias(
                "surprise"
            ),
        )
    )


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Add `anomaly_score` (0 if typical in every aspect) and `main_reason`, the top aspect."""
    scored_df = keyed_df = _with_aspect_keys(trips)
    surprisal_df = materialize(_compute_surprisal(keyed_df))
    for name in _ASPECTS:
        # Materialize each aspect separately so Spark can choose a broadcast join from its size.
        aspect_df = materialize(
            surprisal_df.filter(col("aspect") == name).drop("aspect")
        )
        join_keys = [f"{name}_context", f"{name}_value"]
        scored_df = scored_df.join(
            aspect_df.toDF(*join_keys, f"{name}_surprise"), join_keys, "left"
        )
    # With the L2 norm, one extreme aspect outweighs several mildly unusual ones.
    sum_of_squares = " + ".join(f"pow({name}_surprise, 2)" for name in _ASPECTS)
    reason_structs = ", ".join(
        f"struct({name}_surprise AS size, '{name}' AS name)" for name in _ASPECTS
    )
    return scored_df.selectExpr(
        *trips.columns,
        f"rint(1000 * sqrt({sum_of_squares})) / 1000 AS anomaly_score",
        f"greatest({reason_structs}).name AS main_reason",
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank trips within each month. Rank 1 is the most anomalous; ties share a rank."""
    trips = score_anomalies(dataset.month_trips(spark, data_dir))
    scored_df = materialize(
        trips.select("record_id", "source_month", "anomaly_score", "main_reason")
    )
    keys = ["source_month", "anomaly_score"]
    score_counts_df = with_blocks(
        materialize(scored_df.groupBy(*keys).count()), "anomaly_score"
    )
    ranks_df = with_running_sum(
        score_counts_df, keys[:1], "anomaly_score", col("count"), "up_to"
    ).selectExpr(*keys, "group_total - up_to + 1 AS anomaly_rank")
    return scored_df.join(materialize(ranks_df), keys).select(
        *scored_df.columns, "anomaly_rank"
    )
