"""Monthly data profiles: column statistics, distribution drift and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from farelake.functions.clock import format_month, month_start, seconds
from farelake.functions.numbers import finite, zero_if_null
from farelake.operators.conform import conform_trips
from farelake.operators.ordering import with_blocks, with_running_max
from farelake.runtime import materialize
from farelake.schema import CLUSTER_KEYS, PICKUP, TRIP_TYPES
from farelake.sources import dataset

_LATENESS_HOURS = {"over_hour": 1, "over_day": 24, "over_week": 168}


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, exact cardinality, range and mean for each numeric column by source month."""
    records = dataset.table(spark, data_dir, "trip_records")

    def count_values(data_type: str) -> DataFrame:
        columns = [
            name for name, column_type in TRIP_TYPES.items() if column_type == data_type
        ]
        unpivoted = records.unpivot("source_month", columns, "column_name", "value")
        counts = unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n"))
        return counts.withColumn("value", col("value").cast("double"))

    # Count bigint columns separately, since distinct large integers can be equal as doubles.
    counts = count_values("bigint").unionByName(count_values("double"))
    aggregations = {
        "row_count": "sum(n)",
        "null_count": "sum(if(value IS NULL, n, 0))",
        "non_finite_count": "sum(if(value IS NOT NULL AND finite IS NULL, n, 0))",
        "zero_count": "sum(if(finite = 0, n, 0))",
        "negative_count": "sum(if(finite < 0, n, 0))",
        "distinct_count": "count(finite)",
        "min_value": "min(finite)",
        "max_value": "max(finite)",
        "mean_value": "sum(finite * n) / sum(n) FILTER (WHERE finite IS NOT NULL)",
    }
    return (
        counts.withColumn("finite", finite(col("value")))
        .groupBy("source_month", "column_name")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each clustering column.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    trips = conform_trips(dataset.all_month_trips(spark, data_dir))
    key_counts = materialize(
        trips.groupBy("source_month", *CLUSTER_KEYS).agg(count("*").alias("n"))
    )
    monthly_totals = key_counts.groupBy("source_month").agg(
        F.sum("n").alias("month_trips")
    )
    value_shares = (
        key_counts.join(monthly_totals, "source_month")
        .select(month_start(col("source_month")).alias("first_day"), "*")
        .withColumn("share", col("n") / col("month_trips"))
        .unpivot(["first_day", "share"], list(CLUSTER_KEYS), "column_name", "value")
    )
    # Emit each share twice: once for its own month and once as the next month's baseline.
    stacked_shares = value_shares.selectExpr(
        "column_name",
        "value",
        "stack(2, first_day, share, NULL, add_months(first_day, 1), NULL, share)"
        " AS (month, now, before)",
    )
    return (
        stacked_shares.groupBy("month", "column_name", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy(format_month(col("month")).alias("source_month"), "column_name")
        .agg(
            F.expr("least(sum(abs(nvl(now, 0) - nvl(before, 0))) / 2, 1) AS distance"),
            F.expr("count_if(before IS NULL) AS new_values"),
            F.expr("count_if(now IS NULL) AS lost_values"),
            F.expr("count(now) > 0 AND count(before) > 0 AS both_months"),
        )
        .filter("both_months")
        .drop("both_months")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record lateness against the running maximum pickup time, per vendor and month.

    Use this to decide how long a day must keep accepting late-arriving records.
    """
    trips = dataset.month_trips(spark, data_dir).select(
        "source_month", "record_id", zero_if_null("vendorid").alias("vendorid"), PICKUP
    )
    with_latest_pickup = with_running_max(
        with_blocks(trips, "record_id"),
        ["source_month"],
        "record_id",
        col(PICKUP),
        "latest",
    )
    return (
        with_latest_pickup.withColumn("lateness", col("latest") - col(PICKUP))
        .groupBy("source_month", "vendorid")
        .agg(
            count("*").alias("trips"),
            *(
                F.expr(f"count_if(lateness > INTERVAL {hours} HOURS) AS {name}")
                for name, hours in _LATENESS_HOURS.items()
            ),
            seconds(F.max("lateness")).alias("max_late_seconds"),
        )
    )
