"""Trip demand reports by hour, week, month and weather."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_set,
    count,
    desc,
    expr,
    hour,
    lag,
    size,
    weekday,
    when,
)

from farelake.functions.clock import timestamp_at_hour, month_start, seconds
from farelake.operators.conform import (
    duration,
    pickup_date,
    pickup_zone,
    has_plausible_distance,
    has_plausible_duration,
)
from farelake.operators.demand import DailyDemand
from farelake.operators.enrich import aggregate_daily_weather, with_zone
from farelake.runtime import materialize
from farelake.schema import PICKUP, WEATHER_METRICS
from farelake.sources import dataset

HEAVY_RAIN_MM = 10.0
_MIN_OBSERVATIONS = 3


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and average speed by day of week (1 is Monday) and hour."""
    is_plausible = has_plausible_distance() & has_plausible_duration()
    hourly_totals = (
        dataset.month_trips(spark, data_dir)
        .groupBy(pickup_date(), hour(PICKUP).alias("pickup_hour"))
        .agg(
            count("*").alias("trips"),
            F.sum(when(is_plausible, col("trip_distance"))).alias("miles"),
            F.sum(when(is_plausible, seconds(duration()))).alias("seconds"),
        )
        .withColumn("day_of_week", weekday("pickup_date") + 1)
    )
    date_count = size(
        collect_set("pickup_date").over(Window.partitionBy("day_of_week"))
    )
    return (
        hourly_totals.withColumn("dates", date_count)
        .groupBy("day_of_week", "pickup_hour")
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(trips) / max(dates) AS trips_per_day"),
            expr("sum(miles) / (sum(seconds) / 3600) AS avg_speed_mph"),
        )
    )


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per day, rank and month-over-month growth for each zone and month."""
    monthly_counts = (
        dataset.all_month_trips(spark, data_dir)
        .groupBy(pickup_zone(), "source_month")
        .agg(count("*").alias("trips"))
        .withColumn("first_day", month_start(col("source_month")))
        .withColumn("trips_per_day", expr("trips / day(last_day(first_day))"))
    )
    zone_window = Window.partitionBy("pulocationid").orderBy("first_day")
    is_consecutive = lag("first_day").over(zone_window) == add_months("first_day", -1)
    growth = when(
        is_consecutive, col("trips_per_day") / lag("trips_per_day").over(zone_window)
    )
    rank = F.rank().over(Window.partitionBy("source_month").orderBy(desc("trips")))
    return monthly_counts.select(
        "pulocationid",
        "source_month",
        "trips",
        "trips_per_day",
        rank.alias("zone_rank"),
        growth.alias("growth_factor"),
    )


def rolling_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickups per zone, with a 7-day moving average and a 7-day lag."""
    zone_window = Window.partitionBy("pulocationid").orderBy("pickup_date")
    return (
        DailyDemand(dataset.month_trips(spark, data_dir))
        .gap_free()
        .withColumn("avg_7_days", avg("trips").over(zone_window.rowsBetween(-6, 0)))
        .withColumn("trips_week_before", lag("trips", 7).over(zone_window))
    )


def hourly_demand_spikes(
    spark: SparkSession, data_dir: str, min_trips: int = 5, spike_factor: float = 5
) -> DataFrame:
    """Return the hours in which a zone's pickups exceed `spike_factor` times its baseline.

    The baseline is the zone's mean for the same hour on all other days.
    """
    hourly_counts = materialize(
        dataset.month_trips(spark, data_dir)
        .groupBy(pickup_zone(), pickup_date(), hour(PICKUP).alias("hour"))
        .agg(count("*").alias("trips"))
    )
    baseline_days = hourly_counts.selectExpr(
        "nullif(count(DISTINCT pickup_date) - 1, 0)"
    ).scalar()
    trips = col("trips")
    baseline_total = col("on_other_days")
    total_trips = F.sum(trips).over(Window.partitionBy("pulocationid", "hour"))
    return (
        hourly_counts.withColumn("on_other_days", total_trips - trips)
        .filter(
            (trips >= min_trips)
            & (trips * baseline_days > spike_factor * baseline_total)
        )
        .select(
            "pulocationid",
            timestamp_at_hour(col("pickup_date"), col("hour")).alias("hour_start"),
            trips,
            (baseline_total / baseline_days).alias("usual_trips"),
        )
    )


def weather_impact_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips per day by borough and precipitation band, with the ratio to dry days."""
    demand = DailyDemand(dataset.month_trips(spark, data_dir))
    rain_band = f"""
        CASE WHEN precipitation IS NULL THEN 'unknown'
             WHEN precipitation >= {HEAVY_RAIN_MM} THEN 'heavy'
             WHEN precipitation > 0 THEN 'light'
             ELSE 'dry' END AS rain_band"""
    daily_bands = (
        demand.active_days()
        .join(
            aggregate_daily_weather(dataset.weather(spark, data_dir)),
            "pickup_date",
            "left",
        )
        .selectExpr("pickup_date", rain_band)
        .withColumn("day_count", count("*").over(Window.partitionBy("rain_band")))
    )
    dry_baseline = (
        "max(if(rain_band = 'dry', trips_per_day, NULL)) OVER (PARTITION BY borough)"
    )
    return (
        with_zone(
            demand.counts,
            dataset.zones(spark, data_dir),
            "pulocationid",
            borough="borough",
        )
        .join(daily_bands, "pickup_date")
        .groupBy("borough", "rain_band", "day_count")
        .agg(F.sum("trips").alias("trips"))
        .selectExpr("*", "trips / day_count AS trips_per_day")
        .selectExpr("*", f"trips_per_day / {dry_baseline} AS demand_vs_dry")
    )


def zone_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each zone's daily pickups with each weather metric."""
    demand = DailyDemand(dataset.month_trips(spark, data_dir))
    observations = (
        demand.with_weather(aggregate_daily_weather(dataset.weather(spark, data_dir)))
        .unpivot(["pulocationid", "trips"], list(WEATHER_METRICS), "metric", "value")
        .withColumn("trips", expr("if(value IS NULL, NULL, trips)"))
    )
    # The built-in corr raises an error in ANSI mode when either column is constant.
    correlation = f"""
        if(count(value) >= {_MIN_OBSERVATIONS}
               AND min(trips) < max(trips) AND min(value) < max(value),
           try_divide(covar_pop(trips, value), stddev_pop(trips) * stddev_pop(value)),
           NULL) AS correlation"""
    return observations.groupBy("pulocationid", "metric").agg(
        count("value").alias("day_count"), expr(correlation)
    )
