"""Linear regressions whose coefficients estimate meter tariffs and weather effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.functions.clock import seconds
from farelake.functions.numbers import zero_if_null
from farelake.models.features import is_weekend
from farelake.operators.conform import (
    duration,
    has_plausible_distance,
    has_plausible_duration,
)
from farelake.operators.demand import DailyDemand
from farelake.operators.enrich import aggregate_daily_weather
from farelake.operators.regression import least_squares
from farelake.schema import METERED_RATE
from farelake.sources import dataset


def fit_meter_tariff(
    spark: SparkSession, data_dir: str, min_trips: int = 10, max_fare: float = 500.0
) -> DataFrame:
    """Fit each vendor's base fare and per-mile and per-minute rates on plausible metered trips."""
    fare = col("fare_amount")
    metered_df = (
        dataset.month_trips(spark, data_dir)
        .filter((col("ratecodeid") == METERED_RATE) & (fare > 0) & (fare <= max_fare))
        .filter(has_plausible_distance() & has_plausible_duration())
        .withColumns(
            {"vendorid": zero_if_null("vendorid"), "minutes": seconds(duration()) / 60}
        )
    )
    predictors = {"per_mile": "trip_distance", "per_minute": "minutes"}
    return (
        least_squares(metered_df, ["vendorid"], "fare_amount", predictors)
        .withColumnsRenamed({"observations": "trips", "intercept": "base_fare"})
        .filter(col("trips") >= min_trips)
    )


def fit_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each zone's daily trips on temperature, precipitation, wind and a weekend flag."""
    demand = DailyDemand(dataset.month_trips(spark, data_dir))
    daily_df = demand.with_weather(
        aggregate_daily_weather(dataset.weather(spark, data_dir))
    )
    predictors = {
        "per_degree": "temp_max",
        "per_mm": "precipitation",
        "per_kmh": "wind_speed_max",
        "weekend_effect": is_weekend("pickup_date"),
    }
    coefficients_df = least_squares(daily_df, ["pulocationid"], "trips", predictors)
    return coefficients_df.withColumnRenamed("observations", "day_count").drop("rmse")
