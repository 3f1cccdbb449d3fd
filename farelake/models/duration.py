"""Trip duration prediction from features available at pickup time.

A linear model predicts log duration from distance, hour of day and precipitation. Its residuals
are averaged per zone to adjust for zones that are slower or faster than average.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, log

from farelake.functions.clock import seconds
from farelake.models.features import clamp, is_weekend, one_hot, assemble_features
from farelake.operators.conform import (
    MAX_TRIP_DURATION,
    duration,
    pickup_date,
    has_plausible_distance,
    has_plausible_duration,
)
from farelake.operators.enrich import aggregate_daily_weather
from farelake.runtime import materialize
from farelake.schema import PICKUP, ROUTE
from farelake.sources import dataset

_REGRESSION_TERMS = ("log_miles", "log_miles * log_miles", "wetness")

# Slots 0-23 are weekday hours and 24-47 are weekend hours.
_HOUR_SLOTS = range(48)
_RIDGE_PENALTY = 1e-3

# Shrinkage strength: a zone with this many trips has its effect halved.
_PRIOR_TRIPS = 50

# Fallback pace (12 mph) used when there is no training data.
_SECONDS_PER_MILE = 300


def predict_durations(
    train_df: DataFrame, trips: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add `predicted_seconds` to trips. Distances in `train_df` and `trips` must be positive."""
    precipitation_df = materialize(weather.select("pickup_date", "precipitation"))
    examples_df = _with_features(train_df, precipitation_df).withColumn(
        "label", log(seconds(duration()))
    )
    citywide_sql = _fit_citywide(examples_df)

    # Clamp residuals so that an outlier, such as a meter left running, doesn't bias its zone.
    residuals_df = examples_df.selectExpr(
        *ROUTE, f"least(greatest(label - {citywide_sql}, -1), 1) AS residual"
    )
    zone_effects_df = materialize(
        residuals_df.unpivot("residual", list(ROUTE), "trip_end", "zone")
        .groupBy("trip_end", "zone")
        .agg(expr(f"sum(residual) / (count(*) + {_PRIOR_TRIPS}) AS effect"))
    )
    features_df = _with_features(trips, precipitation_df)
    for zone_col in ROUTE:
        lookup_df = zone_effects_df.filter(col("trip_end") == zone_col).drop("trip_end")
        features_df = features_df.join(
            lookup_df.toDF(zone_col, f"{zone_col}_effect"), zone_col, "left"
        )
    log_seconds = " + ".join(
        [citywide_sql, *(f"nvl({zone_col}_effect, 0)" for zone_col in ROUTE)]
    )
    max_log_seconds = math.log(MAX_TRIP_DURATION.total_seconds())
    return features_df.selectExpr(
        *trips.columns,
        f"exp(least(greatest({log_seconds}, 0), {max_log_seconds})) AS predicted_seconds",
    )


def _with_features(trips: DataFrame, precipitation_df: DataFrame) -> DataFrame:
    joined_df = trips.withColumn("pickup_date", pickup_date()).join(
        precipitation_df, "pickup_date", "left"
    )
    return joined_df.selectExpr(
        "*",
        f"hour({PICKUP}) + if({is_weekend('pickup_date')}, 24, 0) AS slot",
        "ln(trip_distance + 0.1) AS log_miles",
        f"log1p({clamp('precipitation', 0, 100, 0)}) AS wetness",
    )


def _fit_citywide(examples_df: DataFrame) -> str:
    """Fit log duration and return it as SQL. Similar trips are pre-aggregated to reduce rows."""
    aggregated_df = materialize(
        examples_df.groupBy(
            "slot", expr("rint(2 * wetness)"), expr("rint(5 * log_miles)")
        )
        .agg(
            *(avg(name).alias(name) for name in ("label", "log_miles", "wetness")),
            count("*").alias("trips"),
        )
        .select("slot", "label", "log_miles", "wetness", "trips")
    )
    if aggregated_df.isEmpty():
        return f"(log_miles + ln({_SECONDS_PER_MILE}))"
    estimator = LinearRegression(
        weightCol="trips", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = estimator.fit(
        aggregated_df.select(
            "label",
            "trips",
            assemble_features([*_REGRESSION_TERMS, *one_hot("slot", _HOUR_SLOTS)]),
        )
    )
    coefficients = [f"{coef}D" for coef in model.coefficients.toArray().tolist()]
    weighted_terms = (
        f"{coef} * {term}" for coef, term in zip(coefficients, _REGRESSION_TERMS)
    )
    slot_effect = f"array({', '.join(coefficients[len(_REGRESSION_TERMS) :])})[slot]"
    return f"({model.intercept}D + {' + '.join(weighted_terms)} + {slot_effect})"


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    train_month: str = "2021-02",
    predict_month: str = "2021-03",
) -> DataFrame:
    """Train on plausible trips in `train_month` and predict durations for `predict_month`."""
    weather = aggregate_daily_weather(dataset.weather(spark, data_dir))
    train_df, test_df = (
        dataset.read_trips_for_month(spark, data_dir, month).filter(
            has_plausible_distance() & has_plausible_duration()
        )
        for month in (train_month, predict_month)
    )
    return predict_durations(train_df, test_df, weather).select(
        "record_id", seconds(duration()).alias("actual_seconds"), "predicted_seconds"
    )
