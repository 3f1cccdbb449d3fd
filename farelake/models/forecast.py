"""Daily pickup forecasts per zone, modelled as a zone level times a citywide daily factor.

A single zone has too few trips to estimate weather or day-of-week effects, so the factor is fitted
on citywide totals. Each zone then needs only two parameters: its weekday and weekend levels.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p

from farelake.functions.clock import list_month_dates
from farelake.functions.numbers import finite
from farelake.models.features import clamp, is_weekend, one_hot, assemble_features
from farelake.operators.demand import DailyDemand, explode_date_range
from farelake.operators.enrich import aggregate_daily_weather
from farelake.runtime import materialize
from farelake.sources import dataset

_WEATHER_FEATURES = ("temp_max", "precipitation", "wind_speed_max")
_RIDGE_PENALTY = 0.02

# Pseudo-count that shrinks a zone's weekday and weekend levels toward its overall level.
_PRIOR_TRIPS = 20


def forecast_demand(
    history_df: DataFrame, weather: DataFrame, forecast_dates: Sequence[date]
) -> DataFrame:
    """Forecast `predicted_trips` per zone for consecutive dates after a gap-free daily history."""
    zone_window = Window.partitionBy("pulocationid")
    history_df = materialize(history_df)
    factors_df = _predict_city_factors(history_df, weather, forecast_dates)

    levels_df = (
        history_df.join(factors_df, "pickup_date")
        .groupBy("pulocationid", "weekend")
        .agg(F.sum("trips").alias("trips"), F.sum("factor").alias("exposure"))
        .withColumn(
            "overall",
            F.sum("trips").over(zone_window) / F.sum("exposure").over(zone_window),
        )
        .selectExpr(
            "pulocationid",
            "weekend",
            f"overall * (trips + {_PRIOR_TRIPS}) / (overall * exposure + {_PRIOR_TRIPS}) AS level",
        )
        .groupBy("pulocationid")
        .agg(expr("map_from_entries(collect_list(struct(weekend, level))) AS level"))
    )
    return (
        levels_df.select("*", explode_date_range(forecast_dates[0], forecast_dates[-1]))
        .join(factors_df, "pickup_date")
        .selectExpr(
            "pulocationid", "pickup_date", "level[weekend] * factor AS predicted_trips"
        )
    )


def _predict_city_factors(
    history_df: DataFrame, weather: DataFrame, forecast_dates: Sequence[date]
) -> DataFrame:
    """Predict citywide trips, as `factor`, for each historical and forecast date."""
    totals_df = history_df.groupBy("pickup_date").agg(
        log1p(F.sum("trips")).alias("label")
    )
    future_df = history_df.sparkSession.range(0, 1, 1, 1).select(
        explode_date_range(forecast_dates[0], forecast_dates[-1])
    )
    calendar_df = materialize(
        totals_df.unionByName(future_df, allowMissingColumns=True)
        .join(weather, "pickup_date", "left")
        .withColumns({metric: finite(col(metric)) for metric in _WEATHER_FEATURES})
        .withColumn("weekend", expr(is_weekend("pickup_date")))
    )
    train_df = calendar_df.filter("label IS NOT NULL")
    stats_exprs = (
        f"array(min({metric}), max({metric}), avg({metric}))"
        for metric in _WEATHER_FEATURES
    )
    day_count, *weather_stats = train_df.selectExpr("count(*)", *stats_exprs).first()
    if not day_count:
        return calendar_df.selectExpr("pickup_date", "weekend", "1D AS factor")
    # Clamp weather to the training range and impute missing values with the training mean.
    weather_exprs = [
        clamp(name, *stats)
        for name, stats in zip(_WEATHER_FEATURES, weather_stats)
        if None not in stats
    ]
    features = assemble_features(
        [*one_hot("weekday(pickup_date)", range(7)), *weather_exprs]
    )
    model = LinearRegression(regParam=_RIDGE_PENALTY).fit(
        train_df.select("label", features)
    )
    predictions_df = model.transform(
        calendar_df.select("pickup_date", "weekend", features)
    )
    return predictions_df.selectExpr(
        "pickup_date", "weekend", "exp(prediction) AS factor"
    )


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    train_month: str = "2021-02",
    predict_month: str = "2021-03",
) -> DataFrame:
    """Return each zone's forecast and actual daily pickups for `predict_month`."""
    demand = DailyDemand(dataset.month_trips(spark, data_dir))
    start_date, *_, end_date = list_month_dates(train_month)
    train_df = demand.counts.filter(
        f"pickup_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    weather = aggregate_daily_weather(dataset.weather(spark, data_dir))
    return (
        forecast_demand(
            demand.between(start_date, end_date, zones=train_df),
            weather,
            list_month_dates(predict_month),
        )
        .join(demand.counts, ["pulocationid", "pickup_date"], "left")
        .selectExpr(
            "pulocationid",
            "pickup_date",
            "nvl(trips, 0) AS actual_trips",
            "predicted_trips",
        )
    )
