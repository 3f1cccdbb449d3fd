"""Tests comparing model fits with NumPy and evaluating predictions on a held-out month."""

import math
from datetime import timedelta

import numpy as np
import pytest

from farelake.models.anomalies import score_anomalies, score_trip_anomalies
from farelake.models.duration import predict_durations, predict_trip_duration
from farelake.models.fits import fit_meter_tariff, fit_weather_effects
from farelake.models.forecast import forecast_zone_demand
from farelake.models.payments import (
    impute_payment_type,
    predict_card_tipping,
    predict_payment_types,
    predict_tipping,
)
from farelake.models.profiles import cluster_profiles, cluster_zone_profiles
from farelake.operators.conform import (
    filter_card_payments,
    has_plausible_distance,
    has_plausible_duration,
)
from farelake.operators.enrich import aggregate_daily_weather
from farelake.schema import DROPOFF, PICKUP, ROUTE
from farelake.sources import dataset
from farelake.sources.duckdb_sql import (
    VALID_DISTANCE,
    VALID_DURATION,
    SECONDS,
    TRIPS,
    WEATHER_BY_DAY,
)
from tests.builders import (
    at,
    make_dataframe,
    collect_rows,
    trip,
    collect_values,
    write_tables,
)
from tests.comparison import sql_rows


def get_march_ids(data_dir: str, condition: str = "true") -> list[int]:
    query = (
        f"SELECT record_id FROM {TRIPS} WHERE source_month = '2021-03' AND {condition}"
    )
    return sorted(record_id for (record_id,) in sql_rows(query, data_dir))


def test_tariffs_match_numpy(spark, data_dir):
    vendors = sql_rows(
        f"""SELECT coalesce(vendorid, 0), list([1, trip_distance, {SECONDS} / 60, fare_amount])
        FROM {TRIPS} WHERE ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500
            AND {VALID_DISTANCE} AND {VALID_DURATION}
        GROUP BY 1 HAVING count(*) >= 10 ORDER BY 1""",
        data_dir,
    )
    fits = collect_rows(fit_meter_tariff(spark, data_dir))
    for fit, (vendor, rows) in zip(fits, vendors, strict=True):
        coefficients, (rss,), *_ = np.linalg.lstsq(
            np.array(rows)[:, :3], np.array(rows)[:, 3]
        )
        assert fit == pytest.approx(
            (vendor, len(rows), *coefficients, math.sqrt(rss / len(rows)))
        )


def test_weather_effects_match_numpy(spark, data_dir):
    features_by_day = dict(
        sql_rows(
            f"""SELECT pickup_date,
                [1, temp_max, precipitation, wind_speed_max, (isodow(pickup_date) > 5)::INT]
            FROM {WEATHER_BY_DAY} SEMI JOIN {TRIPS} USING (pickup_date)
            WHERE temp_max + precipitation + wind_speed_max IS NOT NULL""",
            data_dir,
        )
    )
    zones = sql_rows(
        f"SELECT zone_id, list(pickup_date) FROM {TRIPS} GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    fits = collect_rows(fit_weather_effects(spark, data_dir))
    for fit, (zone, pickups) in zip(fits, zones, strict=True):
        coefficients, *_ = np.linalg.lstsq(
            list(features_by_day.values()),
            [pickups.count(day) for day in features_by_day],
        )
        assert fit == pytest.approx(
            (zone, len(features_by_day), *coefficients), abs=1e-8
        )


@pytest.mark.parametrize(("size", "allowed"), [("sf0.001", 1.15), ("sf0.1", 0.9)])
def test_forecast_error_is_bounded_relative_to_prior_month_baseline(
    spark, samples, size, allowed
):
    data_dir = str(samples / size)
    forecast = forecast_zone_demand(spark, data_dir).toPandas()
    baseline_query = f"SELECT zone_id, count(*) / 28 FROM {TRIPS} WHERE source_month = '2021-02' GROUP BY 1"
    baseline = dict(sql_rows(baseline_query, data_dir))
    days_per_zone = forecast.groupby("pulocationid").pickup_date.nunique()
    assert days_per_zone.to_dict() == dict.fromkeys(baseline, 31)
    assert forecast.predicted_trips.between(0, 1e6).all()
    error = np.linalg.norm(forecast.actual_trips - forecast.predicted_trips)
    assert error <= allowed * np.linalg.norm(
        forecast.actual_trips - forecast.pulocationid.map(baseline)
    )


def test_forecast_handles_missing_weather_and_does_not_leak_holdout_data(
    spark, tmp_path
):
    steady_trips = [
        trip(n, at("2021-02-01") + timedelta(days=n // 2)) for n in range(56)
    ]
    surge_trips = [trip(100 + n, "2021-03-05") for n in range(500)]
    forecast_df = forecast_zone_demand(
        spark, write_tables(tmp_path, trip_records=steady_trips + surge_trips)
    )
    assert collect_values(forecast_df, "predicted_trips") == pytest.approx([2.0] * 31)
    assert collect_values(forecast_df, "actual_trips") == [0] * 30 + [500]


def test_forecast_preserves_demand_level_for_weekend_only_zone(spark, tmp_path):
    days = [at("2021-02-01") + timedelta(days=n) for n in range(59)]
    steady_trips = [trip(0, day) for day in days] * 200
    weekend_trips = [
        trip(0, day, pulocationid=9) for day in days if day.weekday() > 4
    ] * 100
    data_dir = write_tables(tmp_path, trip_records=steady_trips + weekend_trips)
    forecast = forecast_zone_demand(spark, data_dir).toPandas()
    weekend_forecast = forecast[
        (forecast.pulocationid == 9) & (forecast.actual_trips > 0)
    ]
    assert weekend_forecast.predicted_trips.between(90, 110).all()
    baseline = forecast.pulocationid.map({2: 200, 9: 800 / 28})
    error = np.linalg.norm(forecast.actual_trips - forecast.predicted_trips)
    assert error <= 0.9 * np.linalg.norm(forecast.actual_trips - baseline)


def test_duration_mae_is_at_most_half_of_median_baseline(spark, larger_data):
    result = predict_trip_duration(spark, larger_data).toPandas()
    valid_condition = f"{VALID_DISTANCE} AND {VALID_DURATION}"
    assert sorted(result.record_id) == get_march_ids(larger_data, valid_condition)
    ((median,),) = sql_rows(
        f"SELECT median({SECONDS}) FROM {TRIPS} WHERE source_month = '2021-02' AND {valid_condition}",
        larger_data,
    )
    mae = (result.actual_seconds - result.predicted_seconds).abs().mean(skipna=False)
    assert mae <= 0.5 * (result.actual_seconds - median).abs().mean()


def test_tipping_model_meets_auc_and_calibration_thresholds(spark, larger_data):
    result = predict_card_tipping(spark, larger_data).toPandas()
    positives = result.tipped.sum()
    negatives = (~result.tipped).sum()
    u_statistic = (
        result.tip_probability.rank()[result.tipped].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.68
    assert result.tip_probability.mean() == pytest.approx(
        result.tipped.mean(), abs=0.03
    )


def test_payment_type_accuracy_exceeds_always_card_baseline(spark, larger_data):
    result = impute_payment_type(spark, larger_data).toPandas()
    assert sorted(result.record_id) == get_march_ids(larger_data)
    assert (result.filled_type == result.known_type.fillna(result.predicted_type)).all()
    labelled = result.dropna()
    assert (labelled.predicted_type == labelled.known_type).mean() >= (
        labelled.known_type == 1
    ).mean() + 0.1


@pytest.mark.parametrize(
    "learn_from", ["true", "false"], ids=["awkward history", "no history"]
)
def test_models_score_edge_case_trips_without_target_columns(
    spark, data_dir, learn_from
):
    trips_df = dataset.month_trips(spark, data_dir)
    train_df = trips_df.where(learn_from)
    weather_df = aggregate_daily_weather(dataset.weather(spark, data_dir))

    valid_train_df = train_df.where(has_plausible_distance() & has_plausible_duration())
    features_df = trips_df.where(has_plausible_distance()).select(
        PICKUP, *ROUTE, "trip_distance"
    )
    durations = collect_values(
        predict_durations(valid_train_df, features_df, weather_df), "predicted_seconds"
    )
    assert len(durations) == features_df.count() and all(
        0 < x < math.inf for x in durations
    )

    tipping_df = predict_tipping(
        filter_card_payments(train_df), trips_df.drop("tip_amount", "total_amount")
    )
    assert all(0 < x < 1 for x in collect_values(tipping_df, "tip_probability"))

    payments_df = predict_payment_types(train_df, trips_df.drop("payment_type"))
    assert set(collect_values(payments_df, "predicted_type")) <= {1, 2, 3, 4}


def test_zone_clusters_are_a_fixed_point_of_k_means(spark, larger_data):
    zones = sql_rows(
        f"""SELECT pulocationid, list(hour({PICKUP})) FROM {TRIPS} WHERE pulocationid IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1""",
        larger_data,
    )
    result = collect_rows(cluster_zone_profiles(spark, larger_data))
    assert [row[:2] for row in result] == [(zone, len(hours)) for zone, hours in zones]
    zone_ids, _, clusters, distances = map(np.array, zip(*result))
    labels, assignments = np.unique(clusters, return_inverse=True)
    assert len(labels) == 4 and all(
        zone_ids[clusters == label].min() == label for label in labels
    )

    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zones]
    )
    centroids = np.array([profiles[clusters == label].mean(axis=0) for label in labels])
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[assignments], axis=1)
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )


@pytest.mark.parametrize("distinct", [1, 3])
def test_cluster_count_is_capped_at_distinct_profile_count(spark, distinct):
    profiles_df = spark.range(30).selectExpr(
        f"array(double(least(id, {distinct - 1})), 1D) AS profile"
    )
    assignments = set(
        collect_rows(cluster_profiles(profiles_df, 4), "cluster", "centre_distance")
    )
    assert assignments == {(cluster, 0.0) for cluster in range(distinct)}


def test_injected_anomalies_score_high_with_expected_reason(spark, larger_data):
    trips_df = dataset.month_trips(spark, larger_data)
    base_trip = (
        score_anomalies(trips_df).orderBy("anomaly_score", "record_id").first().asDict()
    )
    fare = base_trip["fare_amount"]
    total = base_trip["total_amount"]
    # Inject synthetic anomalies into copies of the trip with the lowest anomaly score.
    anomalies = {
        "duration": {DROPOFF: base_trip[PICKUP] + timedelta(hours=3)},
        "fare": {"fare_amount": fare + 150, "total_amount": total + 150},
        "total": {"total_amount": total + 700},
    }
    injected_trips = [
        base_trip | overrides | {"record_id": -n}
        for n, overrides in enumerate(anomalies.values(), 1)
    ]
    result_df = score_anomalies(
        trips_df.unionByName(make_dataframe(spark, injected_trips))
    )
    scores = result_df.select("record_id", "anomaly_score", "main_reason").toPandas()
    injected_scores = scores[scores.record_id < 0].sort_values(
        "record_id", ascending=False
    )
    assert list(injected_scores.main_reason) == list(anomalies)
    assert (injected_scores.anomaly_score > scores.anomaly_score.quantile(0.9)).all()


def test_every_trip_is_ranked_within_its_month(spark, data_dir):
    result = score_trip_anomalies(spark, data_dir).toPandas()
    assert sorted(result.record_id) == collect_values(
        dataset.month_trips(spark, data_dir), "record_id"
    )
    assert result.anomaly_score.between(0, 1000).all()
    ranks = result.groupby("source_month").anomaly_score.rank(
        method="min", ascending=False
    )
    assert (result.anomaly_rank == ranks).all()
