"""Classifiers for payment type and tipping.

All features are categorical or bucketed, so one pass aggregates the trips into a bounded number of
weighted examples. Training iterates over those examples without rescanning the trips.
"""

from collections.abc import Mapping

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from farelake.models.features import NO_LIMIT, clamp, assemble_features
from farelake.operators.conform import MAX_TRIP_MILES, filter_card_payments
from farelake.runtime import materialize, create_scratch_dir
from farelake.schema import CARD_PAYMENT, CHARGES, PICKUP
from farelake.sources import dataset

# Card, cash, no charge and dispute.
KNOWN_PAYMENT_TYPES = (1, 2, 3, 4)

_TIP_CATEGORICAL_FEATURES = {
    "zone": "pulocationid",
    "vendor": "vendorid",
    "hour": f"hour({PICKUP})",
}
_TIP_BUCKETED_FEATURES = {
    "riders": f"rint({clamp('passenger_count', 0, 6, 1)})",
    "miles": f"rint({clamp('trip_distance', 0, 25, 0)})",
}
_NUM_HASHED_FEATURES = 1 << 14

# L2 prior strength, divided by the trip count to get `regParam`. Limits overfitting on rare zones.
_TIP_PRIOR = 4.0

_RESIDUAL_AMOUNT_SQL = " - ".join(
    ["total_amount", *(clamp(name, -1e6, 1e6, 0) for name in CHARGES)]
)
_PAYMENT_BUCKETED_FEATURES = {
    "tip_sign": clamp("sign(tip_amount)", -1, 1, -2),
    "total_sign": clamp("sign(total_amount)", -1, 1, -2),
    "unlisted_charge": clamp(f"rint({_RESIDUAL_AMOUNT_SQL})", -1, 1, 0),
    "fare_band": f"rint(log2({clamp('fare_amount', 1, 256, 1)}))",
    "rate": f"rint({clamp('ratecodeid', 0, 6, 0)})",
    "vendor": clamp("vendorid", 0, 9, 0),
}


def _with_features(trips: DataFrame, feature_exprs: Mapping[str, str]) -> DataFrame:
    return trips.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )


def _build_weighted_examples(
    trips: DataFrame, feature_exprs: Mapping[str, str], label: Column
) -> DataFrame:
    grouped = _with_features(trips, feature_exprs).groupBy(
        *feature_exprs, label.cast("double").alias("label")
    )
    return materialize(grouped.agg(count("*").cast("double").alias("weight")))


def predict_tipping(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `tip_probability` using logistic regression on zone, vendor, hour, riders and miles."""
    feature_exprs = _TIP_CATEGORICAL_FEATURES | _TIP_BUCKETED_FEATURES
    examples_df = _build_weighted_examples(
        train_df, feature_exprs, col("tip_amount") > 0
    )
    trip_count, tipped_count = examples_df.selectExpr(
        "nvl(sum(weight), 0)", "nvl(sum(weight * label), 0)"
    ).first()
    if tipped_count in (0, trip_count):
        return trips.withColumn(
            "tip_probability", lit((tipped_count + 1) / (trip_count + 2))
        )
    hasher = FeatureHasher(
        inputCols=list(feature_exprs),
        categoricalCols=list(_TIP_CATEGORICAL_FEATURES),
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_TIP_PRIOR / trip_count,
        standardization=False,
        maxIter=NO_LIMIT,
        tol=1e-4,
    )
    # Save and reload to keep only the weights; a fresh model serializes its session to every task.
    model_path = f"{create_scratch_dir(trips.sparkSession, 'model')}/tipping"
    estimator.fit(hasher.transform(examples_df)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    predictions_df = model.transform(
        hasher.transform(_with_features(trips, feature_exprs))
    )
    probability = vector_to_array("probability")[1].alias("tip_probability")
    return predictions_df.select(*trips.columns, probability)


def predict_payment_types(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add `predicted_type` using a decision tree trained on the charges of labelled trips."""
    labelled_df = train_df.filter(col("payment_type").isin(*KNOWN_PAYMENT_TYPES))
    examples_df = _build_weighted_examples(
        labelled_df, _PAYMENT_BUCKETED_FEATURES, col("payment_type")
    )
    if examples_df.isEmpty():
        return trips.withColumn("predicted_type", lit(CARD_PAYMENT).cast("bigint"))
    features = assemble_features(_PAYMENT_BUCKETED_FEATURES)
    estimator = DecisionTreeClassifier(weightCol="weight", maxDepth=4, seed=0)
    model = estimator.fit(examples_df.select("label", "weight", features))
    predictions_df = model.transform(
        _with_features(trips, _PAYMENT_BUCKETED_FEATURES).select("*", features)
    )
    return predictions_df.selectExpr(
        *trips.columns, "bigint(prediction) AS predicted_type"
    )


def predict_card_tipping(
    spark: SparkSession,
    data_dir: str,
    train_month: str = "2021-02",
    predict_month: str = "2021-03",
) -> DataFrame:
    """Train on card payments in `train_month` and predict tipping for those in `predict_month`."""
    distance_in_range = col("trip_distance").between(0, MAX_TRIP_MILES)
    train_df, test_df = (
        filter_card_payments(
            dataset.read_trips_for_month(spark, data_dir, month)
        ).filter(distance_in_range)
        for month in (train_month, predict_month)
    )
    predictions_df = predict_tipping(train_df, test_df)
    return predictions_df.selectExpr(
        "record_id", "tip_amount > 0 AS tipped", "tip_probability"
    )


def impute_payment_type(
    spark: SparkSession,
    data_dir: str,
    train_month: str = "2021-02",
    predict_month: str = "2021-03",
) -> DataFrame:
    """Predict payment types for a month's trips and use them to impute unknown values."""
    payment_type = col("payment_type")
    known_type = when(payment_type.isin(*KNOWN_PAYMENT_TYPES), payment_type)
    predictions_df = predict_payment_types(
        dataset.read_trips_for_month(spark, data_dir, train_month),
        dataset.read_trips_for_month(spark, data_dir, predict_month),
    )
    return predictions_df.select(
        "record_id",
        known_type.alias("known_type"),
        "predicted_type",
        coalesce(known_type, "predicted_type").alias("filled_type"),
    )
