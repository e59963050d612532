"""Estimate the probability that a trip was paid by card rather than cash.

Tips and totals are excluded to avoid target leakage, since cash tips are not recorded. All features are
categorical, so trips with identical features are aggregated in one pass, and the logistic regression
trains on the count-weighted groups instead of individual trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.plans.star.models import with_zones
from cabstand.scratch import materialize

CARD, CASH = 1, 2

# FeatureHasher ignores nulls, so a trip with missing values is scored on its remaining features.
_FEATURE_EXPRS = {
    "trait_service": "service_type",
    "trait_borough": "pickup_borough",
    "trait_zone": "pickup_zone",
    "trait_hours": "hour(pickup_datetime) div 2",
    "trait_passengers": "IF(passenger_count BETWEEN 0 AND 9, passenger_count, NULL)",
    "trait_fare": "floor(2 * ln(IF(abs(fare_amount) BETWEEN 1 AND 1000, abs(fare_amount), NULL)))",
}
# L2 regularization strength, in trips per coefficient. It stabilizes rare zones and weakens as the data grows.
_PRIOR_STRENGTH = 10.0


def fit_card_model(trips: DataFrame, locations: DataFrame) -> PipelineModel:
    """Fit the classifier on trips paid by card or cash."""
    training = _with_features(
        trips.filter(col("payment_type").isin(CARD, CASH)), locations
    )
    label = (col("payment_type") == CARD).cast("double").alias("label")
    counts = materialize(training.groupBy(*_FEATURE_EXPRS, label).count())
    total_trips = counts.agg(F.sum("count")).first()[0]
    if not total_trips:
        raise ValueError("there are no card or cash trips to learn from")
    feature_columns = list(_FEATURE_EXPRS)
    hasher = FeatureHasher(
        inputCols=feature_columns,
        categoricalCols=feature_columns,
        outputCol="features",
        numFeatures=2**14,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / total_trips,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(counts)


def score_card_payment(
    model: PipelineModel, trips: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``card_probability`` to every trip."""
    scored = model.transform(_with_features(trips, locations))
    return scored.select(
        *trips.columns, vector_to_array("probability")[1].alias("card_probability")
    )


def _with_features(trips: DataFrame, locations: DataFrame) -> DataFrame:
    trips_with_zones = with_zones(trips, locations, ("pickup",))
    return trips_with_zones.withColumns(
        {name: F.expr(expr) for name, expr in _FEATURE_EXPRS.items()}
    )
