"""Predict which new shipments are likely to miss their scheduled date."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from supplyops.prediction.classifier import fit_classifier, predicted_probability

# Use only features known at dispatch time.
FEATURES = ("supplier_name", "carrier", "hospital_id", "vendor_inco_term", "priority")
_HASH_BITS = 16


def with_features(shipments: DataFrame) -> DataFrame:
    """Return the features and label of each curated shipment. The label is null until delivery."""
    is_late = (~col("is_sla_met")).alias("is_late")
    return shipments.select(
        "shipment_id", "ship_date", "actual_delivery_date", *FEATURES, is_late
    )


def train(features_df: DataFrame, cutoff: date) -> PipelineModel:
    """Train on shipments sent and delivered before the cutoff."""
    training_df = features_df.filter(
        (col("ship_date") < cutoff) & (col("actual_delivery_date") < cutoff)
    )
    return fit_classifier(training_df, FEATURES, col("is_late"), _HASH_BITS)


def score(model: PipelineModel, features_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the late probability and the label, if known, of each shipment sent on or after the cutoff."""
    return model.transform(features_df.filter(col("ship_date") >= cutoff)).select(
        "shipment_id", predicted_probability().alias("late_probability"), "is_late"
    )
