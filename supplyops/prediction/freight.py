"""Estimate missing freight charges, which curation fills with zeros.

Freight follows a power law in weight, scaled by a carrier factor and a destination factor, so its
logarithm is fitted by least squares. Where weight is missing, quantity and value serve as proxies.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from supplyops.operators.spines import create_local_df
from supplyops.schemas import DOUBLE, schema_of

_NUMERIC_FEATURES = (
    "log_weight",
    "unweighed",
    "unweighed_log_quantity",
    "unweighed_log_value",
)
# Few enough hash buckets for the normal equation solver, which fits the model in one pass over the shipments.
_HASH_BUCKETS = {"carrier": 64, "hospital_id": 1024}
_MAX_ABS_LOG = 30.0
_RIDGE_PENALTY = 1e-4


def with_features(shipments: DataFrame) -> DataFrame:
    """Return the features and freight charge of each curated shipment."""
    weight_missing = isnull(log("weight_kilograms")).cast("double")
    proxies = (
        weight_missing * _safe_log(name)
        for name in ("quantity_shipped", "shipment_cost")
    )
    features_df = shipments.withColumns(
        dict(
            zip(
                _NUMERIC_FEATURES,
                (_safe_log("weight_kilograms"), weight_missing, *proxies),
            )
        )
    )
    return features_df.select(
        "shipment_id", "ship_date", "freight_cost", *_HASH_BUCKETS, *_NUMERIC_FEATURES
    )


def train(features_df: DataFrame, cutoff: date) -> PipelineModel:
    """Train on shipments sent before the cutoff that have a freight charge."""
    spark = features_df.sparkSession
    examples = features_df.filter(_is_training_row(cutoff)).select(
        *_HASH_BUCKETS,
        *_NUMERIC_FEATURES,
        _clip_log(log("freight_cost")).alias("label"),
        lit(1.0).alias("weight"),
    )
    # Add two examples with negligible sample weight so the fit is defined when there is no training data.
    prior_schema = schema_of(
        **dict.fromkeys((*_NUMERIC_FEATURES, "label", "weight"), DOUBLE)
    )
    prior = create_local_df(
        spark,
        [(*[value] * len(_NUMERIC_FEATURES), value, 1e-6) for value in (0.0, 1.0)],
        prior_schema,
    )
    hashers = [
        FeatureHasher(
            inputCols=[name], outputCol=f"{name}_slots", numFeatures=num_buckets
        )
        for name, num_buckets in _HASH_BUCKETS.items()
    ]
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, *(hasher.getOutputCol() for hasher in hashers)],
        outputCol="features",
    )
    regression = LinearRegression(
        weightCol="weight",
        solver="normal",
        regParam=_RIDGE_PENALTY,
        standardization=False,
    )
    training_df = examples.unionByName(prior, allowMissingColumns=True)
    return Pipeline(stages=[*hashers, assembler, regression]).fit(training_df)


def score(model: PipelineModel, features_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate freight for shipments outside the training set: those MISSING a charge, and a HOLDOUT for evaluation."""
    return model.transform(features_df.filter(~_is_training_row(cutoff))).select(
        "shipment_id",
        when(col("freight_cost") > 0, "HOLDOUT").otherwise("MISSING").alias("row_role"),
        "freight_cost",
        greatest(F.round(exp(_clip_log(col("prediction"))), 2), lit(0.01)).alias(
            "estimated_freight_cost"
        ),
    )


def _is_training_row(cutoff: date) -> Column:
    return (col("freight_cost") > 0) & (col("ship_date") < cutoff)


def _safe_log(name: str) -> Column:
    """Return a column's logarithm clipped to a finite range, or 0 where it is undefined."""
    return _clip_log(zeroifnull(log(name)))


def _clip_log(log_value: Column) -> Column:
    return least(greatest(log_value, lit(-_MAX_ABS_LOG)), lit(_MAX_ABS_LOG))
