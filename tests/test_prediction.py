"""Test the prediction models for holdout accuracy and data leakage."""

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from supplyops.catalog import open_catalog
from supplyops.prediction import queries
from supplyops.prediction.jobs import MODELS, score_with_stored_model, train_and_score
from tests.comparison import assert_same_rows
from tests.rows import RUN_DATE, write_valid_inputs, values

CUTOFF = date(2024, 5, 1)
PREDICTION_COLUMNS = {
    "late_shipments": "late_probability",
    "shortage_risk": "shortage_probability",
    "freight": "estimated_freight_cost",
}


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.fixture(scope="module")
def history(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


def test_late_shipment_model_meets_auc_and_calibration_thresholds(spark, history):
    labeled_pdf = (
        queries.late_shipment_model(spark, history)
        .where("is_late IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    assert len(labeled_pdf) >= 500
    assert roc_auc(labeled_pdf.late_probability, labeled_pdf.is_late) >= 0.70
    assert labeled_pdf.late_probability.mean() == pytest.approx(
        labeled_pdf.is_late.mean(), abs=0.08
    )


def test_shortage_risk_model_meets_auc_threshold(spark, history):
    labeled_pdf = (
        queries.shortage_risk_model(spark, history)
        .where("next_is_short IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    assert len(labeled_pdf) >= 1000
    assert roc_auc(labeled_pdf.shortage_probability, labeled_pdf.next_is_short) >= 0.80


def test_freight_model_meets_holdout_error_threshold(spark, history):
    holdout_pdf = (
        queries.freight_cost_model(spark, history)
        .where("row_role = 'HOLDOUT'")
        .toArrow()
        .to_pandas()
    )
    assert len(holdout_pdf) >= 500
    assert (
        holdout_pdf.estimated_freight_cost / holdout_pdf.freight_cost - 1
    ).abs().median() <= 0.35


@pytest.mark.parametrize("name", MODELS)
def test_model_without_training_data_is_saved_and_reproduces_scores(
    spark, lake, tmp_path, name
):
    catalog = open_catalog(spark, write_valid_inputs(tmp_path / "inputs"))
    # Match production, where the session has already written a table.
    lake.kpis("any", RUN_DATE).replace(spark.range(1))
    scores_df = train_and_score(name, catalog, lake, CUTOFF)
    (prediction,) = values(scores_df, PREDICTION_COLUMNS[name])
    assert 0 < prediction < math.inf
    assert_same_rows(score_with_stored_model(name, catalog, lake, CUTOFF), scores_df)


@pytest.mark.parametrize(
    ("name", "outcome"),
    [
        (
            "late_shipments",
            {"is_sla_met": False, "actual_delivery_date": date(2024, 1, 1)},
        ),
        ("freight", {"freight_cost": 1e6}),
    ],
)
def test_shipment_label_does_not_leak_into_prediction(spark, odd_dir, name, outcome):
    estimator = MODELS[name].method
    curated_df = (
        open_catalog(spark, odd_dir).keeping("curated_shipments").curated_shipments
    )
    is_scored = col("ship_date") >= CUTOFF
    overrides = {
        column: when(is_scored, value).otherwise(col(column))
        for column, value in outcome.items()
    }

    def train_and_predict(df):
        features_df = estimator.with_features(df)
        return estimator.score(
            estimator.train(features_df, CUTOFF), features_df, CUTOFF
        ).select("shipment_id", PREDICTION_COLUMNS[name])

    baseline_df = train_and_predict(curated_df)
    assert all(
        0 <= prediction < math.inf
        for prediction in values(baseline_df, PREDICTION_COLUMNS[name])
    )
    assert_same_rows(
        train_and_predict(curated_df.withColumns(overrides).repartition(3)), baseline_df
    )


def test_future_inventory_records_do_not_leak_into_features(spark, odd_dir):
    staged_df = open_catalog(spark, odd_dir).stg_inventory
    is_before_june = col("record_date") < date(2024, 6, 1)
    with_features = MODELS["shortage_risk"].method.with_features
    with_future_df = with_features(staged_df).where(is_before_june)
    without_future_df = with_features(staged_df.where(is_before_june))
    assert_same_rows(
        *(
            df.drop("next_date", "next_is_short")
            for df in (with_future_df, without_future_df)
        )
    )
