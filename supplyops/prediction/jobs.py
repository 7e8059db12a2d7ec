"""Model training and scoring jobs, which can run on different days."""

from datetime import date
from types import ModuleType
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from supplyops.catalog import Catalog
from supplyops.lake import Lake
from supplyops.prediction import freight, late_shipments, shortage_risk
from supplyops.sources.scratch import materialize


class ModelSpec(NamedTuple):
    """A model's module and its input table for training and scoring."""

    method: ModuleType
    table: str


MODELS = {
    "late_shipments": ModelSpec(late_shipments, "curated_shipments"),
    "shortage_risk": ModelSpec(shortage_risk, "stg_inventory"),
    "freight": ModelSpec(freight, "curated_shipments"),
}


def train_and_score(name: str, tables: Catalog, lake: Lake, cutoff: date) -> DataFrame:
    """Train on data known before the cutoff, save the model to the lake, and score the other rows."""
    module, table_name = MODELS[name]
    features_df = materialize(module.with_features(tables.model(table_name)))
    model = module.train(features_df, cutoff)
    model.write().overwrite().save(lake.model_path(name, cutoff))
    return module.score(model, features_df, cutoff)


def score_with_stored_model(
    name: str, tables: Catalog, lake: Lake, cutoff: date
) -> DataFrame:
    """Score the current data with the model that an earlier run trained for the cutoff."""
    module, table_name = MODELS[name]
    model = PipelineModel.load(lake.model_path(name, cutoff))
    return module.score(model, module.with_features(tables.model(table_name)), cutoff)
