"""Query entry points for the models. Each trains on data before the last two months and scores those months."""

from pyspark.sql import DataFrame, SparkSession

from supplyops.catalog import Catalog, open_catalog
from supplyops.functions.dates import months_before
from supplyops.prediction.jobs import train_and_score


def late_shipment_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each recent shipment's probability of missing its scheduled date, with the actual outcome."""
    return _get_predictions(open_catalog(spark, data_dir, **options), "late_shipments")


def shortage_risk_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the probability that a critical shortage follows each recent stock count, with the actual outcome."""
    return _get_predictions(open_catalog(spark, data_dir, **options), "shortage_risk")


def freight_cost_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the freight charge for shipments that lack one, and for a holdout of recent shipments."""
    return _get_predictions(open_catalog(spark, data_dir, **options), "freight")


def _get_predictions(tables: Catalog, model_name: str) -> DataFrame:
    return train_and_score(
        model_name, tables, tables.output, cutoff=months_before(tables.run_date, 1)
    )
