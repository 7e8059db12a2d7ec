"""Queries over the raw CSV lines stored in the ``landing_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from supplyops.catalog import Catalog, open_catalog
from supplyops.sources.csv import LandedLines
from supplyops.sources.inference import infer_columns
from supplyops.sources.raw import bind_fields


def read_inventory_csv(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read all landed inventory records, mapping fields by position. Malformed numbers become null."""
    return _read_landed(open_catalog(spark, data_dir, **options), "inventory")


def read_shipments_csv(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read all landed shipment lines, mapping fields by position. Free text in numeric fields becomes null."""
    return _read_landed(open_catalog(spark, data_dir, **options), "shipments")


def read_procurement_csv(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Read all landed order lines, mapping fields by each file's header names."""
    return _read_landed(open_catalog(spark, data_dir, **options), "procurement")


def landing_schema_inference(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each column of the landed files, with its inferred type and a schema drift flag."""
    return infer_columns(
        LandedLines(open_catalog(spark, data_dir, **options).raw("landing_lines"))
    )


def _read_landed(catalog: Catalog, entity: str) -> DataFrame:
    files = LandedLines(catalog.raw("landing_lines").filter(col("entity") == entity))
    return bind_fields(files, f"{entity}_raw").drop("landed_at")
