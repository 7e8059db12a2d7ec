"""Query entry points for warehouse models. Materialized models are written to the output lake and read back."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyops.catalog import DIMENSION_SOURCES, Catalog, open_catalog
from supplyops.curation.feed import Feed
from supplyops.curation.feeds import INVENTORY, SHIPMENTS
from supplyops.dashboards.scope import open_scope
from supplyops.functions.dates import months_before, run_time
from supplyops.lake import Lake
from supplyops.session import run_concurrently
from supplyops.warehouse import facts, reconcile
from supplyops.warehouse.snapshot import merge_extracts

_AUDIT_COLUMNS = ("etl_run_date", "etl_load_ts", "updated_at")


def stg_inventory(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the inventory staging view: dated stock counts, with monetary columns cast to decimal."""
    return (
        open_catalog(spark, data_dir, **options)
        .create_view("stg_inventory")
        .drop("etl_load_ts")
    )


def stg_shipments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the shipment staging view: placeholder carriers excluded, IDs standardised, amounts cast to decimal."""
    return (
        open_catalog(spark, data_dir, **options)
        .create_view("stg_shipments")
        .drop("etl_load_ts")
    )


def stg_procurement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the procurement staging view: dated orders with a positive quantity and amounts cast to decimal."""
    return (
        open_catalog(spark, data_dir, **options)
        .create_view("stg_procurement")
        .drop("etl_load_ts")
    )


def stg_suppliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the supplier staging view: suppliers with a name and a valid type, with string columns standardised."""
    return open_catalog(spark, data_dir, **options).create_view("stg_suppliers")


def supplier_snapshot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the supplier SCD2 history by backfilling extracts from prior months, then merging newer ones."""
    catalog = open_catalog(spark, data_dir, **options)
    history_table = catalog.output.warehouse.table("supplier_snapshot")
    for as_of_catalog in (_catalog_as_of_month_end(catalog, months_ago=1), catalog):
        merge_extracts(history_table, as_of_catalog.raw("suppliers_raw"))
    return history_table.read()


def dim_supplier(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the supplier dimension: one row per version, with surrogate key, effective timestamps and current flag."""
    return _store(open_catalog(spark, data_dir, **options), "dim_supplier")


def dim_hospital(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the hospital dimension from the facility master and any other shipment destinations."""
    return _store(open_catalog(spark, data_dir, **options), "dim_hospital")


def dim_product(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the product dimension from inventory and shipment products, matched by name, with a life-critical flag."""
    catalog = open_catalog(spark, data_dir, **options).keeping(
        "counted_products", "shipped_products"
    )
    return _store(catalog, "dim_product")


def fact_inventory(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fully refresh the inventory fact: every staged stock count with its four dimension keys."""
    catalog = open_catalog(spark, data_dir, **options).keeping(
        "hospital_keys", "supplier_keys"
    )
    return _store(catalog, "fact_inventory")


def fact_shipments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Fully refresh the shipment fact: every staged shipment with its five dimension keys."""
    catalog = open_catalog(spark, data_dir, **options).keeping(*DIMENSION_SOURCES)
    return _store(catalog, "fact_shipments")


def fact_procurement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build the procurement fact: every staged purchase order with its four dimension keys."""
    catalog = open_catalog(spark, data_dir, **options).keeping(*DIMENSION_SOURCES)
    return _store(catalog, "fact_procurement")


def operational_summary(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build daily inventory and delivery metrics per hospital, with the operational health score.

    The full table is materialized. Viewer, month and region filter only the returned rows, as on the dashboards.
    """
    scope = open_scope(spark, data_dir, **options)
    return scope.narrowed(
        _store(scope.tables.keeping("hospital_keys"), "operational_summary"), "kpi_date"
    )


def orphan_keys(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return hospital, supplier and product keys in the facts that are missing or inactive in the master data."""
    catalog = open_catalog(spark, data_dir, **options)
    catalog.keeping("curated_inventory", "curated_shipments").keeping(
        "counted_products", "shipped_products"
    )
    staged_by_fact = {
        "fact_inventory": catalog.stg_inventory,
        "fact_shipments": catalog.stg_shipments,
        "fact_procurement": catalog.stg_procurement,
    }
    return reconcile.find_orphan_keys(
        staged_by_fact, catalog.dim_hospital, catalog.supplier_keys, catalog.dim_product
    )


def _store(catalog: Catalog, model: str) -> DataFrame:
    return (
        catalog.output.warehouse.table(model)
        .publish(catalog.model(model))
        .drop(*_AUDIT_COLUMNS)
    )


def _build_key_lookups(
    catalog: Catalog, product_keys_model: str
) -> dict[str, DataFrame]:
    """Build the dimension key lookups once for reuse across loads."""
    catalog.without_copy_of(SHIPMENTS).keeping(*DIMENSION_SOURCES).keeping(
        "hospital_keys", product_keys_model
    )
    return {
        name: catalog.model(name)
        for name in ("hospital_keys", "supplier_keys", product_keys_model)
    }


def _catalog_as_of_month_end(catalog: Catalog, months_ago: int) -> Catalog:
    """Return the catalog as of the nightly run for the last day of an earlier month."""
    month_end = months_before(catalog.run_date, months_ago - 1) - timedelta(days=1)
    return Catalog(
        catalog.spark, catalog.data_dir, month_end, landed_before=run_time(month_end)
    )
