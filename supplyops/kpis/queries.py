"""KPI query entry points. The four daily tables are written by run date and then read back."""

from pyspark.sql import DataFrame, SparkSession

from supplyops.catalog import Catalog, open_catalog
from supplyops.curation.feeds import INVENTORY, SHIPMENTS
from supplyops.kpis import targets
from supplyops.kpis.tables import (
    INVENTORY_KPIS,
    PROCUREMENT_KPIS,
    SHIPMENT_KPIS,
    SUPPLIER_KPIS,
    KpiTable,
)


def inventory_turnover(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the monthly inventory turnover ratio for each category."""
    catalog = _share_curated_feeds(
        open_catalog(spark, data_dir, **options).without_copy_of(INVENTORY, SHIPMENTS)
    )
    return targets.compute_inventory_turnover(
        catalog.stg_inventory, catalog.stg_shipments, catalog.named_products
    )


def critical_shortage_counts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Count shortages per day and hospital, and flag whether any involved a life-critical product."""
    catalog = _share_curated_feeds(open_catalog(spark, data_dir, **options))
    return targets.count_critical_shortages(catalog.stg_inventory, catalog.dim_product)


def life_critical_stockout_rate(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare the life-critical stockout rate with its target of 0. A null hospital or month marks a subtotal."""
    return targets.summarize_life_critical_stockouts(
        critical_shortage_counts(spark, data_dir, **options)
    )


def delivery_time_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the SLA rate, change in delays and mean delivery days versus target, per priority and month."""
    return targets.compute_delivery_trend(
        open_catalog(spark, data_dir, **options).journeys
    )


def shipment_sla_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the shipment SLA rate with its target by priority, carrier and hospital, including all subtotals."""
    return targets.compute_sla_by_segment(
        open_catalog(spark, data_dir, **options).journeys
    )


def kpi_target_evaluation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the value, target and status of each of the seven network-wide KPIs."""
    catalog = open_catalog(spark, data_dir, **options).keeping("curated_shipments")
    return targets.evaluate_targets(
        catalog.stg_inventory,
        catalog.stg_shipments,
        catalog.stg_procurement,
        catalog.supplier_scores,
    )


def _share_curated_feeds(catalog: Catalog) -> Catalog:
    """Curate each feed once and reuse it for both the product dimension and the rows joined to that dimension."""
    return catalog.keeping("curated_inventory", "curated_shipments").keeping(
        "counted_products", "shipped_products"
    )
