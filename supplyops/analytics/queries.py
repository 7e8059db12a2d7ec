"""Query entry points for the analytics package."""

from pyspark.sql import DataFrame, SparkSession

from supplyops.analytics import (
    deliveries,
    orders,
    replenishment,
    shortages,
    sketches,
    suppliers,
)
from supplyops.catalog import open_catalog


def stockout_episodes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the start date and duration of each stockout episode, per hospital and product."""
    return shortages.find_stockout_episodes(
        open_catalog(spark, data_dir, **options).stg_inventory
    )


def shortage_inbound_cover(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each current shortage with its inbound shipments and the overstock at other hospitals."""
    catalog = open_catalog(spark, data_dir, **options)
    return shortages.compute_shortage_coverage(
        catalog.positions, catalog.stg_shipments, catalog.run_date
    )


def days_of_supply(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return daily usage and the stockout date projected from the latest count, per hospital and product."""
    catalog = open_catalog(spark, data_dir, **options)
    return replenishment.days_of_supply(catalog.stg_inventory, catalog.run_date)


def stock_transfer_plan(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return proposed transfer quantities per product from overstocked hospitals to hospitals with a shortage."""
    catalog = open_catalog(spark, data_dir, **options)
    return replenishment.plan_transfers(catalog.positions, catalog.hospital_keys)


def overstock_exposure(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the value and duration of current overstock, per hospital and product."""
    catalog = open_catalog(spark, data_dir, **options)
    return replenishment.compute_overstock_exposure(
        catalog.stg_inventory, catalog.run_date
    )


def supplier_scorecard(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row per supplier with stockout, delivery and spend metrics."""
    catalog = open_catalog(spark, data_dir, **options)
    return suppliers.build_scorecard(
        catalog.stg_inventory,
        catalog.stg_shipments,
        catalog.stg_procurement,
        catalog.dim_supplier,
    )


def sla_by_supplier_tier_at_ship_date(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return monthly SLA by supplier tier as of the ship date, to show whether buyer ratings predict performance."""
    catalog = open_catalog(spark, data_dir, **options)
    return suppliers.compute_sla_by_tier_at_ship_date(
        catalog.journeys, catalog.dim_supplier
    )


def supplier_tier_changes(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return supplier upgrades and downgrades per month and tier transition."""
    return suppliers.summarize_tier_changes(
        open_catalog(spark, data_dir, **options).dim_supplier
    )


def supplier_duplicate_groups(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Map each supplier id to the group of ids that appear to be the same company."""
    return suppliers.find_duplicate_groups(
        open_catalog(spark, data_dir, **options).raw("suppliers_raw")
    )


def sla_by_promised_days(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return on-time rates against both the scheduled date and the transit days promised for each priority."""
    return deliveries.compare_sla_to_promised_days(
        open_catalog(spark, data_dir, **options).journeys
    )


def sla_by_weekday(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the SLA rate and average delivery days by ship weekday and by delivery weekday."""
    catalog = open_catalog(spark, data_dir, **options)
    return deliveries.count_deliveries_by_weekday(catalog.journeys, catalog.dim_date)


def procurement_spend_coverage(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the share of monthly order spend that is reported after deduplicating to one line per order."""
    catalog = open_catalog(spark, data_dir, **options)
    return orders.compute_spend_coverage(
        catalog.raw("procurement_raw"), catalog.curated_procurement
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of transit days per priority and carrier."""
    return sketches.compute_delivery_percentiles(
        open_catalog(spark, data_dir, **options).journeys
    )


def approx_distinct_products(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate distinct counts of stocked and out-of-stock products by hospital and month, with subtotals."""
    return sketches.distinct_products(
        open_catalog(spark, data_dir, **options).stg_inventory
    )
