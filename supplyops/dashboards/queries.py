"""One query for each visual of the four dashboards.

In addition to the catalog options, each visual accepts ``viewer``, ``month`` and ``region``; see `scope.Scope`.
The last three reports cover all viewers or all slicer settings at once, and do not accept these filters.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from supplyops.catalog import open_catalog
from supplyops.curation.feeds import INVENTORY, SHIPMENTS
from supplyops.dashboards import (
    executive,
    inventory,
    logistics,
    security,
    slices,
    suppliers,
    viewers,
)
from supplyops.dashboards.scope import open_scope

TREND_MONTHS = 6
TREND_DAYS = 30


def executive_kpi_cards(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return fill rate, SLA, shortages and health score for the given month and region, or for all slicer settings."""
    scope = open_scope(spark, data_dir, **options)
    month = options.get("month")
    region = options.get("region")
    hospitals = scope.tables.keeping("dim_hospital").dim_hospital
    cards = executive.build_kpi_cards(
        scope.fact(INVENTORY), scope.fact(SHIPMENTS), hospitals
    )
    return (
        cards
        if month is None and region is None
        else executive.filter_cards_by_slicers(cards, month, region)
    )


def executive_six_month_trend(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return fill rate and shipment SLA for the six months ending with the selected month (default: the run month)."""
    scope = open_scope(spark, data_dir, **options)
    start_date, end_date = scope.months(TREND_MONTHS)
    inventory_df, shipments_df = (
        scope.staged(feed, start_date, end_date) for feed in (INVENTORY, SHIPMENTS)
    )
    return scope.shown(
        executive.compute_monthly_trend(
            inventory_df, shipments_df, start_date, TREND_MONTHS
        )
    )


def inventory_value_by_category(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return each category's share of the current on-hand inventory value."""
    return executive.compute_value_by_category(
        open_scope(spark, data_dir, **options).positions
    )


def stock_matrix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the fill rate per hospital and category, banded red, amber or green."""
    return inventory.build_fill_rate_matrix(
        open_scope(spark, data_dir, **options).counts
    )


def top_restock_urgency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top ten products by restock urgency across hospitals."""
    return inventory.get_most_urgent_products(
        open_scope(spark, data_dir, **options).positions
    )


def daily_fill_rate_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return daily fill and stockout rates for the 30 days up to the run date, or the selected month end if earlier."""
    scope = open_scope(spark, data_dir, **options)
    date_range = _get_trend_date_range(min(scope.months(1)[1], scope.tables.run_date))
    return scope.shown(
        inventory.compute_daily_fill_rate(
            scope.staged(INVENTORY, *date_range), *date_range
        )
    )


def critical_shortage_alerts(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the products whose latest inventory record at a hospital is out of stock or below safety stock."""
    return inventory.get_shortage_alerts(
        open_scope(spark, data_dir, **options).positions
    )


def shipment_kpi_cards(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row with total shipments, SLA, delayed shipments and average delivery days."""
    scope = open_scope(spark, data_dir, **options)
    return scope.shown(logistics.kpi_cards(scope.journeys))


def delayed_by_carrier(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank carriers by delayed shipment count, descending."""
    return logistics.rank_carriers(open_scope(spark, data_dir, **options).journeys)


def sla_heat_map(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return shipment SLA per month, with one column per priority."""
    return logistics.pivot_sla_by_month_and_priority(
        open_scope(spark, data_dir, **options).journeys
    )


def supplier_kpi_cards(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one row with the active supplier count, average reliability score and watch list size."""
    scope = open_scope(spark, data_dir, **options)
    return scope.shown(
        suppliers.kpi_cards(scope.supplier_scores, scope.tables.dim_supplier)
    )


def top_bottom_suppliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the top ten and bottom ten suppliers by reliability."""
    return suppliers.get_top_and_bottom_suppliers(
        open_scope(spark, data_dir, **options).supplier_scores
    )


def supplier_tier_distribution(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the distribution of suppliers and their deliveries across reliability tiers."""
    scope = open_scope(spark, data_dir, **options)
    return scope.shown(suppliers.compute_tier_distribution(scope.supplier_scores))


def supplier_watch_list(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the suppliers in the lowest reliability tier, enriched with their current master data."""
    scope = open_scope(spark, data_dir, **options)
    return suppliers.build_watch_list(scope.supplier_scores, scope.tables.dim_supplier)


def row_level_security(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each dashboard viewer's access level and visible row counts in both fact tables."""
    catalog = open_catalog(spark, data_dir, **options).keeping("dim_hospital")
    access = security.resolve_viewer_access(
        catalog.raw("report_viewers"), catalog.dim_hospital
    )
    return security.build_visibility_report(
        access, catalog.inventory_by_hospital, catalog.journeys_by_hospital
    )


def viewer_dashboards(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the headline metric of six panels for every viewer, with row-level security applied."""
    catalog = open_catalog(spark, data_dir, **options).without_copy_of(
        INVENTORY, SHIPMENTS
    )
    catalog.keeping("curated_inventory", "curated_shipments")
    access = security.resolve_viewer_access(
        catalog.raw("report_viewers"), catalog.keeping("dim_hospital").dim_hospital
    )
    return viewers.build_panels(
        catalog, access, _get_trend_date_range(catalog.run_date)[0]
    )


def executive_page_slices(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the executive page's trends, category values and supplier tiers for every slicer setting."""
    catalog = open_catalog(spark, data_dir, **options).without_copy_of(
        INVENTORY, SHIPMENTS
    )
    catalog.keeping("curated_inventory", "curated_shipments")
    sources = catalog.stg_inventory, catalog.stg_shipments, catalog.curated_shipments
    return slices.build_visuals(
        *sources,
        catalog.keeping("dim_hospital").dim_hospital,
        catalog.run_date,
        TREND_MONTHS
    )


# The visuals of each dashboard.
PAGES = {
    "executive": (
        executive_kpi_cards,
        executive_six_month_trend,
        inventory_value_by_category,
        supplier_tier_distribution,
    ),
    "inventory": (
        stock_matrix,
        top_restock_urgency,
        daily_fill_rate_trend,
        critical_shortage_alerts,
    ),
    "logistics": (shipment_kpi_cards, delayed_by_carrier, sla_heat_map),
    "suppliers": (
        supplier_kpi_cards,
        top_bottom_suppliers,
        supplier_tier_distribution,
        supplier_watch_list,
    ),
}


def page(
    name: str, spark: SparkSession, data_dir: str, **options
) -> dict[str, DataFrame]:
    """Return all visuals of a page in `PAGES`, keyed by name, for the same viewer, month and region."""
    return {
        visual.__name__: visual(spark, data_dir, **options) for visual in PAGES[name]
    }


def _get_trend_date_range(end_date: date) -> tuple[date, date]:
    return end_date - timedelta(days=TREND_DAYS - 1), end_date
