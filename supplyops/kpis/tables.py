"""The four daily KPI tables.

Each table defines additive totals, which can also be subtracted, and metrics derived from them.
The nightly job aggregates the totals from a curated table; a stream updates them per micro-batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when, zeroifnull

from supplyops import config
from supplyops.curation.feed import Feed
from supplyops.curation.feeds import INVENTORY, PROCUREMENT, SHIPMENTS
from supplyops.functions import numbers
from supplyops.functions.cases import assign_band
from supplyops.functions.dates import month_start, utc_midnight
from supplyops.functions.numbers import (
    to_hundredths,
    rounded_percent,
    rounded_ratio,
    variance_percent,
)
from supplyops.kpis import measures


class KpiTable(ABC):
    name: str
    category: str
    feed: Feed
    keys: tuple[str, ...]
    # Columns holding the curated row count and the table's primary monetary total.
    count_column: str
    amount_column: str

    @abstractmethod
    def totals(self, curated: DataFrame) -> DataFrame:
        """Aggregate additive totals by key. Totals are exact unless an amount reaches 10^18."""

    @abstractmethod
    def figures(self) -> list[Column | str]:
        """Return the output metric columns, derived from the totals."""

    def published(
        self, totals: DataFrame, run_date: date, *extra_columns: Column | str
    ) -> DataFrame:
        """Project the totals to the published schema, appending any ``extra_columns``."""
        metadata = lit(self.category).alias("kpi_category"), lit(
            run_date.isoformat()
        ).alias("etl_run_date")
        return totals.select(*self.keys, *self.figures(), *metadata, *extra_columns)

    def compute(self, curated: DataFrame, run_date: date) -> DataFrame:
        return self.published(self.totals(curated), run_date)


class InventoryKpis(KpiTable):
    """Fill rate, stockouts, shortages, units, value and urgency per day, category and hospital."""

    name, category, feed = "inventory_kpis", "INVENTORY", INVENTORY
    keys = ("record_date", "category", "hospital_id")
    count_column, amount_column = "total_skus", "total_inventory_value"

    def totals(self, curated: DataFrame) -> DataFrame:
        return curated.groupBy(*self.keys).agg(
            *measures.stock_counts(),
            measures.critical_shortage_count(),
            F.sum("quantity_on_hand").alias("total_units_on_hand"),
            *_amount_aggregates("inventory_value", "value_sum"),
            F.sum("restock_urgency_score").alias("urgency_sum"),
        )

    def figures(self) -> list[Column | str]:
        return [
            "total_skus",
            "stockout_count",
            "critical_shortage_count",
            "total_units_on_hand",
            _combined_amount("value_sum").alias("total_inventory_value"),
            _mean("urgency_sum", "total_skus").alias("avg_urgency_score"),
            measures.fill_rate(rounded_percent),
            measures.stockout_rate(rounded_percent),
        ]


class ShipmentKpis(KpiTable):
    """SLA rate, delays, delivery days and cost of delivered shipments per month, priority and carrier."""

    name, category, feed = "shipment_kpis", "SHIPMENT", SHIPMENTS
    keys = ("month", "priority", "carrier")
    count_column, amount_column = "total_shipments", "total_shipment_cost"

    def totals(self, curated: DataFrame) -> DataFrame:
        return (
            measures.filter_delivered(curated)
            .groupBy(_month_start_utc("ship_date"), "priority", "carrier")
            .agg(
                *measures.delivery_counts("total_shipments"),
                F.sum("actual_transit_days").alias("transit_sum"),
                F.sum("delivery_delay_days").alias("delay_sum"),
                *_amount_aggregates("shipment_cost", "cost_sum"),
                *_amount_aggregates("cost_per_unit", "unit_cost_sum"),
            )
        )

    def figures(self) -> list[Column | str]:
        return [
            "total_shipments",
            "on_time_count",
            "delayed_count",
            _mean("transit_sum", "total_shipments").alias("avg_delivery_days"),
            _mean("delay_sum", "total_shipments").alias("avg_delay_days"),
            _combined_amount("cost_sum").alias("total_shipment_cost"),
            _mean(_combined_amount("unit_cost_sum"), "total_shipments").alias(
                "avg_cost_per_unit"
            ),
            measures.sla_rate("total_shipments", rounded_percent),
        ]


class SupplierKpis(KpiTable):
    """Reliability score and tier per supplier, derived from on-time rate and mean delay.

    Early deliveries count as negative delay, so a score can exceed 100.
    """

    name, category, feed = "supplier_kpis", "SUPPLIER", SHIPMENTS
    keys = ("supplier_id", "supplier_name")
    count_column, amount_column = "total_shipments", "total_freight_cost"

    def totals(self, curated: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        return (
            measures.filter_delivered(curated)
            .groupBy(*extra_keys, *self.keys)
            .agg(
                *measures.delivery_counts("total_shipments"),
                F.sum("delivery_delay_days").alias("delay_sum"),
                *_amount_aggregates("cost_per_unit", "unit_cost_sum"),
                *_amount_aggregates("freight_cost", "freight_sum"),
            )
        )

    def figures(self) -> list[Column | str]:
        shipment_count = col("total_shipments")
        on_time_rate = rounded_percent(col("on_time_count"), shipment_count)
        # Scale both components to hundredths of a point times the shipment count so they remain integers.
        on_time_points = to_hundredths(on_time_rate) * shipment_count
        delay_points = (
            greatest(
                100 * shipment_count - config.POINTS_PER_DELAY_DAY * col("delay_sum"),
                lit(0),
            )
            * 100
        )
        weighted_points = (
            on_time_points * config.ON_TIME_WEIGHT_PCT
            + delay_points * config.DELAY_WEIGHT_PCT
        )
        score = rounded_ratio(
            weighted_points.cast("decimal(20,0)"), shipment_count * (100 * 100)
        )
        return [
            shipment_count,
            col("on_time_count").alias("on_time_deliveries"),
            _mean("delay_sum", "total_shipments").alias("avg_delay_days"),
            _mean(_combined_amount("unit_cost_sum"), "total_shipments").alias(
                "avg_cost_per_unit"
            ),
            _combined_amount("freight_sum").alias("total_freight_cost"),
            on_time_rate.alias("on_time_rate"),
            score.alias("reliability_score"),
            assign_band(score, config.TIER_MIN_SCORES, config.WATCH_LIST).alias(
                "reliability_tier"
            ),
        ]


class ProcurementKpis(KpiTable):
    """Orders, actual versus budgeted spend and cost variance per month and category, including cancelled orders."""

    name, category, feed = "procurement_kpis", "PROCUREMENT", PROCUREMENT
    keys = ("month", "category")
    count_column, amount_column = "total_orders", "actual_spend"

    def totals(self, curated: DataFrame) -> DataFrame:
        return curated.groupBy(_month_start_utc("order_date"), "category").agg(
            F.count("*").alias("total_orders"),
            *_amount_aggregates("total_order_value", "actual_sum"),
            *_amount_aggregates("budget_amount", "budget_sum"),
            F.count("total_order_value").alias("value_count"),
            *_amount_aggregates("cost_variance_pct", "variance_sum"),
            F.count("cost_variance_pct").alias("variance_count"),
            F.sum("quantity_ordered").alias("quantity_sum"),
            F.count("quantity_ordered").alias("quantity_count"),
        )

    def figures(self) -> list[Column | str]:
        # A sum is 0 once all of its values have been retracted, but it must be published as null.
        has_values = col("value_count") > 0
        has_quantities = col("quantity_count") > 0
        is_exact = (zeroifnull("oversize_actual_sum") == 0) & (
            zeroifnull("oversize_budget_sum") == 0
        )
        variance = when(
            is_exact, variance_percent(col("actual_sum"), col("budget_sum"))
        ).otherwise(
            variance_percent(
                _combined_amount("actual_sum"), _combined_amount("budget_sum")
            )
        )
        return [
            "total_orders",
            when(has_values, _combined_amount("actual_sum")).alias("actual_spend"),
            when(has_values, _combined_amount("budget_sum")).alias("budget_spend"),
            _mean(_combined_amount("variance_sum"), "variance_count").alias(
                "avg_cost_variance_pct"
            ),
            when(has_quantities, col("quantity_sum")).alias("total_units_ordered"),
            variance.alias("total_cost_variance_pct"),
        ]


INVENTORY_KPIS = InventoryKpis()
SHIPMENT_KPIS = ShipmentKpis()
SUPPLIER_KPIS = SupplierKpis()
PROCUREMENT_KPIS = ProcurementKpis()

KPI_TABLES = (INVENTORY_KPIS, SHIPMENT_KPIS, SUPPLIER_KPIS, PROCUREMENT_KPIS)


def _month_start_utc(date_column: str) -> Column:
    return utc_midnight(month_start(date_column)).alias("month")


def _amount_aggregates(column: str, sum_column: str) -> list[Column]:
    return [
        numbers.exact_sum(column).alias(sum_column),
        numbers.overflow_sum(column).alias(f"oversize_{sum_column}"),
    ]


def _combined_amount(sum_column: str) -> Column:
    return numbers.combine_sums(col(sum_column), col(f"oversize_{sum_column}"))


def _mean(total: Column | str, count: str) -> Column:
    return try_divide(total, count)
