"""Canonical measure definitions, shared by KPI tables, dashboards and streams.

Rates are always computed from additive counts, so a total is never an average of percentages.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    try_divide,
    zeroifnull,
)

from supplyops.config import FILL_RATE_WEIGHT_PCT, KPI_TARGETS, SLA_WEIGHT_PCT
from supplyops.functions.numbers import exact_sum, percent
from supplyops.operators.repeats import keep_latest

Percent = Callable[[Column, Column], Column]

# Composite key that identifies a stock position across inventory records.
STOCK_KEY = ("hospital_id", "product_id")


def is_stockout() -> Column:
    return col("stock_status") == "STOCKOUT"


def is_delivered() -> Column:
    return isnotnull("actual_delivery_date")


def filter_delivered(shipments: DataFrame) -> DataFrame:
    """Filter to delivered shipments, since only they have an SLA outcome."""
    return shipments.filter(is_delivered())


def get_current_positions(staged_inventory: DataFrame, run_date: date) -> DataFrame:
    """Return the latest inventory record per hospital and product as of the run date, regardless of age."""
    inventory_to_date = staged_inventory.filter(col("record_date") <= run_date)
    return keep_latest(
        inventory_to_date, STOCK_KEY, "record_date", [desc("inventory_id")]
    )


def stock_counts() -> list[Column]:
    """Return aggregate expressions for ``total_skus`` and ``stockout_count``."""
    return [
        count("*").alias("total_skus"),
        count_if(is_stockout()).alias("stockout_count"),
    ]


def critical_shortage_count() -> Column:
    """Count the inventory records that are out of stock or below safety stock."""
    return count_if("is_critical_shortage").alias("critical_shortage_count")


def delivery_counts(total_column: str = "delivered_count") -> list[Column]:
    """Return aggregates for delivered shipments (as ``total_column``), ``on_time_count`` and ``delayed_count``."""
    return [
        count("actual_delivery_date").alias(total_column),
        count_if("is_sla_met").alias("on_time_count"),
        count_if(~col("is_sla_met")).alias("delayed_count"),
    ]


def mean_score() -> Column:
    """Return the unweighted mean reliability score across suppliers."""
    return try_divide(exact_sum("reliability_score").cast("double"), count("*"))


def fill_rate(percent_fn: Percent = percent) -> Column:
    """Compute the in-stock percentage from the `stock_counts` columns."""
    in_stock = col("total_skus") - col("stockout_count")
    return percent_fn(in_stock, col("total_skus")).alias("inventory_fill_rate_pct")


def stockout_rate(percent_fn: Percent = percent) -> Column:
    """Compute the out-of-stock percentage from the `stock_counts` columns."""
    return percent_fn(col("stockout_count"), col("total_skus")).alias("stockout_pct")


def sla_rate(
    total_column: str = "delivered_count", percent_fn: Percent = percent
) -> Column:
    """Compute the percentage delivered by the scheduled date from the `delivery_counts` columns."""
    return percent_fn(col("on_time_count"), col(total_column)).alias("shipment_sla_pct")


def health_score() -> Column:
    """Compute the weighted mean of the `fill_rate` and `sla_rate` columns, treating null rates as 0."""
    fill_pct = zeroifnull("inventory_fill_rate_pct")
    sla_pct = zeroifnull("shipment_sla_pct")
    return ((fill_pct * FILL_RATE_WEIGHT_PCT + sla_pct * SLA_WEIGHT_PCT) / 100).alias(
        "operational_health_score"
    )


def meets_target(kpi: str) -> Column:
    """Check whether the named KPI column meets its target. Returns null for a null value."""
    target, value = KPI_TARGETS[kpi], col(kpi)
    if target.sense == "at_least":
        return value >= target.value
    return (F.abs(value) if target.sense == "within" else value) <= target.value


def breaches_alert_limit(kpi: str) -> Column:
    """Check whether the named KPI column breaches its alert threshold. Returns false if none is configured."""
    target, value = KPI_TARGETS[kpi], col(kpi)
    if target.alert_below is not None:
        return value < target.alert_below
    return lit(False) if target.alert_above is None else value > target.alert_above
