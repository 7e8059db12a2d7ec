"""Staging views that filter curated data to valid rows and cast monetary columns to decimal.

Amounts that overflow their decimal type become null; the row is retained.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from supplyops.config import PLACEHOLDER_CARRIERS, SUPPLIER_TYPES
from supplyops.functions.text import clean_lower, clean_upper
from supplyops.schemas import STRING, SUPPLIER_FIELDS

_INVENTORY_MONEY_TYPES = {
    "unit_cost": "decimal(10,4)",
    "inventory_value": "decimal(14,2)",
}
_SHIPMENT_MONEY_TYPES = {
    "shipment_cost": "decimal(12,2)",
    "cost_per_unit": "decimal(10,4)",
    "freight_cost": "decimal(12,2)",
}
_PROCUREMENT_MONEY_TYPES = {
    "unit_price": "decimal(10,4)",
    "total_order_value": "decimal(14,2)",
    "budget_amount": "decimal(14,2)",
    "cost_variance_pct": "decimal(6,2)",
}
MONEY_TYPES = _INVENTORY_MONEY_TYPES | _SHIPMENT_MONEY_TYPES | _PROCUREMENT_MONEY_TYPES
_SHIPMENT_COLUMNS = (
    "shipment_id",
    "supplier_id",
    "supplier_name",
    "hospital_id",
    "destination_country",
    "ship_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "priority",
    "carrier",
    "delivery_performance",
    "product_name",
    "product_group_raw AS product_group",
    "quantity_shipped",
    *_SHIPMENT_MONEY_TYPES,
    "planned_transit_days",
    "actual_transit_days",
    "delivery_delay_days",
    "sla_threshold_days",
    "is_sla_met",
    "is_critical",
    "etl_run_date",
    "etl_load_ts",
)
# Transit-related columns of staged shipments, excluding products and amounts.
TRANSIT_COLUMNS = (
    "shipment_id",
    "supplier_id",
    "hospital_id",
    "ship_date",
    "actual_delivery_date",
    "priority",
    "carrier",
    "planned_transit_days",
    "actual_transit_days",
    "delivery_delay_days",
    "sla_threshold_days",
    "is_sla_met",
)


def stage_inventory(curated: DataFrame) -> DataFrame:
    """Stage stock counts that have inventory, product and hospital IDs, a date and a non-negative quantity."""
    non_null_df = curated.filter(
        "inventory_id IS NOT NULL AND product_id IS NOT NULL AND hospital_id IS NOT NULL"
    )
    valid_df = non_null_df.filter("record_date IS NOT NULL AND quantity_on_hand >= 0")
    return valid_df.withColumns(_cast_decimals(_INVENTORY_MONEY_TYPES)).drop(
        "etl_job_name"
    )


def stage_shipments(curated: DataFrame) -> DataFrame:
    """Stage shipments, excluding placeholder carriers. IDs are standardised here, which can create duplicate IDs."""
    non_null_df = curated.filter(
        "shipment_id IS NOT NULL AND supplier_id IS NOT NULL AND ship_date IS NOT NULL"
    )
    valid_df = non_null_df.filter(~col("carrier").isin(*PLACEHOLDER_CARRIERS))
    cleaned_cols = {
        name: clean_upper(name) for name in ("shipment_id", "destination_country")
    }
    return valid_df.withColumns(
        cleaned_cols | _cast_decimals(_SHIPMENT_MONEY_TYPES)
    ).selectExpr(*_SHIPMENT_COLUMNS)


def stage_procurement(curated: DataFrame) -> DataFrame:
    """Stage purchase orders that have an ID, an order date and a positive quantity, regardless of status."""
    valid_df = curated.filter(
        "purchase_order_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0"
    )
    return valid_df.withColumns(_cast_decimals(_PROCUREMENT_MONEY_TYPES)).drop(
        "etl_job_name"
    )


def stage_suppliers(master_df: DataFrame) -> DataFrame:
    """Filter to suppliers with an ID, a name and an exact match on a known type, then standardise string columns."""
    non_null_df = master_df.filter(
        "supplier_id IS NOT NULL AND supplier_name IS NOT NULL"
    )
    cleaned_cols = {
        field.name: clean_upper(field.name)
        for field in SUPPLIER_FIELDS
        if field.dataType == STRING
    }
    cleaned_cols["contact_email"] = clean_lower("contact_email")
    return non_null_df.filter(col("supplier_type").isin(*SUPPLIER_TYPES)).withColumns(
        cleaned_cols
    )


def _cast_decimals(column_types: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: col(name).try_cast(data_type) for name, data_type in column_types.items()
    }
