"""Build the three fact tables by adding dimension keys to staged rows.

Each staged row produces exactly one fact row. Keys with no matching dimension row are null.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit, when

from supplyops.config import CALENDAR_END, CALENDAR_START
from supplyops.functions.dates import to_date_key
from supplyops.functions.keys import surrogate_key
from supplyops.operators.joins import with_size_stats
from supplyops.operators.layout import fits_broadcast

# Broadcast key lookups up to this multiple of the session's threshold to avoid shuffling an entire fact table.
KEY_BROADCAST_FACTOR = 8

_AUDIT_COLUMNS = ("etl_run_date", "etl_load_ts", "current_timestamp() AS updated_at")

INVENTORY_FACT_COLUMNS = (
    "inventory_id",
    "date_key",
    "hospital_key",
    "product_key",
    "supplier_key",
    "quantity_on_hand",
    "reorder_level",
    "safety_stock",
    "unit_cost",
    "inventory_value",
    "last_restocked_dt",
    "days_since_restock",
    "restock_urgency_score",
    "stock_status",
    "is_critical_shortage",
    "record_date",
)
SHIPMENT_FACT_COLUMNS = (
    "shipment_id",
    "ship_date_key",
    "delivery_date_key",
    "supplier_key",
    "hospital_key",
    "product_key",
    "quantity_shipped",
    "shipment_cost",
    "cost_per_unit",
    "freight_cost",
    "planned_transit_days",
    "actual_transit_days",
    "delivery_delay_days",
    "sla_threshold_days",
    "priority",
    "carrier",
    "delivery_performance",
    "is_sla_met",
    "is_critical",
    "ship_date",
    "expected_delivery_date",
    "actual_delivery_date",
)
PROCUREMENT_FACT_COLUMNS = (
    "purchase_order_id",
    "order_date_key",
    "supplier_key",
    "hospital_key",
    "product_key",
    "quantity_ordered",
    "unit_price",
    "total_order_value",
    "budget_amount",
    "cost_variance_pct",
    "lead_time_days",
    "po_status",
    "approval_level",
    "is_sla_met",
    "order_date",
)


def inventory_fact(
    staged_df: DataFrame,
    hospital_keys: DataFrame,
    supplier_keys: DataFrame,
    product_keys: DataFrame | None = None,
) -> DataFrame:
    """Build the inventory fact with date, hospital, supplier and product keys.

    Omit ``product_keys`` when the dimension was built from the same curated table as ``staged_df``. Every
    product is then in the dimension, so the key is computed directly, avoiding a join on the largest table.
    """
    keyed_df = with_surrogate_keys(staged_df, hospital_keys, supplier_keys)
    if product_keys is None:
        keyed_df = keyed_df.withColumn("product_key", surrogate_key(col("product_id")))
    else:
        keyed_df = _with_product_key(keyed_df, staged_df, product_keys)
    return keyed_df.withColumn("date_key", date_key("record_date")).selectExpr(
        *INVENTORY_FACT_COLUMNS, *_AUDIT_COLUMNS
    )


def shipment_fact(
    staged_df: DataFrame,
    hospital_keys: DataFrame,
    supplier_keys: DataFrame,
    product_name_keys: DataFrame,
) -> DataFrame:
    """Build the shipment fact with both date keys and supplier, hospital and product keys. Products join by name."""
    date_keys = {
        "ship_date_key": date_key("ship_date"),
        "delivery_date_key": date_key("actual_delivery_date"),
    }
    keyed_df = with_surrogate_keys(
        staged_df, hospital_keys, supplier_keys, product_name_keys
    )
    return keyed_df.withColumns(date_keys).selectExpr(
        *SHIPMENT_FACT_COLUMNS, *_AUDIT_COLUMNS
    )


def procurement_fact(
    staged_df: DataFrame,
    hospital_keys: DataFrame,
    supplier_keys: DataFrame,
    product_name_keys: DataFrame,
) -> DataFrame:
    """Build the procurement fact with date, supplier, hospital and product keys. Products join by name."""
    keyed_df = with_surrogate_keys(
        staged_df, hospital_keys, supplier_keys, product_name_keys
    )
    return keyed_df.withColumn("order_date_key", date_key("order_date")).selectExpr(
        *PROCUREMENT_FACT_COLUMNS, *_AUDIT_COLUMNS
    )


def date_key(date_col: str) -> Column:
    """Compute the date dimension key. The dimension is a contiguous calendar, so no join is needed."""
    return when(
        col(date_col).between(CALENDAR_START, CALENDAR_END), to_date_key(date_col)
    )


def with_surrogate_keys(rows: DataFrame, *key_lookups: DataFrame) -> DataFrame:
    """Add surrogate keys by left-joining ``rows`` to each (natural key, surrogate key) lookup table."""
    return reduce(_with_surrogate_key, key_lookups, rows)


def _with_surrogate_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    keys = with_size_stats(keys)
    return rows.join(
        broadcast(keys) if fits_broadcast(keys, KEY_BROADCAST_FACTOR) else keys,
        keys.columns[0],
        "left",
    )


def _with_product_key(
    rows: DataFrame, staged_df: DataFrame, product_keys: DataFrame
) -> DataFrame:
    """Add the product surrogate key.

    A dimension too large to broadcast is joined only to the distinct product IDs. Fact rows are then
    joined only to the overrides: products whose dimension key is missing or differs from their ID hash.
    """
    if fits_broadcast(product_keys):
        return with_surrogate_keys(rows, product_keys)
    hash_key = surrogate_key(col("product_id"))
    lookup_df = (
        staged_df.select("product_id")
        .distinct()
        .join(product_keys, "product_id", "left")
    )
    overrides_df = lookup_df.filter(
        ~hash_key.eqNullSafe(col("product_key"))
    ).withColumn("_unusual", lit(True))
    use_hash_key = isnull("_unusual") & isnotnull("product_id")
    return _with_surrogate_key(rows, overrides_df).withColumn(
        "product_key", when(use_hash_key, hash_key).otherwise(col("product_key"))
    )
