"""Purchase orders: one row per order, with budget, variance, status and approval level."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit

from supplyops import config
from supplyops.curation.feed import Feed
from supplyops.functions.cases import map_values, with_defaults
from supplyops.functions.dates import parse_date
from supplyops.functions.keys import hospital_id_of, add_prefix, supplier_id_of
from supplyops.functions.numbers import times_in_cents, variance_percent
from supplyops.functions.text import clean_upper
from supplyops.schemas import CURATED_PROCUREMENT

# Maps each curated column to the raw column it is copied from.
_PASSTHROUGH_COLUMNS = {
    "quantity_ordered": "order_item_quantity",
    "unit_price": "product_price",
    "total_order_value": "order_item_total",
    "lead_time_days": "days_for_shipment_scheduled",
}


class ProcurementFeed(Feed):
    """Deduplicates orders, keeping the line with the latest order date. Customer details are dropped."""

    name = "procurement"
    key = "purchase_order_id"
    schema = CURATED_PROCUREMENT
    partition_by = ("order_date", "po_status")

    @cached_property
    def rejections(self) -> dict[str, Column]:
        return {
            "MISSING_ORDER_ID": isnull("order_id"),
            "MISSING_PRODUCT": isnull("product_name"),
            "INVALID_QUANTITY": col("order_item_quantity") <= 0,
        }

    @cached_property
    def key_value(self) -> Column:
        return add_prefix("PO-", col("order_id"))

    @cached_property
    def ranking_dates(self) -> dict[str, Column]:
        return {
            "order_date": parse_date(
                col("order_date_dateorders"), config.PROCUREMENT_DATE_FORMATS
            )
        }

    @cached_property
    def business_day(self) -> Column:
        return col("order_date")

    @cached_property
    def preference(self) -> Column:
        return desc_nulls_last("order_date")

    @cached_property
    def derivations(self) -> list[dict[str, Column]]:
        filled_cols = with_defaults(config.PROCUREMENT_DEFAULTS)
        order_total = col("order_item_total")
        shipping_mode = col("shipping_mode")
        order_cols = {
            **{name: col(raw_name) for name, raw_name in _PASSTHROUGH_COLUMNS.items()},
            "hospital_id": hospital_id_of(filled_cols["customer_state"]),
            "supplier_id": supplier_id_of(filled_cols["department_name"]),
            "category": clean_upper(filled_cols["category_name"]),
            "product_name": clean_upper("product_name"),
            "ship_date": parse_date(
                col("shipping_date_dateorders"), config.PROCUREMENT_DATE_FORMATS
            ),
            "budget_amount": times_in_cents(order_total, lit(config.BUDGET_FACTOR)),
            "po_status": map_values(
                clean_upper("order_status"), config.PO_STATUS, config.DEFAULT_PO_STATUS
            ),
            "approval_level": map_values(
                shipping_mode, config.APPROVAL_LEVEL, config.DEFAULT_APPROVAL_LEVEL
            ),
            "is_sla_met": col("late_delivery_risk").eqNullSafe(0),
        }
        return [
            order_cols,
            {"cost_variance_pct": variance_percent(order_total, col("budget_amount"))},
        ]
