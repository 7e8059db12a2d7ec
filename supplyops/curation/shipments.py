"""Shipments: one row per shipment in its latest state, with priority, transit times and SLA outcome."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, desc_nulls_last, isnull, zeroifnull

from supplyops import config
from supplyops.curation.feed import Feed
from supplyops.functions.cases import first_match, map_values
from supplyops.functions.dates import parse_date
from supplyops.functions.keys import hospital_id_of, supplier_id_of
from supplyops.functions.text import clean_upper, says_true
from supplyops.schemas import CURATED_SHIPMENTS, SHIPMENT_FIELDS

_FIELDS = SHIPMENT_FIELDS.names

# Mappings from curated columns to their raw source columns.
_TEXT_COLUMNS = {
    "supplier_name": "vendor",
    "carrier": "shipment_mode",
    "product_name": "item_description",
    "product_group_raw": "product_group",
}
_NUMERIC_COLUMNS = {
    "quantity_shipped": "line_item_quantity",
    "shipment_cost": "line_item_value",
    "cost_per_unit": "unit_price",
    "freight_cost": "freight_cost_usd",
}


class ShipmentFeed(Feed):
    """Deduplicates shipments, which are resent as they progress, keeping the line with the latest delivery date.

    Ship and scheduled dates must match one of ``valid_date_formats``.
    """

    name = "shipments"
    key = "shipment_id"
    schema = CURATED_SHIPMENTS
    partition_by = ("ship_date", "priority")
    # A row replayed from quarantine differs from every stored row in its raw ship or scheduled date string,
    # so the columns up to and including those dates are always enough to break a tie.
    traced_columns = (
        *_FIELDS[: _FIELDS.index("scheduled_delivery_date") + 1],
        "landed_at",
    )

    def __init__(
        self, valid_date_formats: Sequence[str] = config.SHIPMENT_VALID_DATE_FORMATS
    ):
        self._valid_date_formats = valid_date_formats

    @cached_property
    def rejections(self) -> dict[str, Column]:
        return {
            "MISSING_SHIPMENT_ID": isnull("id"),
            "MISSING_VENDOR": isnull("vendor"),
            "INVALID_SHIP_DATE": _day(
                "po_sent_to_vendor_date", self._valid_date_formats
            ).isNull(),
            "INVALID_SCHED_DATE": _day(
                "scheduled_delivery_date", self._valid_date_formats
            ).isNull(),
        }

    @cached_property
    def key_value(self) -> Column:
        return col("id")

    @cached_property
    def ranking_dates(self) -> dict[str, Column]:
        return {"actual_delivery_date": _day("delivered_to_client_date")}

    @cached_property
    def business_day(self) -> Column:
        return _day("po_sent_to_vendor_date")

    @cached_property
    def preference(self) -> Column:
        return desc_nulls_last("actual_delivery_date")

    @cached_property
    def derivations(self) -> list[dict[str, Column]]:
        standardized_cols = {
            **{name: clean_upper(raw_name) for name, raw_name in _TEXT_COLUMNS.items()},
            **{
                name: zeroifnull(raw_name)
                for name, raw_name in _NUMERIC_COLUMNS.items()
            },
            "supplier_id": supplier_id_of(col("vendor")),
            "hospital_id": hospital_id_of(col("country")),
            "destination_country": col("country"),
            "ship_date": self.business_day,
            "expected_delivery_date": _day("scheduled_delivery_date"),
            "is_critical": says_true("first_line_designation"),
        }
        product_group = col("product_group_raw")
        delay_days = col("delivery_delay_days")
        transit_cols = {
            "priority": map_values(
                product_group, config.PRODUCT_GROUP_PRIORITY, config.DEFAULT_PRIORITY
            ),
            "planned_transit_days": datediff("expected_delivery_date", "ship_date"),
            "actual_transit_days": datediff("actual_delivery_date", "ship_date"),
            "delivery_delay_days": datediff(
                "actual_delivery_date", "expected_delivery_date"
            ),
        }
        performance_conditions = {
            "SIGNIFICANTLY_LATE": delay_days > config.SLIGHTLY_LATE_DAYS,
            "SLIGHTLY_LATE": delay_days > 0,
            "ON_TIME": delay_days == 0,
            "EARLY": delay_days < 0,
        }
        sla_cols = {
            "sla_threshold_days": map_values(col("priority"), config.SLA_DAYS),
            "is_sla_met": delay_days <= 0,
            "delivery_performance": first_match(performance_conditions, "IN_TRANSIT"),
        }
        return [standardized_cols, transit_cols, sla_cols]


def _day(
    col_name: str, formats: Sequence[str] = config.SHIPMENT_DATE_FORMATS
) -> Column:
    return parse_date(col(col_name), formats)
