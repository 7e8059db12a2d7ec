"""Inventory feed: one row per item, hospital and record date, with its stock status and value."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    datediff,
    isnull,
    lit,
    replace,
    substring_index,
)

from supplyops import config
from supplyops.curation.feed import Feed
from supplyops.functions.cases import first_match, map_values, with_defaults
from supplyops.functions.dates import parse_date
from supplyops.functions.numbers import times_in_cents
from supplyops.functions.text import clean_upper
from supplyops.schemas import CURATED_INVENTORY


def overstock_threshold() -> Column:
    """Return the quantity above which an item is overstocked, as a bigint to avoid overflow on large reorder levels."""
    return col("reorder_level").cast("bigint") * config.OVERSTOCK_FACTOR


class InventoryFeed(Feed):
    """Inventory curation rules. Deduplication keeps the most recently restocked record per id."""

    name = "inventory"
    key = "inventory_id"
    schema = CURATED_INVENTORY
    partition_by = ("record_date", "category")

    @cached_property
    def rejections(self) -> dict[str, Column]:
        return {
            "MISSING_ITEM_ID": isnull("item_id"),
            "MISSING_HOSPITAL_ID": isnull("hospital_id"),
            "NEGATIVE_QUANTITY": col("quantity_on_hand") < 0,
            "INVALID_UNIT_COST": col("unit_cost") < 0,
        }

    @cached_property
    def key_value(self) -> Column:
        # The id uses the unparsed date string, so 2024-01-05 and 01/05/2024 produce different ids.
        return concat_ws(
            "-",
            clean_upper("item_id"),
            clean_upper("hospital_id"),
            _date_without_dashes(),
        )

    @cached_property
    def key_day(self) -> Column:
        """The date parsed from the id suffix. A record with that id has either this date or an unparseable one."""
        id_suffix = coalesce(
            _date_without_dashes(), substring_index(clean_upper("hospital_id"), "-", -1)
        )
        return parse_date(
            id_suffix,
            [
                date_format.replace("-", "")
                for date_format in config.INVENTORY_DATE_FORMATS
            ],
        )

    @cached_property
    def ranking_dates(self) -> dict[str, Column]:
        return {
            "counted_on": parse_date(col("record_date"), config.INVENTORY_DATE_FORMATS),
            "last_restocked_dt": parse_date(
                col("last_restocked_date"), config.INVENTORY_DATE_FORMATS
            ),
        }

    @cached_property
    def business_day(self) -> Column:
        return col("counted_on")

    @cached_property
    def preference(self) -> Column:
        return datediff("counted_on", "last_restocked_dt").asc_nulls_last()

    @cached_property
    def curated_preference(self) -> Column:
        return asc_nulls_last("days_since_restock")

    @cached_property
    def derivations(self) -> list[dict[str, Column]]:
        standardized_columns = {
            "product_id": clean_upper("item_id"),
            "product_name": clean_upper("item_name"),
            **{
                name: clean_upper(name)
                for name in ("category", "hospital_id", "supplier_id")
            },
            "record_date": self.business_day,
            **with_defaults(config.INVENTORY_DEFAULTS),
        }
        quantity = col("quantity_on_hand")
        status = col("stock_status")
        status_conditions = {
            "STOCKOUT": quantity == 0,
            "CRITICAL_LOW": quantity < col("safety_stock"),
            "LOW": quantity < col("reorder_level"),
            "OVERSTOCK": quantity > overstock_threshold(),
        }
        stock_columns = {
            "stock_status": first_match(status_conditions, "ADEQUATE"),
            "days_since_restock": datediff("record_date", "last_restocked_dt"),
            "inventory_value": times_in_cents(col("unit_cost"), quantity),
        }
        urgency_columns = {
            "is_critical_shortage": status.isin(*config.SHORTAGE_STATUSES),
            "restock_urgency_score": map_values(status, config.RESTOCK_URGENCY),
        }
        return [standardized_columns, stock_columns, urgency_columns]


def _date_without_dashes() -> Column:
    return replace("record_date", lit("-"))
