"""Data quality rule definitions, standard rule sets, and loading rules from a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from supplyops.config import PO_STATUSES, PRIORITIES, STOCK_STATUSES

NULL_CHECK = "NULL_CHECK"
DUPLICATE = "DUPLICATE"
RANGE = "RANGE"
ACCEPTED_VALUES = "ACCEPTED_VALUES"
FRESHNESS = "FRESHNESS"
ERROR, WARN = "ERROR", "WARN"

# Rule types that are evaluated per row.
ROW_RULES = (NULL_CHECK, RANGE, ACCEPTED_VALUES)

# Rules compile to expressions in a single query plan, so exceeding this is treated as a misconfiguration.
MAX_RULES = 10_000

# Column data types supported by each rule type.
_SUPPORTED_TYPES = {
    NULL_CHECK: DataType,
    DUPLICATE: DataType,
    RANGE: NumericType,
    ACCEPTED_VALUES: StringType,
    FRESHNESS: TimestampType,
}


@dataclass(frozen=True)
class Rule:
    """A data quality check on one table. A failed rule reports FAIL at severity ERROR, and WARN otherwise."""

    rule_id: str
    rule_type: str
    column_name: str | None = None
    severity: str = ERROR
    key_columns: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    accepted_values: tuple[str, ...] = ()
    max_age_hours: int | None = None
    rule_name: str | None = None
    is_active: bool = True

    @property
    def columns(self) -> tuple[str | None, ...]:
        """The columns that the rule reads."""
        return (
            self.key_columns
            if self.rule_type == DUPLICATE and self.key_columns
            else (self.column_name,)
        )

    def obstacle(self, schema: StructType) -> str | None:
        """Return the reason the rule cannot be evaluated against this schema, or None if it can."""
        if self.rule_type not in _SUPPORTED_TYPES:
            return f"the rule type {self.rule_type} is unknown"
        for name in self.columns:
            if name not in schema.names:
                return f"there is no column {name}"
            if not isinstance(schema[name].dataType, _SUPPORTED_TYPES[self.rule_type]):
                return f"the column {name} is of type {schema[name].dataType.simpleString()}"
        return None

    def violation(self) -> Column:
        """Return a predicate matching rows that violate one of the `ROW_RULES`. Only null checks flag nulls."""
        column = quoted(self.column_name)
        if self.rule_type == NULL_CHECK:
            return column.isNull()
        if self.rule_type == RANGE:
            return (column < lit(self.min_value)) | (column > lit(self.max_value))
        return column.isNotNull() & ~column.isin(
            [value for value in self.accepted_values if value is not None]
        )


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def load_rules(rules_df: DataFrame) -> dict[str, list[Rule]]:
    """Load the active rules from a ``quality_rules`` table, grouped by entity."""
    rows = rules_df.filter("is_active").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} quality rules are active")
    rules_by_entity: dict[str, list[Rule]] = {}
    for row in rows:
        rule_config = row.asDict()
        array_fields = {
            name: tuple(rule_config[name] or ())
            for name in ("key_columns", "accepted_values")
        }
        entity = rule_config.pop("entity")
        rules_by_entity.setdefault(entity, []).append(
            Rule(**rule_config | array_fields)
        )
    return rules_by_entity


# Standard rules for each feed, defined on its curated columns and arrival timestamp.
STANDARD_RULES = {
    "inventory": (
        Rule("INV_001", NULL_CHECK, "inventory_id"),
        Rule("INV_002", NULL_CHECK, "hospital_id"),
        Rule("INV_003", NULL_CHECK, "product_id"),
        Rule("INV_004", DUPLICATE, "inventory_id"),
        Rule("INV_005", RANGE, "quantity_on_hand", min_value=0),
        Rule("INV_006", RANGE, "unit_cost", WARN, min_value=0),
        Rule(
            "INV_007", ACCEPTED_VALUES, "stock_status", accepted_values=STOCK_STATUSES
        ),
        Rule("INV_008", FRESHNESS, "landed_at", WARN),
    ),
    "shipments": (
        Rule("SHP_001", NULL_CHECK, "shipment_id"),
        Rule("SHP_002", NULL_CHECK, "supplier_id"),
        Rule("SHP_003", NULL_CHECK, "ship_date"),
        Rule("SHP_004", DUPLICATE, "shipment_id"),
        Rule("SHP_005", ACCEPTED_VALUES, "priority", accepted_values=PRIORITIES),
        Rule("SHP_006", RANGE, "shipment_cost", WARN, min_value=0),
        Rule("SHP_007", NULL_CHECK, "carrier", WARN),
        Rule("SHP_008", FRESHNESS, "landed_at", WARN),
    ),
    "procurement": (
        Rule("PRC_001", NULL_CHECK, "purchase_order_id"),
        Rule("PRC_002", NULL_CHECK, "order_date"),
        Rule("PRC_003", DUPLICATE, "purchase_order_id"),
        Rule("PRC_004", RANGE, "quantity_ordered", min_value=1),
        Rule(
            "PRC_005", ACCEPTED_VALUES, "po_status", WARN, accepted_values=PO_STATUSES
        ),
        Rule("PRC_006", FRESHNESS, "landed_at", WARN),
    ),
}
