"""Business rules shared by all jobs: formats, lookup tables, thresholds and targets."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

# Default reporting period for queries when no run date is specified.
DEFAULT_RUN_DATE = date(2024, 6, 30)
FIRST_FEED_DATE = date(2023, 11, 1)

# The run for a date starts at this UTC hour of the following day.
NIGHTLY_RUN_HOUR = 3

# First and last day of the date dimension.
CALENDAR_START = date(2006, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Supported date formats per feed. Shipment validation accepts fewer formats than curation can parse.
INVENTORY_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
SHIPMENT_DATE_FORMATS = ("d-MMM-yy", "M/d/yyyy", "yyyy-MM-dd")
SHIPMENT_VALID_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")
PROCUREMENT_DATE_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd")

# Inventory: defaults for null numeric columns, and the restock urgency score for each stock status.
INVENTORY_DEFAULTS = {
    "quantity_on_hand": 0,
    "reorder_level": 10,
    "safety_stock": 5,
    "unit_cost": 0.0,
}
RESTOCK_URGENCY = {
    "STOCKOUT": 100,
    "CRITICAL_LOW": 80,
    "LOW": 50,
    "ADEQUATE": 10,
    "OVERSTOCK": 10,
}
STOCK_STATUSES = tuple(RESTOCK_URGENCY)
SHORTAGE_STATUSES = ("STOCKOUT", "CRITICAL_LOW")
OVERSTOCK_FACTOR = 3

# Shipments: priority of each product group, SLA days per priority, and delivery outcomes.
PRODUCT_GROUP_PRIORITY = {
    "ARV": "CRITICAL",
    "HRDT": "HIGH",
    "ANTIM": "HIGH",
    "MRDT": "STANDARD",
    "ACT": "STANDARD",
}
DEFAULT_PRIORITY = "LOW"
SLA_DAYS = {"CRITICAL": 2, "HIGH": 3, "STANDARD": 5, "LOW": 7}
PRIORITIES = tuple(SLA_DAYS)
SLIGHTLY_LATE_DAYS = 2
DELIVERY_OUTCOMES = (
    "EARLY",
    "ON_TIME",
    "SLIGHTLY_LATE",
    "SIGNIFICANTLY_LATE",
    "IN_TRANSIT",
)
PLACEHOLDER_CARRIERS = ("N/A", "TBD", "UNKNOWN")

# Purchase orders: mapping from source system status to curated status, approval level per shipping
# mode, and the budget as a multiple of the order value.
PO_STATUS = {
    "COMPLETE": "RECEIVED",
    "CLOSED": "RECEIVED",
    "PENDING": "APPROVED",
    "PROCESSING": "APPROVED",
    "CANCELED": "CANCELLED",
    "SUSPECTED_FRAUD": "CANCELLED",
}
DEFAULT_PO_STATUS = "DRAFT"
PO_STATUSES = ("DRAFT", "APPROVED", "RECEIVED", "CANCELLED")
APPROVAL_LEVEL = {
    "Same Day": "EXECUTIVE",
    "First Class": "DIRECTOR",
    "Second Class": "MANAGER",
}
DEFAULT_APPROVAL_LEVEL = "STANDARD"
BUDGET_FACTOR = Decimal("1.05")
PROCUREMENT_DEFAULTS = {
    "customer_state": "UNK",
    "department_name": "UNKNOWN",
    "category_name": "GENERAL",
}

# Supplier master: valid types, and the tracked attributes whose changes create a new version (SCD Type 2).
SUPPLIER_TYPES = ("DISTRIBUTOR", "MANUFACTURER", "GPO", "WHOLESALER")
SUPPLIER_TRACKED_COLUMNS = (
    "reliability_tier",
    "reliability_score",
    "is_active",
    "contact_email",
)

# Supplier reliability: weights in percent, penalty points per day of mean delay, minimum score per tier.
ON_TIME_WEIGHT_PCT = 70
DELAY_WEIGHT_PCT = 30
POINTS_PER_DELAY_DAY = 10
TIER_MIN_SCORES = {"PLATINUM": 90, "GOLD": 75, "SILVER": 60}
WATCH_LIST = "WATCH_LIST"
TIERS = (*TIER_MIN_SCORES, WATCH_LIST)

# Operational health score: weights in percent.
FILL_RATE_WEIGHT_PCT = 40
SLA_WEIGHT_PCT = 60


class Target(NamedTuple):
    """A KPI target (``at_least``, ``at_most`` or ``within`` a +/- tolerance) and its alert thresholds."""

    sense: str
    value: int
    alert_below: int | None = None
    alert_above: int | None = None


# Network-wide KPI targets, and the target mean delivery days per priority.
KPI_TARGETS = {
    "inventory_fill_rate_pct": Target("at_least", 95, alert_below=90),
    "shipment_sla_pct": Target("at_least", 90),
    "stockout_pct": Target("at_most", 2),
    "supplier_reliability": Target("at_least", 85),
    "cost_variance_pct": Target("within", 5, alert_above=10),
    "avg_delivery_days": Target("at_most", 5),
    "operational_health_score": Target("at_least", 88),
}
DELIVERY_DAY_TARGETS = {"CRITICAL": 2, "STANDARD": 5}

# Warning and error thresholds for the freshness check, in hours since a feed last received rows.
FRESHNESS_WARN_HOURS = 25
FRESHNESS_ERROR_HOURS = 49
