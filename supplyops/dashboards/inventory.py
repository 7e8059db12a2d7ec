"""The inventory dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc

from supplyops.functions.cases import first_match
from supplyops.kpis import measures
from supplyops.operators.ranking import top_n
from supplyops.operators.spines import day_spine

ALERT_COLUMNS = (
    "hospital_id",
    "product_id",
    "product_name",
    "category",
    "supplier_id",
    "record_date",
    "stock_status",
    "quantity_on_hand",
    "safety_stock",
    "restock_urgency_score",
)

TOP_PRODUCTS = 10

_FILL_RATE = "inventory_fill_rate_pct"


def build_fill_rate_matrix(inventory: DataFrame) -> DataFrame:
    """Compute the fill rate per hospital and category: GREEN if on target, RED if past the alert limit, else AMBER."""
    counts = inventory.groupBy("hospital_id", "category").agg(*measures.stock_counts())
    band = first_match(
        {
            "GREEN": measures.meets_target(_FILL_RATE),
            "RED": measures.breaches_alert_limit(_FILL_RATE),
        },
        "AMBER",
    )
    return counts.select("*", measures.fill_rate()).withColumn("band", band)


def get_most_urgent_products(positions: DataFrame, n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``n`` products by restock urgency, summed across the hospitals that stock them."""
    product_totals = positions.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum("restock_urgency_score").alias("total_urgency"),
        count("*").alias("hospital_count"),
        measures.critical_shortage_count(),
    )
    ranked_df = top_n(
        product_totals, [desc("total_urgency"), asc("product_id")], n, "urgency_rank"
    )
    return ranked_df.select("urgency_rank", *product_totals.columns)


def compute_daily_fill_rate(
    inventory: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily fill and stockout rates and check them against thresholds. Gaps are not forward-filled."""
    daily_counts = inventory.groupBy("record_date").agg(*measures.stock_counts())
    threshold_flags = {
        "meets_stockout_target": measures.meets_target("stockout_pct"),
        "fill_rate_alert": measures.breaches_alert_limit(_FILL_RATE),
    }
    return (
        day_spine(inventory.sparkSession, start_date, end_date, "record_date")
        .join(daily_counts, "record_date", "left")
        .fillna(0)
        .select("*", measures.stockout_rate(), measures.fill_rate())
        .withColumns(threshold_flags)
    )


def get_shortage_alerts(positions: DataFrame) -> DataFrame:
    """Return the products that are currently out of stock or below safety stock at each hospital."""
    return positions.filter("is_critical_shortage").select(*ALERT_COLUMNS)
