"""Spend that goes unreported because purchase orders are deduplicated to one line each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from supplyops.curation.feeds import PROCUREMENT
from supplyops.functions.dates import month_start
from supplyops.functions.numbers import (
    amount_sum,
    exact_sum,
    overflow_sum,
    percent,
    combine_sums,
)
from supplyops.functions.text import clean_upper


def compute_spend_coverage(procurement_raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Compare the monthly spend reported for curated orders with the spend across all of their lines.

    Orders are resent as they progress, so each order's lines are deduplicated on product, quantity and total.
    """
    order_lines = procurement_raw.filter(PROCUREMENT.is_accepted).select(
        PROCUREMENT.key_value.alias("purchase_order_id"),
        clean_upper("product_name").alias("product_name"),
        "order_item_quantity",
        col("order_item_total").alias("total"),
    )
    order_totals = (
        order_lines.distinct()
        .groupBy("purchase_order_id")
        .agg(
            count("*").alias("lines"),
            exact_sum("total").alias("exact"),
            overflow_sum("total").alias("oversize"),
        )
    )
    reported_spend = amount_sum("total_order_value")
    all_lines_spend = combine_sums(F.sum("exact"), F.sum("oversize"))
    return (
        curated.join(order_totals, "purchase_order_id")
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            count("*").alias("total_orders"),
            count_if(col("lines") > 1).alias("multi_line_orders"),
            F.sum("lines").alias("total_lines"),
            reported_spend.alias("reported_spend"),
            all_lines_spend.alias("all_lines_spend"),
            percent(reported_spend, all_lines_spend).alias("coverage_pct"),
        )
    )
