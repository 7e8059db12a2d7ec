"""Daily summary table for dashboards: inventory metrics, delivery metrics and health score per hospital."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, zeroifnull

from supplyops.config import FILL_RATE_WEIGHT_PCT, SLA_WEIGHT_PCT
from supplyops.functions.numbers import to_hundredths, rounded_percent, rounded_ratio
from supplyops.kpis import measures


def daily_inventory(fact_inventory: DataFrame) -> DataFrame:
    """Aggregate inventory metrics by record date and hospital key."""
    totals_df = fact_inventory.groupBy(
        col("record_date").alias("kpi_date"), "hospital_key"
    ).agg(
        *measures.stock_counts(),
        measures.critical_shortage_count(),
        F.sum("quantity_on_hand").alias("total_units_on_hand"),
        F.sum("inventory_value").alias("total_inventory_value"),
    )
    return totals_df.select(
        "*",
        measures.fill_rate(rounded_percent),
        measures.stockout_rate(rounded_percent),
    )


def daily_shipments(fact_shipments: DataFrame) -> DataFrame:
    """Aggregate metrics for delivered shipments by ship date and hospital key."""
    totals_df = (
        measures.filter_delivered(fact_shipments)
        .groupBy(col("ship_date").alias("kpi_date"), "hospital_key")
        .agg(
            *measures.delivery_counts("total_shipments"),
            rounded_ratio(
                F.sum("actual_transit_days"), count("actual_transit_days")
            ).alias("avg_delivery_days"),
            F.sum("shipment_cost").alias("cost"),
        )
    )
    sla_rate = measures.sla_rate("total_shipments", rounded_percent)
    return totals_df.select(
        "*", sla_rate, col("cost").alias("total_shipment_cost")
    ).drop("cost")


def operational_summary(
    fact_inventory: DataFrame, fact_shipments: DataFrame
) -> DataFrame:
    """Full outer join the daily rollups and compute the health score, treating missing rates as 0.

    Rows with a null hospital key represent different unknown hospitals, so they never match in the join.
    """
    joined_df = daily_inventory(fact_inventory).join(
        daily_shipments(fact_shipments), ["kpi_date", "hospital_key"], "full"
    )
    fill_rate, sla_rate = (
        to_hundredths(zeroifnull(rate_col))
        for rate_col in ("inventory_fill_rate_pct", "shipment_sla_pct")
    )
    weighted_sum = fill_rate * FILL_RATE_WEIGHT_PCT + sla_rate * SLA_WEIGHT_PCT
    return joined_df.withColumns(
        {
            "operational_health_score": rounded_ratio(weighted_sum, lit(100 * 100)),
            "updated_at": current_timestamp(),
        }
    )
