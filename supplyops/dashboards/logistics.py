"""The logistics dashboard. A shipment counts as delayed only once it has been delivered late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, avg, col, count, count_if

from supplyops.config import PRIORITIES
from supplyops.functions.dates import month_start
from supplyops.functions.numbers import percent
from supplyops.kpis import measures
from supplyops.operators.ranking import with_row_number


def kpi_cards(shipments: DataFrame) -> DataFrame:
    """Return one row with total shipments, plus SLA, delay count and average delivery days for delivered ones."""
    totals = shipments.agg(
        count("*").alias("total_shipments"),
        *measures.delivery_counts(),
        avg("actual_transit_days").alias("avg_delivery_days"),
    )
    count_cols = "total_shipments", "delivered_count", "delayed_count"
    return totals.select(*count_cols, measures.sla_rate(), "avg_delivery_days")


def rank_carriers(shipments: DataFrame) -> DataFrame:
    """Rank carriers by delayed shipment count, descending."""
    carrier_counts = (
        measures.filter_delivered(shipments)
        .groupBy("carrier")
        .agg(*measures.delivery_counts())
    )
    delayed = col("delayed_count")
    delivered = col("delivered_count")
    return with_row_number(
        carrier_counts, [delayed.desc(), asc("carrier")], "carrier_rank"
    ).select(
        "carrier",
        "carrier_rank",
        delivered,
        delayed,
        percent(delayed, delivered).alias("delayed_pct"),
    )


def pivot_sla_by_month_and_priority(shipments: DataFrame) -> DataFrame:
    """Pivot shipment SLA to one row per month and one column per priority, in a single aggregation."""

    def compute_sla_pct(priority: str) -> Column:
        matches_priority = col("priority") == priority
        on_time_count = count_if(matches_priority & col("is_sla_met"))
        return percent(on_time_count, count_if(matches_priority)).alias(
            f"{priority.lower()}_sla_pct"
        )

    by_month = measures.filter_delivered(shipments).groupBy(
        month_start("ship_date").alias("month_start")
    )
    return by_month.agg(
        count("*").alias("delivered_count"), *map(compute_sla_pct, PRIORITIES)
    )
