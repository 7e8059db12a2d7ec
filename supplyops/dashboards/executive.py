"""The executive overview dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, zeroifnull

from supplyops.functions.dates import month_start
from supplyops.functions.numbers import percent
from supplyops.kpis import measures
from supplyops.operators.joins import join_lookup
from supplyops.operators.spines import month_spine
from supplyops.sources.scratch import materialize


def build_kpi_cards(
    fact_inventory: DataFrame, fact_shipments: DataFrame, dim_hospital: DataFrame
) -> DataFrame:
    """Build the four KPI cards for every combination of the month and region slicers, each of which may be unset."""
    stock_counts = fact_inventory.groupBy(
        month_start("record_date").alias("month_start"), "hospital_key"
    ).agg(*measures.stock_counts(), measures.critical_shortage_count())
    delivery_counts = (
        measures.filter_delivered(fact_shipments)
        .groupBy(month_start("ship_date").alias("month_start"), "hospital_key")
        .agg(*measures.delivery_counts())
    )
    count_cols = (
        "total_skus",
        "stockout_count",
        "critical_shortage_count",
        "delivered_count",
        "on_time_count",
    )
    regions = dim_hospital.select("hospital_key", "hospital_region")
    cube_df = (
        join_lookup(
            stock_counts.unionByName(delivery_counts, allowMissingColumns=True),
            regions,
            "hospital_key",
        )
        .cube("month_start", "hospital_region")
        .agg(
            (grouping("month_start") == 1).alias("all_months"),
            (grouping("hospital_region") == 1).alias("all_regions"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    cards = cube_df.select(
        "all_months",
        "all_regions",
        "month_start",
        "hospital_region",
        measures.fill_rate(),
        measures.sla_rate(),
        zeroifnull("critical_shortage_count").alias("critical_shortage_count"),
    )
    return cards.select("*", measures.health_score())


def filter_cards_by_slicers(
    cards: DataFrame, month: date | None = None, region: str | None = None
) -> DataFrame:
    """Return the `build_kpi_cards` row for the given month and region; None leaves a slicer unset."""
    in_month = (
        col("all_months")
        if month is None
        else col("month_start") == month.replace(day=1)
    )
    in_region = (
        col("all_regions") if region is None else col("hospital_region") == region
    )
    return cards.filter(in_month & in_region)


def compute_monthly_trend(
    inventory: DataFrame, shipments: DataFrame, start_month: date, num_months: int
) -> DataFrame:
    """Compute fill rate and shipment SLA for consecutive months, including months with no data."""
    stock_counts = inventory.groupBy(
        month_start("record_date").alias("month_start")
    ).agg(*measures.stock_counts())
    delivery_counts = shipments.groupBy(
        month_start("ship_date").alias("month_start")
    ).agg(*measures.delivery_counts())
    return (
        month_spine(inventory.sparkSession, start_month, num_months, "month_start")
        .join(stock_counts, "month_start", "left")
        .join(delivery_counts, "month_start", "left")
        .fillna(0)
        .select(
            "month_start",
            "total_skus",
            measures.fill_rate(),
            "delivered_count",
            measures.sla_rate(),
        )
    )


def compute_value_by_category(positions: DataFrame) -> DataFrame:
    """Compute each category's share of the current on-hand inventory value."""
    value = zeroifnull(F.sum("inventory_value")).alias("total_inventory_value")
    category_totals = materialize(
        positions.groupBy("category").agg(count("*").alias("position_count"), value)
    )
    grand_total = category_totals.agg(F.sum("total_inventory_value")).scalar()
    return category_totals.withColumn(
        "share_pct", percent(col("total_inventory_value"), grand_total)
    )
