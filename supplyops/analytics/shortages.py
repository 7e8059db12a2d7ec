"""Stockout history and coverage of current shortages."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lead, when

from supplyops.curation.inventory import overstock_threshold
from supplyops.kpis import measures
from supplyops.kpis.measures import STOCK_KEY
from supplyops.operators.joins import join_lookup
from supplyops.sources.scratch import materialize


def stock_count_window() -> WindowSpec:
    """Return a window over staged stock counts, partitioned by hospital and product, oldest first.

    Staging keeps one row per raw representation of a date, so partition size is bounded by the calendar
    regardless of how many duplicates the raw feed contains.
    """
    return Window.partitionBy(*STOCK_KEY).orderBy("record_date", "inventory_id")


def deduplicate_daily_counts(inventory: DataFrame) -> DataFrame:
    """Keep the staged stock count with the largest id per hospital, product and day.

    The result is partitioned and sorted for `stock_count_window`, so later windows need no shuffle or sort.
    """
    is_superseded = col("record_date").eqNullSafe(
        lead("record_date").over(stock_count_window())
    )
    return (
        inventory.withColumn("_superseded", is_superseded)
        .filter("NOT _superseded")
        .drop("_superseded")
    )


def find_stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock counts, with its recovery date."""
    is_stockout = measures.is_stockout()
    record_date = col("record_date")
    # Gaps and islands: a run of stockouts and its recovery row have the same number of preceding in-stock counts.
    episode_id = count_if(~is_stockout).over(
        stock_count_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicate_daily_counts(inventory)
        .withColumn("_episode", episode_id)
        .groupBy(*STOCK_KEY, "_episode")
        .agg(
            F.min(when(is_stockout, record_date)).alias("start_date"),
            F.max(when(is_stockout, record_date)).alias("last_stockout_date"),
            count_if(is_stockout).alias("stockout_counts"),
            F.max(when(~is_stockout, record_date)).alias("recovered_date"),
        )
        .filter("stockout_counts > 0")
        .withColumn("days_out", datediff("recovered_date", "start_date"))
        .drop("_episode")
    )


def compute_shortage_coverage(
    positions: DataFrame, shipments: DataFrame, run_date: date
) -> DataFrame:
    """Return each current shortage with its inbound shipments and the overstock at other hospitals."""
    shortage_columns = [*STOCK_KEY, "stock_status", "quantity_on_hand"]
    is_shortage = col("is_critical_shortage")
    is_overstocked = col("stock_status") == "OVERSTOCK"
    stock_levels = positions.select(
        *shortage_columns, "product_name", "reorder_level", is_shortage
    )
    imbalances = materialize(stock_levels.filter(is_shortage | is_overstocked))
    overstock_units = F.sum(col("quantity_on_hand") - overstock_threshold()).alias(
        "overstock_units"
    )
    surplus = (
        imbalances.filter(is_overstocked).groupBy("product_id").agg(overstock_units)
    )
    expected_date = col("expected_delivery_date")
    inbound = (
        shipments.filter(~measures.is_delivered())
        .groupBy("hospital_id", "product_name")
        .agg(
            count("*").alias("inbound_shipments"),
            F.sum("quantity_shipped").alias("inbound_units"),
            count_if(expected_date < run_date).alias("overdue_shipments"),
            F.min(when(expected_date >= run_date, expected_date)).alias(
                "next_expected_date"
            ),
        )
    )
    coverage = join_lookup(
        join_lookup(
            imbalances.filter(is_shortage), inbound, ["hospital_id", "product_name"]
        ),
        surplus,
        "product_id",
    )
    return coverage.select(
        *shortage_columns, *inbound.columns[2:], "overstock_units"
    ).fillna(0)
