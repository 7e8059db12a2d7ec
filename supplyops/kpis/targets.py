"""KPI target evaluation and inventory turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    month,
    struct,
    try_divide,
    year,
    zeroifnull,
)

from supplyops.config import DELIVERY_DAY_TARGETS, KPI_TARGETS
from supplyops.functions.cases import first_match, map_values
from supplyops.functions.dates import month_start
from supplyops.functions.numbers import percent
from supplyops.kpis import measures
from supplyops.operators.joins import join_lookup, merge_aggregates


def evaluate_targets(
    inventory: DataFrame,
    shipments: DataFrame,
    procurement: DataFrame,
    supplier_scores: DataFrame,
) -> DataFrame:
    """Evaluate the seven network-wide KPIs over all staged rows as MET, MISSED, ALERT or NO_DATA."""
    actual = F.sum("total_order_value")
    budget = F.sum("budget_amount")
    totals = merge_aggregates(
        [],
        inventory.agg(*measures.stock_counts()),
        shipments.agg(
            *measures.delivery_counts(),
            avg("actual_transit_days").alias("avg_delivery_days"),
        ),
        supplier_scores.agg(measures.mean_score().alias("supplier_reliability")),
        procurement.agg(percent(actual - budget, budget).alias("cost_variance_pct")),
    )
    rates = totals.select(
        "*", measures.fill_rate(), measures.stockout_rate(), measures.sla_rate()
    )

    def evaluate_kpi(kpi: str) -> Column:
        statuses = {
            "NO_DATA": isnull(kpi),
            "ALERT": measures.breaches_alert_limit(kpi),
            "MET": measures.meets_target(kpi),
        }
        return struct(
            lit(kpi).alias("kpi_name"),
            col(kpi).alias("kpi_value"),
            lit(float(KPI_TARGETS[kpi].value)).alias("target_value"),
            first_match(statuses, "MISSED").alias("status"),
        )

    return rates.select("*", measures.health_score()).select(
        inline(array(*map(evaluate_kpi, KPI_TARGETS)))
    )


def count_critical_shortages(inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Count shortages per day and hospital. The target is zero shortages of life-critical products."""
    is_life_critical = col("is_critical")
    is_shortage = col("is_critical_shortage")
    flagged_inventory = join_lookup(
        inventory,
        dim_product.filter(is_life_critical).select("product_id", is_life_critical),
        "product_id",
    )
    counts = flagged_inventory.groupBy("record_date", "hospital_id").agg(
        count("*").alias("total_skus"),
        measures.critical_shortage_count(),
        count_if(is_life_critical).alias("life_critical_skus"),
        count_if(is_life_critical & is_shortage).alias("life_critical_shortage_count"),
        count_if(is_life_critical & measures.is_stockout()).alias(
            "life_critical_stockout_count"
        ),
    )
    return counts.withColumn("meets_target", col("life_critical_shortage_count") == 0)


def summarize_life_critical_stockouts(daily_shortages: DataFrame) -> DataFrame:
    """Aggregate `count_critical_shortages` output by hospital and month, including all subtotals.

    Each row is evaluated against a target life-critical stockout rate of 0.
    """
    sku_column = "life_critical_skus"
    stockout_column = "life_critical_stockout_count"
    shortages_with_month = daily_shortages.withColumn(
        "month_start", month_start("record_date")
    )
    totals = shortages_with_month.cube("hospital_id", "month_start").agg(
        *(F.sum(name).alias(name) for name in (sku_column, stockout_column))
    )
    status = first_match(
        {"NO_DATA": col(sku_column) == 0, "MET": col(stockout_column) == 0}, "MISSED"
    )
    return totals.withColumns(
        {
            "life_critical_stockout_pct": percent(
                col(stockout_column), col(sku_column)
            ),
            "status": status,
        }
    )


def compute_delivery_trend(shipments: DataFrame) -> DataFrame:
    """Compute SLA rate, month-over-month delays and mean delivery days versus target, per priority and month."""
    monthly_stats = (
        measures.filter_delivered(shipments)
        .groupBy("priority", month_start("ship_date").alias("month_start"))
        .agg(
            *measures.delivery_counts(),
            avg("actual_transit_days").alias("avg_delivery_days"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("priority").orderBy(month_index).rangeBetween(-1, -1)
    )
    target_days = map_values(col("priority"), DELIVERY_DAY_TARGETS)
    return monthly_stats.select(
        "priority",
        "month_start",
        "delivered_count",
        "delayed_count",
        (
            col("delayed_count") - F.max("delayed_count").over(previous_month_window)
        ).alias("delayed_change"),
        measures.sla_rate(),
        "avg_delivery_days",
        target_days.alias("target_days"),
        (col("avg_delivery_days") <= target_days).alias("meets_target"),
    )


def compute_sla_by_segment(shipments: DataFrame) -> DataFrame:
    """Compare the shipment SLA rate with its target for every combination of priority, carrier and hospital.

    Shipments are pre-aggregated at the finest grain to avoid replicating them across the cube's eight grouping sets.
    """
    dimensions = {
        "priority": "all_priorities",
        "carrier": "all_carriers",
        "hospital_id": "all_hospitals",
    }
    segment_counts = (
        measures.filter_delivered(shipments)
        .groupBy(*dimensions)
        .agg(*measures.delivery_counts())
    )
    cube = segment_counts.cube(*dimensions).agg(
        *((grouping(column) == 1).alias(flag) for column, flag in dimensions.items()),
        F.sum("delivered_count").alias("total_shipments"),
        F.sum("on_time_count").alias("on_time_count"),
    )
    sla_rates = cube.select(
        *dimensions.values(),
        *dimensions,
        "total_shipments",
        "on_time_count",
        measures.sla_rate("total_shipments"),
    )
    return sla_rates.withColumn(
        "meets_target", measures.meets_target("shipment_sla_pct")
    )


def compute_inventory_turnover(
    inventory: DataFrame, shipments: DataFrame, product_lookup: DataFrame
) -> DataFrame:
    """Compute cost of goods shipped divided by average inventory value, per month and category.

    ``product_lookup`` maps each product name to its category. Inventory value is averaged per hospital
    and product first, so frequently counted items are not overweighted.
    """
    keys = ["month_start", "category"]
    cogs_by_product = shipments.groupBy(
        month_start("ship_date").alias("month_start"), "product_name"
    ).agg(F.sum(col("quantity_shipped") * col("cost_per_unit")).alias("cogs"))
    categories = product_lookup.select("product_name", "category")
    mean_value = try_divide(F.sum("inventory_value"), count("inventory_value")).cast(
        "decimal(28,12)"
    )
    avg_inventory = inventory.groupBy(
        month_start("record_date").alias("month_start"),
        "category",
        "hospital_id",
        "product_id",
    ).agg(mean_value.alias("stock_value"))
    totals = merge_aggregates(
        keys,
        join_lookup(cogs_by_product, categories, "product_name").select(*keys, "cogs"),
        avg_inventory.select(*keys, "stock_value"),
    )
    cogs = zeroifnull("cogs").cast("double")
    stock_value = col("stock_value").cast("double")
    return totals.select(
        *keys,
        cogs.alias("cogs"),
        stock_value.alias("avg_inventory_value"),
        try_divide(cogs, stock_value).alias("turnover_ratio"),
    )
