"""Supplier scorecards, tier history and duplicate detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lag,
    lit,
)

from supplyops.config import TIERS
from supplyops.functions.cases import first_match, map_values
from supplyops.functions.dates import month_start, utc_date, utc_midnight
from supplyops.functions.text import clean_lower, clean_upper
from supplyops.kpis import measures
from supplyops.operators.components import find_component_roots
from supplyops.operators.joins import join_as_of, join_lookup, merge_aggregates
from supplyops.sources.scratch import materialize
from supplyops.warehouse.dimensions import get_current_suppliers

_TIER_RANKS = {tier: rank for rank, tier in enumerate(TIERS)}


def build_scorecard(
    inventory: DataFrame,
    shipments: DataFrame,
    procurement: DataFrame,
    dim_supplier: DataFrame,
) -> DataFrame:
    """Return one row per supplier with stockout, delivery and spend metrics."""
    order_aggregates = count("*").alias("total_orders"), F.sum(
        "total_order_value"
    ).alias("spend")
    totals = merge_aggregates(
        ["supplier_id"],
        inventory.groupBy("supplier_id").agg(*measures.stock_counts()),
        shipments.groupBy("supplier_id").agg(
            *measures.delivery_counts(), F.sum("shipment_cost").alias("cost")
        ),
        procurement.groupBy("supplier_id").agg(*order_aggregates),
    )
    current_suppliers = get_current_suppliers(dim_supplier).select(
        "supplier_id", "supplier_name", "supplier_type"
    )
    return join_lookup(
        totals.filter(isnotnull("supplier_id")).fillna(0),
        current_suppliers,
        "supplier_id",
    ).select(
        *current_suppliers.columns,
        "total_skus",
        "stockout_count",
        "delivered_count",
        measures.sla_rate(),
        col("cost").cast("decimal(22,2)").alias("total_shipment_cost"),
        "total_orders",
        col("spend").cast("decimal(24,2)").alias("actual_spend"),
    )


def compute_sla_by_tier_at_ship_date(
    shipments: DataFrame, dim_supplier: DataFrame
) -> DataFrame:
    """Compute monthly delivery performance by supplier tier as of the start of the ship date (UTC)."""
    daily_totals = (
        measures.filter_delivered(shipments)
        .groupBy("supplier_id", "ship_date")
        .agg(
            *measures.delivery_counts(), F.sum("delivery_delay_days").alias("delay_sum")
        )
        .withColumn("instant", utc_midnight("ship_date"))
    )
    tier_history = dim_supplier.select(
        "supplier_id",
        col("effective_start_dt").alias("instant"),
        _tier_or_unrated().alias("tier"),
    )
    tier = coalesce("tier", lit("NO_VERSION")).alias("tier_at_shipping")
    monthly_totals = (
        join_as_of(daily_totals, tier_history, "supplier_id", "instant")
        .groupBy(month_start("ship_date").alias("month_start"), tier)
        .agg(
            F.sum("delivered_count").alias("total_shipments"),
            count_distinct("supplier_id").alias("supplier_count"),
            F.sum("on_time_count").alias("on_time_count"),
            F.sum("delay_sum").alias("delay_sum"),
        )
    )
    avg_delay_days = expr("delay_sum / total_shipments").alias("avg_delay_days")
    return monthly_totals.select(
        "*", measures.sla_rate("total_shipments"), avg_delay_days
    ).drop("delay_sum")


def summarize_tier_changes(dim_supplier: DataFrame) -> DataFrame:
    """Return the change count and average days spent in the previous tier, per month and tier transition."""
    history_window = Window.partitionBy("supplier_id").orderBy("effective_start_dt")
    effective_start = col("effective_start_dt")
    # Other changes also create SCD versions. Drop those so the preceding row marks the start of the previous tier.
    tier_changes = (
        dim_supplier.select(
            "supplier_id", effective_start, _tier_or_unrated().alias("to_tier")
        )
        .withColumn("from_tier", lag("to_tier").over(history_window))
        .filter(~col("from_tier").eqNullSafe(col("to_tier")))
        .withColumn(
            "days_held",
            datediff(
                utc_date(effective_start),
                utc_date(lag(effective_start).over(history_window)),
            ),
        )
    )
    old_rank, new_rank = (
        map_values(col(tier_column), _TIER_RANKS)
        for tier_column in ("from_tier", "to_tier")
    )
    return (
        tier_changes.filter(isnotnull("from_tier"))
        .groupBy(
            month_start(utc_date(effective_start)).alias("month_start"),
            "from_tier",
            "to_tier",
        )
        .agg(count("*").alias("change_count"), avg("days_held").alias("avg_days_held"))
        .withColumn(
            "direction",
            first_match(
                {"UP": new_rank < old_rank, "DOWN": new_rank > old_rank}, "UNRANKED"
            ),
        )
    )


def find_duplicate_groups(supplier_master: DataFrame) -> DataFrame:
    """Group supplier ids into connected components by shared name or email address.

    Ids that share a value are linked only to the smallest of them, so the number of edges grows
    linearly rather than quadratically with the number of ids sharing that value.
    """
    cleaned = supplier_master.select(
        clean_upper("supplier_id").alias("node"),
        clean_upper("supplier_name").alias("name"),
        clean_lower("contact_email").alias("email"),
    )
    attributes = materialize(
        cleaned.filter("node != ''")
        .unpivot("node", ["name", "email"], "kind", "value")
        .distinct()
    )
    match_keys = attributes.filter("value != ''")
    min_nodes = match_keys.groupBy("kind", "value").agg(F.min("node").alias("parent"))
    edges = (
        join_lookup(match_keys, min_nodes, ["kind", "value"])
        .filter("parent < node")
        .select("node", "parent")
    )
    roots = find_component_roots(edges)
    members = join_lookup(
        attributes.select("node").distinct(), roots, "node"
    ).selectExpr("node AS supplier_id", "coalesce(parent, node) AS group_id")
    group_sizes = roots.groupBy(col("parent").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        join_lookup(members, group_sizes, "group_id")
        .select(*members.columns, "group_size")
        .fillna({"group_size": 1})
    )


def _tier_or_unrated() -> Column:
    return coalesce(clean_upper("reliability_tier"), lit("UNRATED"))
