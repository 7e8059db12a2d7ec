"""Supplier dashboard panels, based on delivery-derived scores rather than supplier master ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit

from supplyops.config import TIERS, WATCH_LIST
from supplyops.functions.numbers import percent
from supplyops.kpis.measures import mean_score
from supplyops.operators.joins import join_lookup, with_size_stats, merge_aggregates
from supplyops.operators.ranking import top_n
from supplyops.operators.spines import create_local_df
from supplyops.schemas import STRING, schema_of
from supplyops.warehouse.dimensions import get_current_suppliers


def kpi_cards(scores: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Return one row with the active, scored and watch-list supplier counts and the mean reliability score."""
    return merge_aggregates(
        [],
        get_current_suppliers(dim_supplier).agg(
            count_if("is_active").alias("active_suppliers")
        ),
        scores.agg(
            count("*").alias("scored_suppliers"),
            mean_score().alias("avg_reliability_score"),
            count_if(col("reliability_tier") == WATCH_LIST).alias("watch_list_count"),
        ),
    )


def get_top_and_bottom_suppliers(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the TOP and BOTTOM ``n`` suppliers by score. Both lists break ties by highest shipment count."""
    scores = with_size_stats(
        scores.select(
            "supplier_id",
            "supplier_name",
            "total_shipments",
            "reliability_score",
            "reliability_tier",
        )
    )
    tie_breakers = [desc("total_shipments"), asc("supplier_id"), asc("supplier_name")]

    def rank_suppliers(list_name: str, score_order: Column) -> DataFrame:
        ranked = top_n(scores, [score_order, *tie_breakers], n, "list_rank")
        return ranked.select(
            lit(list_name).alias("list_name"), "list_rank", *scores.columns
        )

    return rank_suppliers("TOP", desc("reliability_score")).unionByName(
        rank_suppliers("BOTTOM", asc("reliability_score"))
    )


def compute_tier_distribution(scores: DataFrame) -> DataFrame:
    """Compute the share of suppliers and deliveries in each of the four reliability tiers."""
    counts = scores.groupBy("reliability_tier").agg(
        count("*").alias("supplier_count"),
        F.sum("total_shipments").alias("total_shipments"),
    )
    tiers = create_local_df(
        scores.sparkSession,
        [(tier,) for tier in TIERS],
        schema_of(reliability_tier=STRING),
    )
    all_tiers_window = Window.partitionBy()
    shares = {
        share_column: percent(
            col(count_column), F.sum(count_column).over(all_tiers_window)
        )
        for share_column, count_column in (
            ("supplier_share_pct", "supplier_count"),
            ("shipment_share_pct", "total_shipments"),
        )
    }
    return tiers.join(counts, "reliability_tier", "left").fillna(0).withColumns(shares)


def build_watch_list(scores: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Return watch-list suppliers, enriched with master contact, contract and rating data where available."""
    watch_list = scores.filter(col("reliability_tier") == WATCH_LIST).select(
        "supplier_id",
        "supplier_name",
        "total_shipments",
        "on_time_rate",
        "avg_delay_days",
        "reliability_score",
    )
    supplier_master = get_current_suppliers(dim_supplier).selectExpr(
        "supplier_id",
        "true AS in_master",
        "reliability_tier AS master_tier",
        "contact_email",
        "contract_end_dt",
        "is_active",
    )
    return join_lookup(watch_list, supplier_master, "supplier_id").fillna(
        {"in_master": False}
    )
