"""Approximate percentiles and distinct counts using mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from supplyops.functions.dates import month_start
from supplyops.kpis import measures

PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def compute_delivery_percentiles(shipments: DataFrame) -> DataFrame:
    """Estimate median and tail transit days per priority and carrier, since the mean hides the distribution."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    transit_days = percentile_approx(
        "actual_transit_days", quantiles, PERCENTILE_ACCURACY
    )
    percentile_columns = (
        transit_days[index].alias(f"p{percentile}_days")
        for index, percentile in enumerate(PERCENTILES)
    )
    grouped = measures.filter_delivered(shipments).groupBy("priority", "carrier")
    return grouped.agg(count("*").alias("delivered_count"), *percentile_columns)


def distinct_products(inventory: DataFrame) -> DataFrame:
    """Estimate distinct counts of stocked and out-of-stock products by hospital and month, with subtotals.

    A null grouping key means all hospitals or all months. HyperLogLog sketches are built once per hospital
    and month, then merged for the subtotals.
    """
    # Hash first because the sketch would ignore an empty id.
    product_hash = xxhash64("product_id")
    monthly_sketches = inventory.groupBy(
        "hospital_id", month_start("record_date").alias("month_start")
    ).agg(
        count("*").alias("counts"),
        hll_sketch_agg(product_hash, HLL_LG_CONFIG_K).alias("stocked"),
        hll_sketch_agg(
            when(measures.is_stockout(), product_hash), HLL_LG_CONFIG_K
        ).alias("ran_out"),
    )
    return monthly_sketches.cube("hospital_id", "month_start").agg(
        F.sum("counts").alias("total_skus"),
        _estimate_distinct_count("stocked").alias("distinct_products"),
        _estimate_distinct_count("ran_out").alias("distinct_stockout_products"),
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
