"""Tests that compare approximate aggregations with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import isnull

from supplyops.analytics import queries, sketches
from supplyops.catalog import open_catalog
from tests.rows import values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    transit_days_by_lane = defaultdict(list)
    delivered_df = open_catalog(spark, data_dir).stg_shipments.filter(
        "actual_delivery_date IS NOT NULL"
    )
    for priority, carrier, days in values(
        delivered_df, "priority", "carrier", "actual_transit_days"
    ):
        transit_days_by_lane[priority, carrier].append(days)
    results = queries.approx_delivery_percentiles(spark, data_dir).collect()
    assert {row[:3] for row in results} == {
        (*lane, len(days)) for lane, days in transit_days_by_lane.items()
    }
    for priority, carrier, shipment_count, *estimates in results:
        days = transit_days_by_lane[priority, carrier]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in days
            assert sum(day < estimate for day in days) <= math.ceil(
                (quantile + 0.005) * shipment_count
            )
            assert sum(day <= estimate for day in days) >= math.floor(
                (quantile - 0.005) * shipment_count
            )


def test_approx_distinct_products_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    groups = defaultdict(list)
    staged_df = open_catalog(spark, data_dir).stg_inventory
    for hospital, day, product, status in values(
        staged_df, "hospital_id", "record_date", "product_id", "stock_status"
    ):
        for key in (
            (hospital, day.replace(day=1)),
            (hospital, None),
            (None, day.replace(day=1)),
            (None, None),
        ):
            groups[key].append((product, status))
    results = queries.approx_distinct_products(spark, data_dir).collect()
    assert {row[:3] for row in results} == {
        (*key, len(records)) for key, records in groups.items()
    }
    for hospital, month, _, product_estimate, stockout_estimate in results:
        records = groups[hospital, month]
        stockout_products = {
            product for product, status in records if status == "STOCKOUT"
        }
        assert product_estimate == pytest.approx(
            len({product for product, _ in records}), rel=0.05
        )
        assert stockout_estimate == pytest.approx(len(stockout_products), rel=0.05)


def test_sketch_is_within_tolerance_at_high_cardinality(spark):
    inventory_df = spark.range(400_000).selectExpr(
        "string(id % 7) AS hospital_id",
        "date'2024-06-01' AS record_date",
        "string(id % 200000) AS product_id",
        "IF(id < 50000, 'STOCKOUT', 'LOW') AS stock_status",
    )
    totals = (
        sketches.distinct_products(inventory_df)
        .filter(isnull("hospital_id") & isnull("month_start"))
        .first()
    )
    assert totals[3:] == pytest.approx((200_000, 50_000), rel=0.03)
