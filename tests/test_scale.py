"""Test scalability and fault tolerance: shuffle counts, scan pruning, data skew and task retries."""

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, isnotnull

from supplyops.catalog import open_catalog
from supplyops.curation.feeds import FEEDS, INVENTORY
from supplyops.dashboards import queries as dashboards
from supplyops.functions.dates import run_time
from supplyops.kpis.queries import kpi_target_evaluation
from supplyops.operators.dedup import keep_first
from supplyops.operators.joins import join_lookup
from supplyops.operators.layout import cluster_for_write
from supplyops.quality.evaluation import evaluate_rules
from supplyops.quality.rules import DUPLICATE, NULL_CHECK, Rule
from supplyops.session import configure_shuffle_partitions
from supplyops.sources.scratch import materialize
from tests.comparison import assert_same_rows, plan_of, drop_audit_timestamps
from tests.conditions import settings
from tests.rows import RUN_DATE

ROWS = 300_000
# Scaled down so that the test data exceeds these thresholds by as much as a production table would.
TIGHT_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark, as_if_large):
    """A skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, TIGHT_LIMITS):
        yield spark.range(ROWS, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )


@pytest.fixture
def whole_plan(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        yield plan_of


def max_rows_per_task(df: DataFrame) -> int:
    """Return the maximum number of rows written by a single task."""
    rows_per_file_df = materialize(df).groupBy("_metadata.file_path").count()
    return rows_per_file_df.agg(F.max("count")).first()[0]


def scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_curation_uses_one_scan_and_one_shuffle(spark, sample_dir, whole_plan, feed):
    plan = whole_plan(open_catalog(spark, sample_dir).curated(feed))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "PushedFilters: [IsNotNull(" in plan


def test_skewed_key_duplicates_are_dropped_before_shuffle(skewed, whole_plan):
    deduped_df = keep_first(skewed, ["key"], [asc("value")])
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", whole_plan(deduped_df)
    )
    assert deduped_df.count() == ROWS * 2 // 3 + 1


def test_lookup_too_large_to_broadcast_splits_skewed_key(skewed):
    joined_df = join_lookup(
        skewed, skewed.groupBy("key").agg(count("*").alias("copies")), "key"
    )
    assert max_rows_per_task(joined_df) < ROWS / 6
    assert joined_df.filter(isnotnull("copies")).count() == ROWS


def test_small_lookup_derived_from_large_table_is_broadcast(spark):
    large_df = spark.range(5_000_000).withColumn("key", col("id") % 10)
    plan = plan_of(join_lookup(large_df, large_df.groupBy("key").count(), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skewed_partition_is_written_by_multiple_tasks(skewed):
    assert max_rows_per_task(cluster_for_write(skewed, ["key"])) < ROWS / 6


def test_delivery_reports_prune_source_columns_after_vendor(
    spark, sample_dir, whole_plan
):
    (columns,) = scanned_columns(
        whole_plan(dashboards.shipment_kpi_cards(spark, sample_dir))
    )
    assert columns[-2:] == ["vendor", "landed_at"]


def test_report_on_stored_tables_prunes_partitions_and_columns(
    spark, odd_dir, lake, whole_plan
):
    lake.curated(INVENTORY).replace(open_catalog(spark, odd_dir).curated_inventory)
    plan = whole_plan(dashboards.daily_fill_rate_trend(spark, odd_dir, lake=lake))
    assert re.search(rf"PartitionFilters: \[[^]]*>= {date(2024, 6, 1)}", plan)
    assert scanned_columns(plan) == [
        [
            "inventory_id",
            "product_id",
            "hospital_id",
            "quantity_on_hand",
            "stock_status",
        ]
    ]


def test_rules_share_one_scan_plus_one_per_additional_duplicate_key(
    spark, sample_dir, whole_plan
):
    raw_df = open_catalog(spark, sample_dir).raw("inventory_raw")
    rules = [Rule(name, NULL_CHECK, name) for name in raw_df.columns[:4]] + [
        Rule("twice", DUPLICATE, "item_id")
    ] * 2
    plan = whole_plan(
        evaluate_rules(
            raw_df, [*rules, Rule("other", DUPLICATE, "category")], run_time(RUN_DATE)
        )
    )
    assert scanned_columns(plan) == [raw_df.columns[:4], ["category"]]


def test_kpi_target_evaluation_does_not_rescan_raw_shipments(spark, sample_dir):
    assert not any(
        "shipments_raw" in path
        for path in kpi_target_evaluation(spark, sample_dir).inputFiles()
    )


def test_inventory_is_hash_aggregated_before_sort_aggregating_product_names(
    spark, sample_dir, whole_plan
):
    plan = whole_plan(open_catalog(spark, sample_dir).counted_products)
    assert plan.rindex("SortAggregate") < plan.index("HashAggregate")


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    configure_shuffle_partitions(session, 1024**4)
    assert session.conf.get(conf_key) == "8"
    session.conf.unset(conf_key)
    configure_shuffle_partitions(session, 1024**4)
    assert session.conf.get(conf_key) == "65536"


def test_task_retries_do_not_change_table_contents_or_row_count(spark, odd_dir, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is made to fail")

    raw_df = open_catalog(spark, odd_dir).raw("inventory_raw")
    expected_df = INVENTORY.curate(raw_df, RUN_DATE)
    table = lake.curated(INVENTORY)
    assert (
        table.replace(expected_df.mapInArrow(fail_first_attempt, expected_df.schema))
        == expected_df.count()
    )
    assert_same_rows(
        drop_audit_timestamps(table.read()), drop_audit_timestamps(expected_df)
    )
