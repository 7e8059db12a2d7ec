"""Curation jobs exposed as queries. Each writes to the output data lake and returns the stored result."""

from datetime import timedelta
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from supplyops.catalog import Catalog, open_catalog
from supplyops.curation import crosswalks
from supplyops.curation.audit import count_outcomes, summarize_rejections
from supplyops.curation.feed import SOURCE_ROW, Feed
from supplyops.curation.feeds import FEEDS, INVENTORY, PROCUREMENT, SHIPMENTS
from supplyops.curation.maintenance import (
    refresh_inventory_dates,
    replay_shipment_quarantine,
)
from supplyops.functions.dates import run_time
from supplyops.session import run_concurrently


def quarantine_inventory(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine inventory records with a missing item or hospital, or a negative quantity or cost."""
    return _quarantine(open_catalog(spark, data_dir, **options), INVENTORY)


def quarantine_shipments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine shipment lines with a missing ID or vendor, or an invalid ship or scheduled date."""
    return _quarantine(open_catalog(spark, data_dir, **options), SHIPMENTS)


def quarantine_procurement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Quarantine order lines with a missing order ID or product, or a quantity of 0 or less."""
    return _quarantine(open_catalog(spark, data_dir, **options), PROCUREMENT)


def load_audit(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Append each feed's curated, rejected and duplicate row counts to the audit table and return this run's rows."""
    catalog = open_catalog(spark, data_dir, **options)
    audit = catalog.output.load_audit
    run_id = f"counted without curating, {uuid4()}"
    counts = {feed: count_outcomes(feed, catalog.raw(feed.raw_name)) for feed in FEEDS}
    run_concurrently(
        spark,
        (
            partial(audit.append, feed, catalog.run_date, counts[feed], run_id)
            for feed in FEEDS
        ),
    )
    return (
        audit.read()
        .filter(col("input_state") == run_id)
        .drop("error_message", "input_state", "created_at")
    )


def quarantine_reason_summary(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return the quarantined row count, violation count and first occurrence for each validation rule."""
    catalog = open_catalog(spark, data_dir, **options)
    return reduce(
        DataFrame.unionByName,
        (summarize_rejections(feed, catalog.raw(feed.raw_name)) for feed in FEEDS),
    )


def supplier_id_crosswalk(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Map each vendor and department name variant to its supplier ID, flagging ID splits and collisions."""
    catalog = open_catalog(spark, data_dir, **options)
    return crosswalks.build_supplier_crosswalk(
        catalog.raw("shipments_raw"), catalog.raw("procurement_raw")
    )


def hospital_id_crosswalk(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Map destinations and customer states to hospital IDs, flagging collisions and IDs missing from master data."""
    raw = open_catalog(spark, data_dir, **options).raw
    return crosswalks.build_hospital_crosswalk(
        raw("shipments_raw"), raw("procurement_raw"), raw("hospitals_raw")
    )


def curated_partition_refresh(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Curate inventory as of a week ago, then incrementally load the remaining records, including late arrivals.

    Returns one row per partition with its ETL run date, which shows which partitions were rewritten.
    """
    catalog = open_catalog(spark, data_dir, **options)
    raw_df = catalog.raw(INVENTORY.raw_name)
    curated_table = catalog.output.curated(INVENTORY)
    cutoff_date = catalog.run_date - timedelta(weeks=1)
    before_cutoff = col("landed_at") < run_time(cutoff_date)
    curated_table.replace(INVENTORY.curate(raw_df.filter(before_cutoff), cutoff_date))
    refresh_inventory_dates(
        catalog.output,
        raw_df.filter(before_cutoff),
        raw_df.filter(~before_cutoff),
        catalog.run_date,
    )
    partitions = curated_table.read().groupBy(
        "record_date", nullif("category", lit("")).alias("category")
    )
    return partitions.agg(
        count("*").alias("row_count"),
        F.sum("quantity_on_hand").alias("total_units_on_hand"),
        F.max(col("etl_run_date").cast("date")).cast("string").alias("etl_run_date"),
    )


def _quarantine(catalog: Catalog, feed: Feed) -> DataFrame:
    return catalog.output.quarantine(feed, catalog.run_date).publish(
        feed.rejected(catalog.raw(feed.raw_name))
    )
