"""Query entry points for the quality checks.

The underlying jobs raise `ChecksFailed` after storing their results. A query logs that failure and
returns the results, so that failing rules can be reported like passing ones.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyops.catalog import Catalog, open_catalog
from supplyops.config import FIRST_FEED_DATE
from supplyops.curation.feed import Feed
from supplyops.curation.feeds import FEEDS, INVENTORY, PROCUREMENT, SHIPMENTS
from supplyops.functions.dates import run_time
from supplyops.quality import freshness
from supplyops.quality.rules import load_rules
from supplyops.session import run_concurrently

# The record ID column in each source system.
_SOURCE_ID_COLUMNS = {INVENTORY: "item_id", SHIPMENTS: "id", PROCUREMENT: "order_id"}


def source_freshness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each feed's age and status at every nightly check, up to the one that follows the run date."""
    tables = open_catalog(spark, data_dir, **options)
    feeds = {feed.name: tables.raw(feed.raw_name) for feed in FEEDS}
    return freshness.feed_freshness(
        feeds, FIRST_FEED_DATE, run_time(tables.run_date).date()
    )


def source_freshness_gate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report curated source freshness at the run date's nightly check and, assuming no new data, at the next."""
    tables = open_catalog(spark, data_dir, **options)
    check_times = [
        run_time(tables.run_date + timedelta(days=offset)) for offset in (0, 1)
    ]
    return freshness.curated_freshness(
        {feed: tables.raw(feed.raw_name) for feed in FEEDS}, check_times
    )


def inventory_partition_gate(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report whether each run date's inventory partition arrived on time, was backfilled or is missing."""
    tables = open_catalog(spark, data_dir, **options)
    raw = tables.raw(INVENTORY.raw_name)
    return freshness.partition_history(
        raw, tables.curated_inventory, FIRST_FEED_DATE, tables.run_date
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report how many nights late each feed's rows arrive, and the percentage a given lookback window would load."""
    tables = open_catalog(spark, data_dir, **options)
    return freshness.lateness_profile(
        {feed: tables.raw(feed.raw_name) for feed in FEEDS}
    )
