"""Feed availability and freshness at each nightly run, and profiling of late-arriving rows."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from supplyops.config import (
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    NIGHTLY_RUN_HOUR,
)
from supplyops.curation.feed import Feed
from supplyops.curation.feeds import INVENTORY
from supplyops.functions.cases import first_match
from supplyops.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    hours_between,
    utc_date,
    utc_midnight,
)
from supplyops.functions.numbers import percent
from supplyops.operators.dedup import keep_first
from supplyops.operators.spines import day_spine

FAILING_STATUSES = ("MISSING", "ERROR")


def first_check_date(landed_at: Column | str) -> Column:
    """Return the date of the first nightly check at or after ``landed_at``."""
    return utc_date(landed_at, MICROS_PER_DAY - NIGHTLY_RUN_HOUR * MICROS_PER_HOUR - 1)


def feed_freshness(
    feeds: Mapping[str, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Return each feed's age, new row count and status at every nightly check from ``start_date`` to ``end_date``.

    Feeds are aggregated to one row per night before the running maximum is computed.
    """
    day_before_start = start_date - timedelta(days=1)
    arrivals = reduce(
        DataFrame.unionByName,
        (
            df.select(lit(name).alias("entity"), "landed_at")
            for name, df in feeds.items()
        ),
    )
    nightly_stats = arrivals.groupBy(
        "entity",
        greatest(first_check_date("landed_at"), lit(day_before_start)).alias(
            "check_date"
        ),
    ).agg(F.max("landed_at").alias("newest"), count("*").alias("new_rows"))
    calendar = day_spine(
        arrivals.sparkSession, day_before_start, end_date, "check_date"
    )
    checks = calendar.withColumn("entity", explode(lit(list(feeds))))
    running_window = Window.partitionBy("entity").orderBy("check_date")
    checked_at = utc_midnight("check_date") + expr(f"INTERVAL {NIGHTLY_RUN_HOUR} HOURS")
    age = hours_between("last_landed_at", checked_at)
    return (
        checks.join(nightly_stats, ["entity", "check_date"], "left")
        .withColumn("last_landed_at", F.max("newest").over(running_window))
        .filter(col("check_date") >= start_date)
        .select(
            "entity",
            "check_date",
            "last_landed_at",
            age.alias("age_hours"),
            zeroifnull("new_rows").alias("new_rows"),
            _status(age).alias("status"),
        )
    )


def curated_freshness(
    feeds: Mapping[Feed, DataFrame], check_times: Sequence[datetime]
) -> DataFrame:
    """Return the latest curated load time, status and gate result for each check and raw feed.

    Rows that are rejected or dropped by deduplication do not count toward freshness.
    """

    def get_last_load_time(feed: Feed, raw: DataFrame) -> DataFrame:
        # Rows that tie on both sort keys have the same landed_at, so no further tiebreaker column has to be shuffled.
        deduplicated = keep_first(
            feed.accepted(raw), [feed.key], [feed.preference, desc("landed_at")]
        )
        return deduplicated.agg(
            lit(feed.name).alias("entity"), F.max("landed_at").alias("last_loaded_at")
        )

    load_times = reduce(
        DataFrame.unionByName,
        (get_last_load_time(feed, raw) for feed, raw in feeds.items()),
    )
    checks = load_times.withColumn("checked_at", explode(lit(list(check_times))))
    age = hours_between("last_loaded_at", "checked_at")
    return checks.select(
        utc_date("checked_at").alias("check_date"),
        "entity",
        "last_loaded_at",
        age.alias("age_hours"),
        _status(age).alias("status"),
        bool_and(~_status(age).isin(*FAILING_STATUSES))
        .over(Window.partitionBy("checked_at"))
        .alias("gate_passed"),
    )


def partition_history(
    inventory_raw: DataFrame, curated: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each run date's inventory partition status: PASS (on time), BACKFILLED (late) or MISSING."""
    run_date = col("run_date")
    partitions = curated.groupBy(
        col("record_date").alias("run_date"), coalesce("category", lit(""))
    ).count()
    daily_counts = partitions.groupBy(run_date).agg(
        F.sum("count").alias("row_count"), count("*").alias("partition_count")
    )
    arrivals = (
        INVENTORY.accepted(inventory_raw)
        .groupBy(col("counted_on").alias("run_date"))
        .agg(first_check_date(F.min("landed_at")).alias("first_seen"))
    )
    on_time = (col("first_seen") <= date_add(run_date, 1)).eqNullSafe(True)
    return (
        day_spine(curated.sparkSession, start_date, end_date, "run_date")
        .join(daily_counts, "run_date", "left")
        .join(arrivals, "run_date", "left")
        .select(
            run_date,
            zeroifnull("row_count").alias("row_count"),
            zeroifnull("partition_count").alias("partition_count"),
            on_time.alias("passed_on_time"),
            first_match(
                {"MISSING": isnull("row_count"), "PASS": on_time}, "BACKFILLED"
            ).alias("status"),
        )
    )


def lateness_profile(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's accepted, dated rows by how many nights they arrived after the run for their date.

    ``covered_pct`` is the cumulative percentage of rows, which a lookback window of that many days would load.
    """

    def count_by_delay(feed: Feed, raw: DataFrame) -> DataFrame:
        missed_runs = datediff(first_check_date("landed_at"), feed.date_column) - 1
        accepted = feed.derived(feed.accepted(raw))
        return accepted.groupBy(
            lit(feed.name).alias("entity"), missed_runs.alias("missed_runs")
        ).count()

    delay_counts = (
        reduce(
            DataFrame.unionByName,
            (count_by_delay(feed, raw) for feed, raw in feeds.items()),
        )
        .filter(isnotnull("missed_runs"))
        .groupBy("entity", greatest("missed_runs", lit(0)).alias("nights_late"))
        .agg(F.sum("count").alias("row_count"))
    )
    feed_window = Window.partitionBy("entity")
    row_total = F.sum("row_count")
    covered_pct = percent(
        row_total.over(feed_window.orderBy("nights_late")), row_total.over(feed_window)
    )
    return delay_counts.withColumn("covered_pct", covered_pct)


def _status(age: Column) -> Column:
    statuses = {
        "MISSING": age.isNull(),
        "ERROR": age > FRESHNESS_ERROR_HOURS,
        "WARN": age > FRESHNESS_WARN_HOURS,
    }
    return first_match(statuses, "PASS")
