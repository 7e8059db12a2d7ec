"""Joins whose large side may be skewed on one key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, last, lit, struct

from supplyops.operators.layout import fits_broadcast, is_plain_scan
from supplyops.sources.scratch import materialize


def with_size_stats(lookup: DataFrame) -> DataFrame:
    """Return the same rows with reliable size statistics for the planner.

    A lookup derived from a large table inherits that table's size estimate, so Spark would shuffle
    the other side before finding that it could have broadcast. Such a lookup is materialized first.
    If it really is too large to broadcast, it then gets its own shuffle, which adaptive query
    execution (AQE) needs in order to split skewed partitions on the other side.
    """
    return (
        lookup
        if is_plain_scan(lookup) or fits_broadcast(lookup)
        else materialize(lookup)
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key, using a broadcast join if it fits and a skew join otherwise."""
    return rows.join(with_size_stats(lookup), on, how)


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, using a null-safe semi join on all of its columns."""
    return rows.join(_prefix_key_columns(keys), _key_join_conditions(keys), "left_semi")


def lacking_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``: the anti join counterpart of `having_keys`."""
    return rows.join(_prefix_key_columns(keys), _key_join_conditions(keys), "left_anti")


def flag_matching_keys(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking the rows with a null-safe match in ``keys``. The keys must be distinct."""
    joined = rows.join(
        _prefix_key_columns(keys).withColumn(flag_col, lit(True)),
        _key_join_conditions(keys),
        "left",
    )
    return joined.select(*rows.columns, isnotnull(flag_col).alias(flag_col))


def _prefix_key_columns(keys: DataFrame) -> DataFrame:
    return keys.toDF(*(f"_key_{name}" for name in keys.columns))


def _key_join_conditions(keys: DataFrame) -> list[Column]:
    return [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns]


def merge_aggregates(keys: Sequence[str], *aggregates: DataFrame) -> DataFrame:
    """Union the aggregates and sum each non-key column per key. A column with no values for a key is null.

    This is equivalent to a null-safe full outer join of any number of aggregates, in a single shuffle.
    """
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aggregates,
    )
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name not in keys)
    )


def join_as_of(
    events: DataFrame, versions: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    Both sides must have ``key_col`` and ``time_col``. They are unioned into one timeline per key, so
    no event matches more than one version. Aggregate the events to one row per key and time first,
    so that the size of each window partition is bounded by the number of dates.
    """
    value_cols = [name for name in versions.columns if name not in (key_col, time_col)]
    changes = versions.select(
        key_col, time_col, struct(*value_cols).alias("_version")
    ).filter(isnotnull(key_col))
    timeline = events.unionByName(changes, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(time_col, isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_in_force", last("_version", ignorenulls=True).over(running_window)
        )
        .filter(isnull("_version"))
        .select(*events.columns, "_in_force.*")
    )
