"""Deterministic deduplication by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number, xxhash64

KEY_HASH = "_key_hash"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    with_hash: bool = False,
) -> DataFrame:
    """Keep the first row for each key in the given order.

    Spark plans this as a group limit on both sides of the shuffle, so each map task emits at most
    one row per key and a hot key cannot overload a reducer. The window is partitioned by a key hash
    first because the sorter starts by comparing an eight-byte prefix, which ids often share.
    ``with_hash`` keeps that hash in `KEY_HASH`; grouping by it and the keys needs no further shuffle.
    """
    row_num = row_number().over(Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by))
    deduped_df = (
        df.withColumn(KEY_HASH, xxhash64(*keys))
        .withColumn("_place", row_num)
        .filter("_place = 1")
    )
    return (
        deduped_df.drop("_place") if with_hash else deduped_df.drop("_place", KEY_HASH)
    )


def tiebreak_order(columns: Iterable[str]) -> list[Column]:
    """Return a deterministic tie-breaking sort order: each column ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]
