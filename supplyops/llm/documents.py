"""Utilities for reading, sampling and materializing document tables."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    isnotnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from supplyops.session import trim_driver
from supplyops.sources.scratch import materialize

log = logging.getLogger(__name__)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Broadcast threshold for an id set, in 64-bit masks: 16 MB of rows, covering up to 64 million consecutive ids.
MAX_BROADCAST_MASKS = 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept, so
    identical rows count once. Both cases log a warning. If all ids are unique and non-null, the only
    cost is one scan of the id column.
    """
    invalid_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    if not (count := invalid_ids.count()):
        return docs
    log.warning(
        "%d document ids are null or repeated; at most one row of each takes part",
        count,
    )
    row_struct = struct("*")
    selected_row = max_by(
        row_struct, struct(text_or_empty(), to_json(row_struct))
    ).alias("chosen")
    deduplicated = (
        docs.join(invalid_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(selected_row)
        .select("chosen.*")
    )
    return (
        exclude_by_ids(docs, invalid_ids)
        .filter(isnotnull("doc_id"))
        .unionByName(deduplicated)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is in ``ids``, preserving column order."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``dropped``. The complement of `filter_by_ids`."""
    return _join_on_ids(docs, dropped, "left_anti")


def lot() -> Column:
    """Hash ``doc_id`` to a uniform value in [0, 1), so sampling is deterministic across runs and retries."""
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), lit("lot")), 11
    ) / float(2**53)


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def stored(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize the DataFrame to shared storage and immediately clean up its upstream shuffle files."""
    trim_driver(rows.sparkSession)
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return store(rows)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return store(rows)
    finally:
        conf.unset(SHUFFLE_CLEANUP_SETTING)


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents against a bitmap of ids. Texts are shuffled only if the bitmap is too large to broadcast."""
    block = expr("shiftright(bigint(doc_id), 6)")
    bit_index = "int(bigint(doc_id) & 63)"
    masks = stored(
        ids.groupBy(block.alias("block")).agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) AS mask")
        )
    )
    if masks.count() <= MAX_BROADCAST_MASKS:
        masks = broadcast(masks)
    return docs.join(
        masks,
        (block == masks["block"]) & (bit_get(masks["mask"], expr(bit_index)) == 1),
        how,
    )
