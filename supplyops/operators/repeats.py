"""Bloom filter pre-filtering for large tables, so that only the few rows that may share a key are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from supplyops.operators.dedup import keep_first
from supplyops.operators.joins import having_keys, lacking_keys
from supplyops.operators.layout import (
    coalesce_for_aggregation,
    is_large,
    limit_scan_partition_size,
)
from supplyops.sources.scratch import Materializer, materialize

# The upper 20 bits of a hash select a word in the filter, and the lower 18 select three bits in that word.
_HASH_BITS = 38
_WORD_INDEX_EXPR = "shiftright(_short_hash, 18)"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_short_hash, {offset}) & 63))"
    for offset in (0, 6, 12)
)


class KeyBloomFilter:
    """A Bloom filter of the rows that occur ``at_least`` times or more in ``keys``. Only their hashes are shuffled.

    It has no false negatives and broadcasts at most 2**20 words. The false positive rate rises as the
    filter fills up, which increases the number of shuffled rows but does not affect results.
    """

    def __init__(self, keys: DataFrame, at_least: int = 1):
        full_hash = xxhash64(
            *(col(field.name).cast(field.dataType) for field in keys.schema)
        )
        self._hash = shiftrightunsigned(full_hash, 64 - _HASH_BITS)
        hashes = (
            keys.groupBy(self._hash.alias("_short_hash"))
            .count()
            .filter(col("count") >= at_least)
        )
        words = hashes.groupBy(expr(f"{_WORD_INDEX_EXPR} AS _word")).agg(
            expr(f"bit_or({_BIT_MASK_EXPR}) AS _bits")
        )
        self._words = broadcast(materialize(words))

    def flagged(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column marking the rows whose key may be in the filter."""
        probed = rows.withColumn("_short_hash", self._hash).join(
            self._words, expr(f"{_WORD_INDEX_EXPR} = _word"), "left"
        )
        return probed.select(
            *rows.columns,
            expr(f"(({_BIT_MASK_EXPR}) & ~coalesce(_bits, 0L)) = 0").alias(flag_col),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key is definitely not in the filter and those whose key may be."""
        probed = self.flagged(rows, "_suspected")
        return probed.filter("NOT _suspected").drop("_suspected"), probed.filter(
            "_suspected"
        ).drop("_suspected")

    def suspects(self, rows: DataFrame) -> DataFrame:
        return self.split(rows)[1]


def deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    materializer: Materializer | None = None,
) -> DataFrame:
    """Deduplicate like `keep_first`, optimized for mostly unique keys.

    A large table is scanned three times, first for its keys only, so the input must be deterministic.
    In return, rows known to be unique are neither sorted nor shuffled. ``materializer`` stores the remaining
    rows after deduplication, so that the result can be read repeatedly without a shuffle.
    """
    if not is_large(rows):
        return keep_first(rows, keys, order_by)
    unique, deduplicated = deduplicate_in_parts(rows, keys, order_by)
    return unique.unionByName(
        materializer(deduplicated) if materializer else deduplicated
    )


def deduplicate_in_parts(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    duplicate_filter: KeyBloomFilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the two parts of `deduplicate` for a large table: unshuffled unique rows and the deduplicated rest.

    Passing a prebuilt ``duplicate_filter`` skips the scan that finds the duplicate keys.
    """
    limit_scan_partition_size(rows.sparkSession)
    unique, candidates = (
        duplicate_filter or KeyBloomFilter(rows.select(*keys), at_least=2)
    ).split(rows)
    return unique, keep_first(candidates, keys, order_by)


def keep_latest(
    rows: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[Column]
) -> DataFrame:
    """Return the latest row of each long time series. Large tables shuffle only rows that may be the latest."""
    if is_large(rows):
        rows = KeyBloomFilter(
            coalesce_for_aggregation(rows)
            .groupBy(*keys)
            .agg(F.max(time_col).alias(time_col))
        ).suspects(rows)
    return keep_first(rows, keys, [desc(time_col), *tiebreakers])


def having_shared_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join like `having_keys`, for tables with few keys in common. Only candidate matches are shuffled."""
    if not is_large(keys):
        return having_keys(rows, keys)
    bloom_filter = KeyBloomFilter(rows.select(*keys.columns).union(keys), at_least=2)
    return having_keys(bloom_filter.suspects(rows), bloom_filter.suspects(keys))


def lacking_shared_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``: the anti join counterpart of `having_shared_keys`."""
    if not is_large(keys):
        return lacking_keys(rows, keys)
    bloom_filter = KeyBloomFilter(rows.select(*keys.columns).union(keys), at_least=2)
    unmatched, candidates = bloom_filter.split(rows)
    return unmatched.unionByName(lacking_keys(candidates, bloom_filter.suspects(keys)))
