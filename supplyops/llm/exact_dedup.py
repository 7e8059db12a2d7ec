"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition becomes a run with one entry per distinct text. Runs are then merged along a
binomial tree of radix ``fan_in``: in step k, run i is shuffled to run ``i - i mod fan_in**k``, where the
incoming runs are merged in digest order, keeping the smallest id for each text. Entries are merged
only if their digest, length and a second, independent hash all match.

Runs are partitioned into slices by digest prefix, so even the final merge is distributed across all
tasks. A text has at most ``fan_in`` entries in any merge, regardless of how many duplicates it has.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from supplyops.llm.documents import (
    filter_by_ids,
    deduplicate_by_id,
    stored,
    select_texts,
    exclude_by_ids,
)

DEDUP_KEY = ["digest", "size", "checksum"]
SLICE_BYTES = 3


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same SHA-256 digest, length and checksum."""


def find_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each duplicate group keeps its smallest id, or its largest with ``keep_largest``. ``fold_case``
    ignores ASCII case; no other normalization is applied. Null and empty texts are treated as equal.
    Null and duplicate ids are handled by `documents.deduplicate_by_id`.

    ``compare_texts`` also verifies duplicates byte for byte and raises `DigestCollision` rather than
    dropping a text that differs. It is the only step that shuffles texts.
    """
    return _find_duplicates(
        deduplicate_by_id(docs), fold_case, keep_largest, fan_in, compare_texts
    )


def drop_exact_duplicates(
    docs: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the documents that `find_duplicates` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(
        docs,
        _find_duplicates(docs, fold_case, keep_largest, fan_in, compare_texts).filter(
            ~col("kept")
        ),
    )


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge zero-indexed runs into one, with each text's minimum ``rank`` and occurrence count (``copies``)."""
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    level = entries.groupBy("run", *DEDUP_KEY).agg(
        F.min("rank").alias("rank"), count("*").alias("copies")
    )
    level = level.withColumn("slice", substring("digest", 1, SLICE_BYTES))
    stride = 1
    while stride < max(runs, 2):
        stride *= fan_in
        level = _merge_shuffled_entries(
            level.withColumn("run", col("run") - col("run") % stride)
        )
    return level.drop("run", "slice")


def _merge_shuffled_entries(entries: DataFrame) -> DataFrame:
    sorted_entries = entries.repartition("run", "slice").sortWithinPartitions(
        "slice", "run", *DEDUP_KEY, "rank"
    )
    dedup_window = Window.partitionBy("slice", "run", *DEDUP_KEY).orderBy("rank")
    group_size = F.sum("copies").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked_entries = sorted_entries.withColumns(
        {"copies": group_size, "place": row_number().over(dedup_window)}
    )
    return ranked_entries.filter("place = 1").drop("place")


def _find_duplicates(
    docs: DataFrame,
    fold_case: bool,
    keep_largest: bool,
    fan_in: int,
    compare_texts: bool,
) -> DataFrame:
    text = _ascii_lower(col("text")) if fold_case else col("text")
    # Bitwise NOT reverses the id order without overflow, and applying it again restores the ids.
    rank_func = bitwise_not if keep_largest else col
    entries = stored(
        _entries(select_texts(docs).withColumn("text", text)).withColumn(
            "rank", rank_func("doc_id")
        )
    )
    num_runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    duplicate_entries = merge_runs(entries, num_runs, fan_in).filter("copies > 1")
    groups = stored(
        duplicate_entries.select(
            *DEDUP_KEY, rank_func("rank").alias("keeper"), "copies"
        )
    )
    keep_id = coalesce("keeper", "doc_id")
    results = entries.join(groups, DEDUP_KEY, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
    if compare_texts:
        duplicates = stored(
            results.filter("group_size > 1").select("doc_id", "keep_id")
        )
        _check_digest_collisions(
            filter_by_ids(select_texts(docs), duplicates)
            .join(duplicates, "doc_id")
            .select("keep_id", text.alias("text"))
        )
    return results


def _entries(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        spark_partition_id().cast("long").alias("run"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("size"),
        xxhash64("text").alias("checksum"),
    )


def _check_digest_collisions(copies: DataFrame) -> None:
    collisions = copies.distinct().groupBy("keep_id").count().filter("count > 1")
    if (keep_id := collisions.agg(F.min("keep_id")).first()[0]) is not None:
        raise DigestCollision(
            f"a text that differs from document {keep_id} has the same digests"
        )


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters. ``lower`` is much faster than ``translate``, but only equivalent on all-ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
