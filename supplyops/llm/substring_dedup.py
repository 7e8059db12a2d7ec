"""Substring deduplication: use recompression to remove passages that appear in an earlier document.

Texts are partitioned once into shards of a few megabytes. After that, only hashes are shuffled:

1. Each shard recompresses its texts and emits the anchor symbols of its windows. Spark returns the
   anchors that occur in more than one document. A duplicate window always has such an anchor.
2. Each shard computes a full 96-bit hash of the windows around those anchors. Spark returns the true
   duplicates, and whether the shard holds the earliest document containing each one.
3. Each shard removes the words covered by those windows.

A shard emits each hash once, which bounds skew: even a passage shared by a third of all documents yields
at most one entry per hash and shard. Hashes are grouped into buckets, whose count, not size, grows with the input.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64

from supplyops.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    select_sanitized_texts,
)
from supplyops.llm.documents import deduplicate_by_id, text_or_empty
from supplyops.llm.recompression import select_anchors, hash_windows
from supplyops.llm.words import WordBatch, find_word_spans

SHARD_BYTES = 4 * 1024**2
SHARDS_PER_BUCKET = 2

ANCHOR_OCCURRENCES_SCHEMA = (
    "bucket long, shard long, name array<long>, several array<boolean>"
)
WINDOW_OCCURRENCES_SCHEMA = (
    f"{ANCHOR_OCCURRENCES_SCHEMA}, check array<int>, holder array<long>"
)
ANCHOR_MATCHES_SCHEMA = "shard long, name array<long>"
WINDOW_MATCHES_SCHEMA = (
    f"{ANCHOR_MATCHES_SCHEMA}, check array<int>, earliest array<boolean>"
)
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, length: long>>, text string"


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched on the original
    input. Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans
    (zero-based ``start`` and ``length``, in words) and the ``text`` without those spans or their trailing whitespace.

    Null text is treated as empty. Texts shorter than ``width`` words are unchanged, and repeats confined to
    one document are kept. Null and duplicate ids are handled by `documents.deduplicate_by_id`.
    """
    if width < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_by_id(docs)
    spark = docs.sparkSession
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()).cast("long") + 8)).first()[0] or 0
    )
    num_shards = max(
        total_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism
    )
    num_buckets = max(
        num_shards // SHARDS_PER_BUCKET,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    shards = (
        select_sanitized_texts(docs)
        .withColumn("shard", pmod(xxhash64("doc_id"), num_shards))
        .groupBy("shard")
    )

    def cogroup_with_shards(
        matches_df: DataFrame, step: Callable[[_Shard, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return shards.cogroup(matches_df.groupBy("shard")).applyInArrow(
            lambda table, blocks: step(
                _Shard(table, width, num_buckets), _explode_blocks(blocks)
            ),
            schema,
        )

    anchors_df = shards.applyInArrow(
        lambda table: _Shard(table, width, num_buckets).report_anchors(),
        ANCHOR_OCCURRENCES_SCHEMA,
    )
    shared_anchors_df = anchors_df.groupBy("bucket").applyInArrow(
        _find_shared_anchors, ANCHOR_MATCHES_SCHEMA
    )
    windows_df = cogroup_with_shards(
        shared_anchors_df, _Shard.report_windows, WINDOW_OCCURRENCES_SCHEMA
    )
    duplicate_windows_df = windows_df.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, WINDOW_MATCHES_SCHEMA
    )
    return cogroup_with_shards(duplicate_windows_df, _Shard.cut, RESULT_SCHEMA)


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    occurrences = _explode_blocks(bucket)
    return _build_match_blocks(
        bucket,
        _is_shared(occurrences, _factorize(occurrences["name"].to_numpy())),
        occurrences.select(["name"]),
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    occurrences = _explode_blocks(bucket)
    window_ids = _factorize(
        _factorize(occurrences["name"].to_numpy()) << 32
        | occurrences["check"].to_numpy().astype(np.uint32)
    )
    is_earliest = pa.array(_is_group_min(occurrences["holder"].to_numpy(), window_ids))
    results = occurrences.select(["name", "check"]).append_column(
        "earliest", is_earliest
    )
    return _build_match_blocks(bucket, _is_shared(occurrences, window_ids), results)


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, with equal values sharing a code."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _is_shared(occurrences: pa.Table, group_ids: np.ndarray) -> np.ndarray:
    return occurrences["several"].to_numpy() | (np.bincount(group_ids)[group_ids] > 1)


def _is_group_min(ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, ids)
    return ids == min_ids[group_ids]


def _build_match_blocks(
    bucket: pa.Table, is_shared: np.ndarray, results: pa.Table
) -> pa.Table:
    """Pack the shared hashes into one block per shard, never larger than that shard's input block."""
    offsets = sizes_to_offsets(is_shared)[
        sizes_to_offsets(pc.list_value_length(bucket["name"]).to_numpy())
    ]
    blocks = {
        name: _to_list_array(offsets, results[name].combine_chunks().filter(is_shared))
        for name in results.column_names
    }
    return pa.table({"shard": bucket["shard"], **blocks}).filter(np.diff(offsets) > 0)


def _explode_blocks(blocks: pa.Table) -> pa.Table:
    """Explode blocks into one row per hash. Hashes are shuffled as arrays, which take half the bytes of rows."""
    list_cols = (field.name for field in blocks.schema if pa.types.is_list(field.type))
    return pa.table(
        {name: blocks[name].combine_chunks().flatten() for name in list_cols}
    )


class _Shard:
    """Holds one shard's documents and runs the shard-local part of each of the three steps."""

    def __init__(self, table: pa.Table, width: int, buckets: int):
        self._number = table["shard"][0].as_py()
        self._width = width
        self._buckets = buckets
        self._ids = table["doc_id"].to_numpy()
        self._texts = table["text"].combine_chunks()
        self._words = WordBatch(self._texts)
        self._names = self._words.names()
        self._starts = np.flatnonzero(self._words.remaining() >= width)
        self._holders = np.repeat(self._ids, np.diff(self._words.bounds))

    def report_anchors(self) -> pa.Table:
        return self._blocks(
            _aggregate_occurrences(
                pa.table(
                    {"name": self._anchors(), "doc_id": self._holders[self._starts]}
                )
            )
        )

    def report_windows(self, shared_anchors: pa.Table) -> pa.Table:
        is_candidate = pc.is_in(
            self._anchors(), shared_anchors["name"].combine_chunks()
        ).to_numpy(zero_copy_only=False)
        return self._blocks(
            _aggregate_occurrences(self._windows(self._starts[is_candidate]), "check"),
            "check",
            "holder",
        )

    def cut(self, duplicate_windows: pa.Table) -> pa.Table:
        indexed_windows = duplicate_windows.append_column(
            "window", pa.array(np.arange(len(duplicate_windows)))
        )
        matches = self._windows(self._starts).join(
            indexed_windows, ["name", "check"], join_type="inner", use_threads=False
        )
        keep_mask = matches["earliest"].to_numpy() & _is_group_min(
            matches["doc_id"].to_numpy(), matches["window"].to_numpy()
        )
        starts = matches["start"].to_numpy()[~keep_mask]
        start_counts = np.bincount(starts, minlength=len(self._words) + 1)
        return self._without(
            np.cumsum(start_counts - np.roll(start_counts, self._width))[:-1] > 0
        )

    def _anchors(self) -> pa.Array:
        return pa.array(
            select_anchors(self._words, self._names, self._width)[self._starts].view(
                np.int64
            )
        )

    def _windows(self, starts: np.ndarray) -> pa.Table:
        hashes, check_hashes = (
            hash_windows(self._names, starts, self._width, seed) for seed in (0, 1)
        )
        columns = {
            "name": hashes.view(np.int64),
            "check": check_hashes.astype(np.int32),
            "doc_id": self._holders[starts],
        }
        return pa.table({**columns, "start": starts})

    def _blocks(self, occurrences: pa.Table, *extra_cols: str) -> pa.Table:
        bucket_ids = occurrences["name"].to_numpy() % self._buckets
        occurrences = occurrences.take(
            np.argsort(
                bucket_ids.astype(np.min_scalar_type(self._buckets)), kind="stable"
            )
        )
        distinct_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        columns = {
            name: _to_list_array(
                sizes_to_offsets(sizes), occurrences[name].combine_chunks()
            )
            for name in ("name", "several", *extra_cols)
        }
        return pa.table(
            {
                "bucket": distinct_buckets,
                "shard": np.full(len(distinct_buckets), self._number),
                **columns,
            }
        )

    def _without(self, remove_mask: np.ndarray) -> pa.Table:
        words, (data, offsets) = self._words, to_byte_buffer(self._texts)
        span_starts, span_ends, _ = find_word_spans(
            remove_mask.view(np.uint8), words.bounds, np.array([True, False])
        )
        doc_indices = np.searchsorted(words.bounds, span_starts, side="right") - 1
        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(data))[span_ends], offsets[doc_indices + 1]
        )
        boundaries = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
        )
        retained_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        spans = pa.StructArray.from_arrays(
            [span_starts - words.bounds[doc_indices], span_ends - span_starts],
            ["start", "length"],
        )
        span_offsets = np.searchsorted(span_starts, words.bounds)
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(
                    sizes_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed": _to_list_array(span_offsets, spans),
                "text": from_byte_buffer(
                    retained_bytes,
                    offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
                ).cast(pa.string()),
            }
        )


def _aggregate_occurrences(occurrences: pa.Table, *extra_keys: str) -> pa.Table:
    """Return one row per hash, with its minimum document id and whether it occurs in multiple documents."""
    keys = ["name", *extra_keys]
    id_ranges = occurrences.group_by(keys, use_threads=False).aggregate(
        [("doc_id", "min"), ("doc_id", "max")]
    )
    in_multiple_docs = pc.not_equal(id_ranges["doc_id_min"], id_ranges["doc_id_max"])
    return (
        id_ranges.select(keys)
        .append_column("holder", id_ranges["doc_id_min"])
        .append_column("several", in_multiple_docs)
    )


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
