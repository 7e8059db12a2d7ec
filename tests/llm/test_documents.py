"""Tests for the helpers shared by all corpus operators."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from supplyops.llm import documents
from supplyops.llm.batches import BATCH_BYTES, map_batches, select_sanitized_texts
from supplyops.llm.documents import filter_by_ids, deduplicate_by_id
from supplyops.llm.words import WordCache, WordBatch
from supplyops.session import trim_driver
from tests.comparison import plan_of
from tests.llm.corpus import collect_sorted_by_id, table, with_conflicting_columns


def test_drops_and_logs_null_and_duplicate_ids(spark, caplog):
    rows = [(1, "a"), (1, "a"), (2, None), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = deduplicate_by_id(docs_df)
    assert [
        (row.doc_id, row.text) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(1, "a"), (2, "c"), (3, None)]
    assert (
        deduplicated_df.columns == docs_df.columns and "3 document ids" in caplog.text
    )


@pytest.mark.parametrize(
    "most_masks, join", [(6, "BroadcastHashJoin"), (5, "SortMergeJoin")]
)
def test_filter_by_ids_broadcasts_only_within_mask_limit(
    spark, as_if_large, monkeypatch, most_masks, join
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_MASKS", most_masks)
    target_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    docs_df = table(
        spark,
        [(doc_id, "", "") for doc_id in [*target_ids, -64, 1, 127, None]],
        "doc_id long, mask string, block string",
    )
    filtered_df = filter_by_ids(
        docs_df,
        table(spark, [(doc_id,) for doc_id in [*target_ids, 0, None]], "doc_id long"),
    )
    assert [
        row.doc_id for row in collect_sorted_by_id(filtered_df)
    ] == target_ids and join in plan_of(filtered_df)


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\xa0é", max_size=12), max_size=6))
def test_splits_words_on_ascii_whitespace(texts):
    batch = WordBatch(pa.array(["before", *texts], pa.string())[1:])
    decoded_words = [
        word.decode() for word in batch.distinct.take(batch.codes).to_pylist()
    ]
    words_per_text = [
        decoded_words[start:end] for start, end in zip(batch.bounds, batch.bounds[1:])
    ]
    assert words_per_text == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


def test_word_cache_reuses_results_and_recomputes_after_eviction():
    computed_words = []

    def double_words(words):
        computed_words.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()], pa.large_binary())

    cache = WordCache(double_words, most_bytes=1000)
    for i in range(200):
        words = [b"often", b"%d" % i, b"%d." % (i % 97)]
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == [
            word * 2 for word in words
        ]
    assert computed_words.count(b"often") == 1 and computed_words.count(b"5.") > 1


def test_long_text_batches_respect_byte_limit(spark):
    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = map_batches(
        docs_df, lambda batch: {"size": [batch.nbytes]}, "size long"
    ).collect()
    assert max(row.size for row in batch_sizes) < BATCH_BYTES + 200_000


def test_replaces_invalid_utf8_bytes(spark):
    assert (
        select_sanitized_texts(spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text"))
        .first()
        .text
        == "a�"
    )


def test_materializing_dataframe_trims_driver_memory(spark, monkeypatch):
    trim_results = []
    monkeypatch.setattr(
        documents,
        "trim_driver",
        lambda session: trim_results.append(trim_driver(session)),
    )
    assert documents.stored(spark.range(3)).count() == 3
    assert trim_results == [True]
