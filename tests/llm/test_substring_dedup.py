"""Tests for substring deduplication against a brute-force lookup of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyops.llm.recompression import select_anchors, compress
from supplyops.llm.substring_dedup import (
    _find_duplicate_windows,
    remove_duplicate_substrings,
)
from supplyops.llm.words import WordBatch, mix_hashes
from tests.comparison import plan_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

word_lists = st.lists(
    st.sampled_from(["a", "b", "cc", "ddd", "eeeeeeeeeeee", "f" * 30]), max_size=30
)


def brute_force(texts, width):
    seen = set()
    for text in texts:
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        yield len(words), sorted(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


@settings(max_examples=300, deadline=None)
@given(word_lists.filter(len), word_lists, word_lists)
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    words = WordBatch(
        pa.array(
            [" ".join(window), " ".join(prefix), " ".join(prefix + window + suffix)]
        )
    )
    anchors = select_anchors(words, words.names(), len(window))
    assert anchors[0] == anchors[words.bounds[2] + len(prefix)]


def test_compress_collapses_runs_and_merges_a_quarter_of_adjacent_pairs():
    symbols = mix_hashes(
        np.concatenate([np.zeros(50), np.arange(1, 4001)]).astype(np.uint64)
    )
    compressed, kept_positions = compress(
        symbols, np.isin(np.arange(4051), [0, 2000, 4050]), level=1
    )
    assert (
        kept_positions[1] >= 50
        and 2000 in kept_positions
        and 2900 < len(compressed) < 3100
    )


def test_anchors_are_sparse_and_rarely_shared_by_unrelated_texts():
    words = WordBatch(pa.array([generate_text(1, 20_000), generate_text(2, 20_000)]))
    first, second = map(set, np.split(select_anchors(words, words.names(), 13), 2))
    assert len(first) < 0.35 * 20_000 and len(first & second) < 0.01 * len(first)


@pytest.mark.parametrize(
    "width, shard_bytes",
    [(13, 20_000), (13, 2**30), (2, 50_000), (1, 2**30), (50, 50_000)],
)
def test_removed_words_match_brute_force(spark, width, shard_bytes):
    rng = random.Random(width)
    source_words = generate_text(0, 60_000).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "again " * 12, "again " * 13]
    for i in range(150):
        start = rng.randrange(300)
        excerpt = source_words[
            start : start + rng.choice([width - 1, width, width + 1, 80])
        ]
        texts.append(
            "\n".join(
                [
                    generate_text(i + 1, rng.randrange(3) * 9),
                    "\t ".join(excerpt),
                    generate_text(-i, i % 2),
                ]
            )
        )
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(40)] + [
        " ".join(source_words)
    ]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(documents(spark, texts), width, shard_bytes)
    )
    for row, (num_words, removed_positions, remaining_words) in zip(
        rows, brute_force(texts, width), strict=True
    ):
        assert (row.n_words, row.n_removed, row.text.encode().split()) == (
            num_words,
            len(removed_positions),
            remaining_words,
        )
        assert [
            span.start + offset for span in row.removed for offset in range(span.length)
        ] == removed_positions


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (-5, "b c d b c d"),
        (7, " a\n\nb c  d\ne\tf b c d "),
        (7, " a\n\nb c  d\ne\tf b c d "),
        (None, "b c d"),
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_duplicate_substrings(table(spark, rows), 3)
        )
    ] == ["b c d b c d", " a\n\ne\tf "]


def test_texts_are_shuffled_once(spark, sample_dir):
    deduped_df = remove_duplicate_substrings(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    assert (
        plan_of(deduped_df).count("FileScan") == 1
        and plan_of(deduped_df).count("ReusedExchange") == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_hashes_are_compared_without_exploding_to_rows(spark):
    plan = plan_of(
        remove_duplicate_substrings(documents(spark, [generate_text(1, 20)] * 2))
    )
    assert "Generate" not in plan and "collect_list" not in plan


def test_windows_are_duplicates_only_if_both_hash_parts_match():
    hash_columns = {
        "shard": [0, 1, 2],
        "name": [[7, 7], [7, 8], [7]],
        "check": [[-1, 2], [-1, -1], [3]],
    }
    doc_columns = {
        "holder": [[5, 5], [4, 6], [1]],
        "several": [[False, False], [False, True], [False]],
    }
    assert _find_duplicate_windows(
        pa.table(hash_columns | doc_columns)
    ).to_pylist() == [
        {"shard": 0, "name": [7], "check": [-1], "earliest": [False]},
        {"shard": 1, "name": [7, 8], "check": [-1, -1], "earliest": [True, True]},
    ]
