"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from supplyops.llm import near_dedup
from supplyops.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from supplyops.llm.sketches import (
    EMPTY_BIN,
    compute_parity_bitmaps,
    compute_minhash_sketches,
)
from supplyops.llm.words import mix_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force(texts, size):
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        shingles.append(
            {
                tuple(words[start : start + size])
                for start in range(max(len(words) - size + 1, 1))
            }
            - {()}
        )
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(components)
    ]


def make_near_duplicate(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(40)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [1, 5, 100, 5000])
def test_minhash_fills_all_bins_and_estimates_jaccard_similarity(size):
    hashes = mix_hashes(np.arange(40 * 5 * size, dtype=np.uint64)).reshape(40, -1)
    left, right = (
        compute_minhash_sketches(sets.ravel(), np.arange(41) * 4 * size, 256)
        for sets in (hashes[:, size:], hashes[:, :-size])
    )
    match_rate = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all()
    assert abs(match_rate.mean() - 0.6) < 0.02 and match_rate.std() < 1.3 * np.sqrt(
        0.6 * 0.4 / 256
    )


@pytest.mark.parametrize("own", [0, 1, 20, 5000])
def test_parity_bitmaps_never_overestimate_symmetric_difference(own):
    hashes = mix_hashes(np.arange(9000 + own, dtype=np.uint64))
    offsets = np.array([0, 9000])
    differing_bits = np.bitwise_count(
        (
            compute_parity_bitmaps(hashes[:9000], offsets, 32)
            ^ compute_parity_bitmaps(hashes[own:], offsets, 32)
        ).view("u8")
    )
    assert min(1.8 * own, 900) <= differing_bits.sum() <= 2 * own


@pytest.mark.parametrize("size", [2, 5])
def test_connected_components_match_brute_force(spark, size):
    rng = random.Random(size)
    chain_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "one two",
        "ONE  two",
        "two one",
        generate_text(3, 5000),
        generate_text(3, 4990),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [
        make_near_duplicate(generate_text(4, 100), rng.randrange(16 // size), rng)
        for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randrange(8, 40))}"
        for seed in range(10, 130)
    ]
    rng.shuffle(texts)
    components_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(size)
    )
    assert list(map(tuple, collect_sorted_by_id(components_df))) == brute_force(
        texts, size
    )


def test_links_pairs_at_similarity_threshold_but_not_below(spark, as_if_large):
    def make_numbered_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 80),
        make_numbered_text("b", 100_000),
        make_numbered_text("b", 79_999),
    ]
    assert [
        row.component_id
        for row in collect_sorted_by_id(find_near_duplicates(documents(spark, texts)))
    ] == [0, 0, 2, 3]


def test_links_bucket_members_that_match_no_leader(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(24)]
    texts = [" ".join(rng.sample(vocabulary, 15)) for _ in range(300)]
    expected = brute_force(texts, 1)
    assert 0 < sum(not is_kept for *_, is_kept in expected) < 30
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(
                    find_near_duplicates(documents(spark, texts), SimilarityConfig(1))
                ),
            )
        )
        == expected
    )


def test_skewed_buckets_need_few_comparisons_per_document(spark):
    rng = random.Random(0)
    pair_counts = []
    original_confirm = near_dedup._CandidateLinker._confirmed
    texts = [generate_text(1, 100)] * 1000 + [
        make_near_duplicate(generate_text(2, 100), 2, rng) for _ in range(1000)
    ]
    texts += [
        f"{generate_text(3, 70)} {generate_text(seed, 14)}" for seed in range(10, 1010)
    ]

    def count_and_confirm(linker, pairs, texts):
        pair_counts.append(pairs.count())
        return original_confirm(linker, pairs, texts)

    with patch.object(near_dedup._CandidateLinker, "_confirmed", count_and_confirm):
        assert (
            find_near_duplicates(documents(spark, texts), SimilarityConfig(2))
            .filter("kept")
            .count()
            == 1002
        )
    assert sum(pair_counts) < 12 * len(texts)


def test_drop_near_duplicates_preserves_columns_and_blank_texts(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            [(1, "a b"), (1, "a b"), (2, "A b"), (3, None), (4, " "), (None, "c")],
        )
    )
    deduped_df = drop_near_duplicates(docs)
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == [
        1,
        3,
        4,
    ] and deduped_df.columns == docs.columns


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
