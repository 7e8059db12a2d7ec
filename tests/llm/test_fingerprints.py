"""Tests for the multiset hash: its definition, homomorphic updates and similarity estimates."""

from hashlib import shake_128

import numpy as np

from supplyops.llm.fingerprints import (
    EQUALITY_LANES,
    NUM_LANES,
    update_fingerprint,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

PAIRS_SCHEMA = "doc_id long, one string, other string"


def test_equality_lanes_equal_sum_of_paragraph_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "\n".join(f"line {i % 999}" for i in range(70_000))]
    for text, row in zip(
        texts,
        collect_sorted_by_id(fingerprint_documents(documents(spark, texts))),
        strict=True,
    ):
        lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
        vectors = (
            np.frombuffer(shake_128(line).digest(2 * EQUALITY_LANES), "<u2")
            for line in lines
        )
        lanes = np.frombuffer(row.fingerprint, "<u2")
        assert len(lanes) == NUM_LANES
        assert (
            lanes[:EQUALITY_LANES]
            == sum(vectors, np.zeros(EQUALITY_LANES, int)) % 2**16
        ).all()


def test_fingerprint_ignores_paragraph_order_but_not_duplicates_or_content(spark):
    cases = [
        ("a b\nc", "c\n\na b\n"),
        (None, " \n"),
        ("a\nb", "a\nb\na"),
        ("a b", "a  b"),
        ("a b\nc", "a\nb c"),
    ]
    pairs_df = table(
        spark, [(doc_id, *case) for doc_id, case in enumerate(cases)], PAIRS_SCHEMA
    )
    left = fingerprint("one")
    right = fingerprint("other")
    rows = collect_sorted_by_id(
        pairs_df.select(
            "doc_id",
            (left == right).alias("same"),
            (fingerprint_similarity(left, right) == 1).alias("alike"),
        )
    )
    assert (
        [row.same for row in rows]
        == [row.alike for row in rows]
        == [True, True, False, False, False]
    )


def test_incremental_update_matches_full_recompute(spark):
    cases = [
        ("a\nb c\nd", "b c", "e f\ng", "g\na\nd\ne f"),
        ("a\na", "a", None, "a"),
        ("a", "a", "", None),
    ]
    edits_df = table(
        spark, cases, "before string, deleted string, inserted string, after string"
    )
    assert (
        edits_df.filter(
            update_fingerprint(fingerprint("before"), "deleted", "inserted")
            == fingerprint("after")
        ).count()
        == 3
    )


def test_similarity_approximates_text_overlap(spark):
    overlaps = [0, 0.25, 0.5, 0.75] * 20
    cases = [
        (
            n,
            generate_text(n, 400),
            f"{generate_text(n, int(400 * overlap))} {generate_text(n + 99, int(400 - 400 * overlap))}",
        )
        for n, overlap in enumerate(overlaps)
    ]
    pairs_df = table(spark, [*cases, (99, "a", None)], PAIRS_SCHEMA)
    *rows, null_text_row = collect_sorted_by_id(
        pairs_df.select(
            "doc_id",
            fingerprint_similarity(fingerprint("one"), fingerprint("other")).alias(
                "near"
            ),
        )
    )
    assert np.allclose(
        np.reshape([row.near for row in rows], (-1, 4)).mean(axis=0),
        overlaps[:4],
        atol=0.07,
    )
    assert null_text_row.near == 0


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = collect_sorted_by_id(
        fingerprint_documents(table(spark, [(1, "a"), (1, "a"), (None, "a")]))
    )
    assert len(rows) == 3 and len({row.fingerprint for row in rows}) == 1
    assert fingerprint_documents(documents(spark, [])).collect() == []
