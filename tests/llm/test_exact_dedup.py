"""Tests for exact deduplication, using an in-memory dictionary as the reference."""

from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from supplyops.llm import exact_dedup
from supplyops.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_duplicates,
    merge_runs,
)
from tests.comparison import plan_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "fold_case, keep_largest, fan_in", [(False, False, 2), (True, True, 3)]
)
def test_duplicate_groups_match_reference(
    spark, as_if_large, fold_case, keep_largest, fan_in
):
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Éa",
        "ÉA",
        "éa",
        "Ab",
        "aB",
        "ab ",
        "K",
        "k",
        long_text,
        long_text,
        long_text + ".",
    ] + ["hot"] * 20
    rows = [*enumerate(texts), (-(2**63), "hot"), (2**63 - 1, "hot")]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[
            (text or "").encode().lower() if fold_case else (text or "").encode()
        ].append(doc_id)
    select_canonical_id = max if keep_largest else min
    expected = [
        (
            doc_id,
            select_canonical_id(ids),
            len(ids),
            doc_id == select_canonical_id(ids),
            sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    actual_df = find_duplicates(
        with_conflicting_columns(table(spark, rows)).repartition(7),
        fold_case,
        keep_largest,
        fan_in,
    )
    assert list(map(tuple, collect_sorted_by_id(actual_df))) == sorted(expected)
    assert_no_python_udfs(actual_df)


def test_merge_tree_uses_one_shuffle_and_sort_per_level(spark):
    entries_df = spark.range(80).selectExpr(
        "id % 8 AS run",
        "binary(string(id % 5)) AS digest",
        "id % 5 AS size",
        "id % 10 AS checksum",
        "id AS rank",
    )
    merged_df = merge_runs(entries_df, runs=8, fan_in=2)
    assert (
        plan_of(merged_df).count("REPARTITION_BY_COL")
        == plan_of(merged_df).count("Sort [")
        == 3
    )
    # Entries with the same digest but different checksums are not merged.
    assert sorted((row.rank, row.copies) for row in merged_df.collect()) == [
        (rank, 8) for rank in range(10)
    ]


def test_removes_duplicates_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (None, "b")])
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert [
        (row.doc_id, row.text) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(1, "a"), (3, None)] and deduplicated_df.columns == docs_df.columns


def test_raises_on_digest_collision(spark):
    original_entries = exact_dedup._entries
    with patch.object(
        exact_dedup,
        "_entries",
        lambda docs_df: original_entries(docs_df.withColumn("text", lit("same"))),
    ):
        with pytest.raises(DigestCollision):
            find_duplicates(documents(spark, ["one", "other"]))


def test_empty_input_has_no_duplicates(spark):
    assert find_duplicates(documents(spark, [])).count() == 0
