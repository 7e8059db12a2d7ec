"""Tests for sequence packing: chunks reconstruct their documents and length buckets form full batches."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from supplyops.llm.packing import decompose_into_powers_of_two, pack, write_buckets
from supplyops.llm.queries import PACKING_TOKENIZER
from supplyops.llm.tokens import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 60_000),
    *(generate_text(num_words, num_words) for num_words in range(1, 300, 7)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(PACKING_TOKENIZER)


def test_length_decomposes_into_full_chunks_and_powers_of_two():
    doc_indices, lengths = decompose_into_powers_of_two(
        np.array([1, 4096, 8192 + 1024 + 5]), 4096
    )
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 4096),
        (2, 4096),
        (2, 4096),
        (2, 1024),
        (2, 4),
        (2, 1),
    ]


@pytest.mark.parametrize("seed", [0, None])
def test_chunks_reconstruct_documents_and_fill_batches(
    spark, as_if_large, vocabulary, seed
):
    chunks = (
        pack(documents(spark, TEXTS), vocabulary, 2, 64, 128, seed)
        .orderBy("doc_id", "start")
        .collect()
    )
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(str(vocabulary))
    for chunk in chunks:
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in TEXTS
    ]
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))
    assert {chunk.length for chunk in chunks} == {1, 2, 4, 8, 16, 32, 64}
    batch_sizes = Counter((chunk.length, chunk.batch) for chunk in chunks)
    assert all(
        length * count == 128 or (length, batch + 1) not in batch_sizes
        for (length, batch), count in batch_sizes.items()
    )


def test_order_depends_on_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(spark, TEXTS)
    packed_df = pack(docs, vocabulary, 2)
    assert_same_rows(packed_df, pack(docs.repartition(7), vocabulary, 2))
    assert not packed_df.exceptAll(pack(docs, vocabulary, 2, seed=1)).isEmpty()


def test_write_buckets_partitions_by_length(spark, vocabulary, tmp_path):
    write_buckets(
        pack(documents(spark, ["a b"]), vocabulary, 2), str(tmp_path / "buckets")
    )
    assert sorted(
        partition.name for partition in (tmp_path / "buckets").glob("length=*")
    ) == ["length=1", "length=2"]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    chunks = collect_sorted_by_id(
        pack(table(spark, [(1, "a"), (1, "a"), (None, None)]), vocabulary, 2)
    )
    assert [(chunk.doc_id, chunk.length) for chunk in chunks] == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert pack(documents(spark, []), vocabulary, 2).count() == 0


def test_rejects_non_power_of_two_max_length(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), vocabulary, 2, max_length=3000)
