"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from supplyops.llm.bpe import BytePairCodec, decode, encode
from supplyops.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from supplyops.llm.tokens import WordwiseEncoder, pack_token_ids, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
)

edge_case_fragments = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "'",
        "'s",
        "ll",
        "a",
        "é",
        "1",
        "<|endoftext|>",
    ]
)
edge_case_texts = st.lists(
    st.lists(edge_case_fragments | st.text(max_size=3), max_size=12).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def encoders(codec, library):
    codec_encoder = WordwiseEncoder(
        lambda words: pack_token_ids(map(codec.encode, words))
    )
    paths = map(tokenizer_file, (BYTE_TOKENIZER, PACKING_TOKENIZER))
    return [
        (codec_encoder, library),
        *(
            (WordwiseEncoder.load(path), Tokenizer.from_file(str(path)))
            for path in paths
        ),
    ]


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(edge_case_texts)
def test_wordwise_encoding_matches_full_text_encoding(encoders, texts):
    for encoder, tokenizer in encoders:
        actual_ids = map(
            unpacked, encoder.encode(pa.array(texts, pa.string())).to_pylist()
        )
        assert list(actual_ids) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encoding_matches_reference_and_round_trips(spark, codec, library):
    all_planes_text = "'s ".join(
        chr(code_point)
        for code_point in range(1, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        all_planes_text,
        generate_text(0, 100_000),
        "ab" * 50_000,
    ]
    rows = collect_sorted_by_id(decode(encode(documents(spark, texts), codec), codec))
    assert [unpacked(row.ids) for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]


def test_decoding_invalid_token_sequences_matches_reference(spark, codec, library):
    cases = [library.encode("日本語").ids[1:], [50256, 99_999, 64], []]
    rows = [
        *enumerate(np.array(ids, "<u4").tobytes() for ids in cases),
        (3, None),
        (4, b"\x40\0\0\0\x41"),
    ]
    decoded = collect_sorted_by_id(
        decode(spark.createDataFrame(rows, "doc_id long, ids binary"), codec)
    )
    assert [row.text for row in decoded] == [
        *(library.decode(ids, skip_special_tokens=False) for ids in cases),
        "",
        "a",
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            encode(table(spark, [(1, "a"), (1, "a"), (None, "b")]), codec)
        )
    ] == [1, 1, None]
    assert decode(encode(documents(spark, []), codec), codec).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(tokenizer_file(PACKING_TOKENIZER))
