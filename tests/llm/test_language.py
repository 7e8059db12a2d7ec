"""Tests for language identification, using brute-force segmentation and held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplyops.llm import language
from supplyops.llm.lattice import Lattice, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SMALL_VOCABULARY = Vocabulary(
    [b"ab", b"aba", b"ba", b"bb", b" a", b" ab", b"abab", b"cab", b"a a", b"zorkul"]
)
# Two synthetic languages.
SYLLABLES = {"aa": "ba ab ca bab", "zz": "zor kul ozu luk"}


def iter_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(text[len(piece) :])
            )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("abc", min_size=1, max_size=7), min_size=1, max_size=4))
def test_lattice_probabilities_and_expected_counts_match_brute_force(words):
    probabilities = np.random.default_rng(0).random(len(SMALL_VOCABULARY.pieces))
    counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    totals = []
    for frequency, word in enumerate(words, 1):
        paths = [
            (path, math.prod(probabilities[path]))
            for path in iter_segmentations(f" {word}".encode())
        ]
        totals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(counts, path, frequency * weight / totals[-1])
    lattice = Lattice(pa.array(words), SMALL_VOCABULARY)
    log_probs = np.log(probabilities)
    assert np.allclose(
        lattice.log_probabilities(log_probs[:, None])[:, 0], np.log(totals)
    )
    assert np.allclose(
        lattice.expected_counts(log_probs, np.arange(1, len(words) + 1)), counts
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [
        (100, None, "aa"),
        (101, "", "zz"),
        (None, "zor", "zz"),
        (102, generate_text(0, 900, SYLLABLES["aa"]), None),
    ]
    return language.train(
        with_conflicting_columns(
            table(spark, rows, "doc_id long, text string, lang string")
        ),
        SMALL_VOCABULARY,
        20,
    )


def test_prediction_uses_full_text(spark, model):
    texts = [
        f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 80_000, SYLLABLES['zz'])}",
        "BABAB CAB",
        "ba" * 20_000,
    ]
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(
            language.identify_languages(documents(spark, texts), model)
        )
    ] == ["zz", "aa", "aa"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, row in zip(
        EDGE_CASE_TEXTS,
        collect_sorted_by_id(
            language.identify_languages(documents(spark, EDGE_CASE_TEXTS), model)
        ),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_tie_resolves_to_first_language():
    tied_model = language.LanguageModel(
        SMALL_VOCABULARY,
        ["aa", "zz"],
        np.zeros(2),
        np.full((len(SMALL_VOCABULARY.pieces), 2), -5.0),
    )
    languages, scores = tied_model.predict(pa.array(["word"]))
    assert (languages.to_pylist(), scores.tolist()) == (["aa"], [0.5])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, model):
    docs = table(spark, [(1, "ba"), (1, "ba"), (None, "zor")])
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(language.identify_languages(docs, model))
    ] == ["aa", "aa", "zz"]
    empty_df = table(spark, [], "doc_id long, text string, lang string")
    assert {
        row.lang_pred
        for row in language.identify_languages(
            docs, language.train(empty_df, SMALL_VOCABULARY)
        ).collect()
    } == {"und"}
    assert language.identify_languages(empty_df, model).count() == 0
