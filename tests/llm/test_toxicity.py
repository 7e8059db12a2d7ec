"""Tests for the convolutional toxicity classifier and its thresholds. The toxic words are made up."""

import numpy as np
import pyarrow as pa
import pytest

from supplyops.llm import convnet, language, toxicity
from supplyops.llm.convnet import ConvNet, Hyperparameters
from supplyops.llm.lattice import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

SMALL_SETTINGS = Hyperparameters(buckets=2**16, steps=150)
SYLLABLES = {"aa": "ba ab ca bab", "zz": "zor kul ozu luk"}
TOXIC_WORDS = {"aa": "grumblewit", "zz": "snarfle"}
LABELS_SCHEMA = "doc_id long, toxic long"


def make_document_text(seed, lang, is_toxic):
    return f"{generate_text(seed, 20, SYLLABLES[lang])} {TOXIC_WORDS[lang] * is_toxic} {generate_text(-seed, 9, SYLLABLES[lang])}"


@pytest.fixture(scope="module")
def training(spark):
    cases = [
        (doc_id, [*SYLLABLES][doc_id % 2], int(doc_id % 5 == 0))
        for doc_id in range(400)
    ]
    docs = table(
        spark,
        [(n, make_document_text(n, lang, toxic), lang) for n, lang, toxic in cases],
        "doc_id long, text string, lang string",
    )
    labels = table(
        spark,
        [
            *((n, toxic) for n, _, toxic in cases),
            (0, 0),
            (1, None),
            (None, 1),
            (999, 1),
        ],
        LABELS_SCHEMA,
    )
    return (
        with_conflicting_columns(docs),
        with_conflicting_columns(labels),
        language.train(docs, Vocabulary([]), iterations=1),
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train(*training, sample_size=200, settings=SMALL_SETTINGS)


def test_gradients_match_finite_differences():
    texts = [generate_text(1, 9).encode(), generate_text(2, 5).encode(), b""]
    labels = np.array([1, 0, 1])
    network = ConvNet(Hyperparameters(buckets=64, steps=3)).fit(texts, labels)
    network.embeddings = np.random.default_rng(0).normal(size=network.embeddings.shape)
    network.filters, network.weights = network.filters.astype(
        float
    ), network.weights.astype(float)
    windows = network._pooled(pa.array(texts))
    grad_filters, _, grad_weights, _, grad_vectors = network._gradients(windows, labels)
    grad_embeddings = np.zeros_like(network.embeddings)
    np.add.at(grad_embeddings, windows, grad_vectors.reshape(*windows.shape, -1))

    def compute_loss():
        logits = network._respond(windows)[2]
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for param, gradient in [
        (network.filters, grad_filters),
        (network.weights, grad_weights),
        (network.embeddings, grad_embeddings),
    ]:
        loss_before = compute_loss()
        param += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    texts = pa.array(
        [
            f"{generate_text(n, 3)} {['wit grumble', 'grumble wit'][n % 2]} {generate_text(-n, 2)}"
            for n in range(600)
        ]
    )
    labels = np.arange(600) % 2
    network = ConvNet(Hyperparameters(buckets=2**16, steps=600)).fit(
        texts[:400].cast(pa.binary()).to_pylist(), labels[:400]
    )
    assert ((network.logits(texts[400:]) > 0) == labels[400:]).mean() > 0.95


def test_classifies_held_out_texts_with_per_language_thresholds(spark, model):
    cases = [(lang, toxic) for lang in SYLLABLES for toxic in (0, 1)] * 10
    rows = collect_sorted_by_id(
        toxicity.score(
            documents(
                spark,
                [make_document_text(1000 + n, *case) for n, case in enumerate(cases)],
            ),
            model,
        )
    )
    assert [
        (row.lang_pred, row.predicted) for row in rows
    ] == cases and model.thresholds.keys() == SYLLABLES.keys()
    assert all(
        row.predicted == (row.logit >= model.thresholds[row.lang_pred]) for row in rows
    )


def test_detects_single_toxic_word_in_long_text(spark, model):
    filler = generate_text(7, 3 * convnet.WORDS_PER_BLOCK, SYLLABLES["aa"])
    texts = [filler, f"{filler} GrumbleWit!", f"“grumblewit” {filler}"]
    assert [
        row.predicted
        for row in collect_sorted_by_id(toxicity.score(documents(spark, texts), model))
    ] == [0, 1, 1]


def test_edge_case_texts_score_as_non_toxic(spark, model):
    rows = collect_sorted_by_id(
        toxicity.score(documents(spark, EDGE_CASE_TEXTS), model)
    )
    assert (
        len(rows) == len(EDGE_CASE_TEXTS)
        and all(0 <= row.score < 0.5 for row in rows)
        and rows[0].score == rows[1].score
    )


def test_drop_toxic_filters_each_row_independently(spark, model):
    docs = with_conflicting_columns(
        table(
            spark,
            [
                (1, "ba"),
                (1, "ba"),
                (1, "zor snarfle"),
                (None, None),
                (None, "ba grumblewit"),
            ],
        )
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert [row.text for row in collect_sorted_by_id(filtered_df)] == [
        "ba",
        "ba",
        None,
    ] and filtered_df.columns == docs.columns
    assert toxicity.score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(5, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, training, labels):
    docs, _, language_model = training
    degenerate_model = toxicity.train(
        docs,
        table(spark, labels, LABELS_SCHEMA),
        language_model,
        settings=SMALL_SETTINGS,
    )
    assert toxicity.drop_toxic(docs, degenerate_model).count() == 400


def test_training_sample_respects_row_and_size_limits(training):
    docs, labels, _ = training
    valid_labels = labels.filter("doc_id BETWEEN 2 AND 399").select("doc_id", "toxic")
    assert toxicity._sample_training_docs(docs, valid_labels, 50, 10**6).count() == 50
    assert (
        2000
        < sum(
            len(row.text)
            for row in toxicity._sample_training_docs(
                docs, valid_labels, 50, 3000
            ).collect()
        )
        <= 3000
    )


def test_threshold_is_midpoint_between_separable_classes():
    clean_counts, toxic_counts = np.zeros((2, 2 * toxicity.LAST_BIN + 1))
    clean_counts[toxicity.LAST_BIN + 10], toxic_counts[toxicity.LAST_BIN + 29] = 90, 10
    assert toxicity.find_best_threshold(clean_counts, toxic_counts) == pytest.approx(
        2.0
    )
