"""Language identification with unigram models marginalised over segmentations.

Each language assigns a probability to every subword piece in a fixed vocabulary. A text's likelihood is
summed over all segmentations of its lower-cased words, so it does not depend on a single tokenization.
The probabilities are fitted by expectation-maximisation (EM) on per-language word counts computed in Spark.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays

from supplyops.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    map_batches,
    select_sanitized_texts,
    broadcast_model,
)
from supplyops.llm.documents import lot
from supplyops.llm.lattice import Lattice, Vocabulary
from supplyops.llm.words import WordCache, WordBatch
from supplyops.sources.scratch import scratch_tables

UNDETERMINED = "und"
# Limits the size of the broadcast model, which holds one probability per language and piece.
MAX_LANGUAGES = 256
LANGUAGES_PER_PASS = 8
SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    prior_logs: np.ndarray
    piece_logs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = WordBatch(texts)
        word_log_probs = (
            to_byte_buffer(self._memo(words.distinct))[0]
            .view(np.float64)
            .reshape(-1, len(self.languages))
        )
        non_empty = np.flatnonzero(np.diff(words.bounds))
        totals = np.zeros((len(texts), len(self.languages)))
        for lang_idx, log_probs in enumerate(word_log_probs.T):
            totals[non_empty, lang_idx] = np.add.reduceat(
                log_probs.take(words.codes), words.bounds[non_empty]
            )
        return totals

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language for each text and its posterior probability."""
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))
        log_joint = self.log_likelihoods(texts) + self.prior_logs
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(self.languages)
        )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            posterior * has_letter,
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_logs)

    def _word_logs(self, words: pa.Array) -> pa.Array:
        lattice = Lattice(_lower(words), self.vocabulary)
        chunks = np.array_split(
            self.piece_logs, -(-len(self.languages) // LANGUAGES_PER_PASS), axis=1
        )
        log_probs = np.hstack(
            [lattice.log_probabilities(np.ascontiguousarray(chunk)) for chunk in chunks]
        )
        return from_byte_buffer(
            log_probs.ravel(), np.arange(len(words) + 1) * log_probs[0].nbytes
        )


def train(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_size: int | None = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where ``lang`` is null.

    ``sample_size`` caps the expected number of whole documents sampled per language; None disables sampling.
    Priors are computed from all labelled rows. If there are none, the model predicts ``und`` for every text.
    """
    labelled = select_sanitized_texts(
        docs, col("lang").cast("string").alias("lang")
    ).filter(isnotnull("lang"))
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    uniform_log_probs = _compute_smoothed_log_probs(
        np.zeros((len(vocabulary.pieces), len(doc_counts)))
    )
    model = LanguageModel(
        vocabulary,
        list(doc_counts),
        np.log(list(doc_counts.values())),
        uniform_log_probs,
    )
    if not doc_counts:
        return model
    if sample_size is not None:
        sample_rates = map_from_arrays(
            lit(list(doc_counts)), lit([sample_size / n for n in doc_counts.values()])
        )
        labelled = labelled.filter(lot() < sample_rates[col("lang")])
    with scratch_tables(docs.sparkSession) as store:
        batch_counts = map_batches(
            labelled, _count_words, "lang string, word string, count long"
        )
        word_counts = store(
            batch_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        for _ in range(iterations):
            model = replace(
                model,
                piece_logs=_compute_smoothed_log_probs(
                    _compute_expected_counts(word_counts, model)
                ),
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for each input row.

    Prediction uses only the text and requires no shuffle. Texts that are null or contain no letters
    get ``und`` with score 0. Ties between languages are broken alphabetically.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        languages, scores = model_broadcast.value.predict(batch["text"])
        return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

    return map_batches(
        select_sanitized_texts(docs),
        predict_batch,
        "doc_id long, lang_pred string, score double",
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = WordBatch(batch["text"])
    languages = batch["lang"].dictionary_encode()
    word_lang_keys = (
        words.codes.astype(np.int64) * MAX_LANGUAGES
        + languages.indices.to_numpy()[words.owners()]
    )
    word_lang_keys, counts = np.unique(word_lang_keys, return_counts=True)
    return {
        "lang": languages.dictionary.take(word_lang_keys % MAX_LANGUAGES),
        "word": _lower(words.distinct).take(word_lang_keys // MAX_LANGUAGES),
        "count": counts,
    }


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Run the E-step, collecting at most one value per language and piece to the driver."""
    model_broadcast = broadcast_model(word_counts.sparkSession, model)

    def compute_batch_counts(batch: pa.RecordBatch) -> dict:
        current_model = model_broadcast.value
        counts = np.zeros(current_model.piece_logs.shape)
        for language in batch["lang"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], language))
            lang_idx = current_model.languages.index(language)
            lattice = Lattice(rows["word"], current_model.vocabulary)
            counts[:, lang_idx] = lattice.expected_counts(
                current_model.piece_logs[:, lang_idx].copy(), rows["count"].to_numpy()
            )
        nonzero_indices = np.flatnonzero(counts)
        return {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}

    batch_counts = map_batches(
        word_counts, compute_batch_counts, "cell long, count double"
    )
    totals = batch_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    model_broadcast.destroy()
    counts = np.zeros(model.piece_logs.shape)
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())
    return counts


def _compute_smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities with equal smoothing mass per language, so noise does not favour rare languages."""
    probs = counts / np.maximum(counts.sum(axis=0), 1) + SMOOTHING / len(counts)
    return np.log(probs / probs.sum(axis=0))


def _lower(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(words.cast(pa.large_string()))
