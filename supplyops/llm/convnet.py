"""A convolutional text classifier in NumPy (after Kim, "Convolutional Neural Networks for Sentence Classification").

Each word vector concatenates several rows of a hashed embedding table: two for the full word, so a
single hash collision does not conflate two words, and two for its prefixes. Filters of several widths are
convolved over the vectors. K-max pooling keeps each filter's top activations across the text, which
distinguishes one suspicious word from several, and feeds them to a logistic output unit.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplyops.llm.words import WordBatch, build_byte_mask, hash_values, mix_hashes

SEPARATORS = build_byte_mask((string.whitespace + string.punctuation).encode())
OTHER_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
STEM_LENGTHS = (4, 5)
LOOKUPS_PER_WORD = 2 + len(STEM_LENGTHS)
WORDS_PER_BLOCK, TEXTS_PER_BLOCK = 2**15, 64


@dataclass(frozen=True)
class Hyperparameters:
    buckets: int = 2**20
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.1
    embedding_rate: float = 0.5
    seed: int = 0


def compute_embedding_indices(texts: pa.Array, num_buckets: int) -> list[np.ndarray]:
    """Return a matrix of embedding indices per text, with one row per word. Index 0 is reserved for padding."""
    words = WordBatch(texts, SEPARATORS)
    normalized_words = pc.utf8_trim(
        pc.utf8_lower(words.distinct.cast(pa.large_string())), OTHER_PUNCTUATION
    )
    word_hashes = hash_values(normalized_words)
    stem_hashes = (
        hash_values(pc.utf8_slice_codeunits(normalized_words, 0, length))
        for length in STEM_LENGTHS
    )
    hashes = np.column_stack(
        [
            mix_hashes(values, seed)
            for seed, values in enumerate([word_hashes, word_hashes, *stem_hashes])
        ]
    )
    indices = (
        (hashes % np.uint64(num_buckets - 1) + np.uint64(1))
        .astype(np.int32)
        .take(words.codes, axis=0)
    )
    return [indices[start:end] for start, end in pairwise(words.bounds)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ConvNet:
    """A binary text classifier. An unfitted network returns a logit of 0 for every text."""

    def __init__(self, settings: Hyperparameters = Hyperparameters()):
        self.settings = settings
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._span = max(settings.widths)
        # All filters share one matrix; taps beyond a filter's width are masked to zero.
        self._taps = np.repeat(
            np.arange(self._span)[:, None] < widths,
            LOOKUPS_PER_WORD * settings.dimensions,
            axis=0,
        )
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.filters = np.zeros(self._taps.shape, np.float32)
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros((settings.maxima, len(widths)), np.float32)
        self.bias = np.zeros(1, np.float32)

    def logits(self, texts: pa.Array) -> np.ndarray:
        return self._respond(self._pooled(texts))[2].astype(np.float64)

    def fit(self, texts: Sequence[bytes], labels: np.ndarray) -> "ConvNet":
        """Minimize log loss on UTF-8 texts using Adagrad and class-balanced mini-batches."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            return self
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        self._initialise(texts, labels, rng)
        params = [self.filters, self.filter_biases, self.weights, self.bias]
        accumulators = [np.full_like(param, 1e-3) for param in params]
        for _ in range(settings.steps):
            batch_indices = np.concatenate(
                [
                    rng.choice(indices, settings.texts_per_step // 2)
                    for indices in class_indices
                ]
            )
            windows = self._pooled(pa.array([texts[i] for i in batch_indices]))
            *gradients, grad_vectors = self._gradients(windows, labels[batch_indices])
            for param, accumulator, gradient in zip(params, accumulators, gradients):
                accumulator += gradient**2
                param -= settings.learning_rate * gradient / np.sqrt(accumulator)
            np.subtract.at(
                self.embeddings,
                windows,
                settings.embedding_rate * grad_vectors.reshape(*windows.shape, -1),
            )
            self.embeddings[0] = 0
        return self

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        return np.stack(
            [
                self._strongest_windows(indices)
                for indices in compute_embedding_indices(texts, self.settings.buckets)
            ]
        )

    def _strongest_windows(self, indices: np.ndarray) -> np.ndarray:
        """Apply k-max pooling: return the embedding indices of each filter's top windows, highest activation first."""
        padding = np.zeros(
            (self._span + self.settings.maxima, LOOKUPS_PER_WORD), np.int32
        )
        padded = np.concatenate([padding, indices, padding]).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, self._span * LOOKUPS_PER_WORD
        )[::LOOKUPS_PER_WORD]
        top_k = np.zeros(0, np.int64)
        filter_indices = np.arange(self.filters.shape[1])
        for start in range(0, len(windows), WORDS_PER_BLOCK):
            block = np.arange(start, min(start + WORDS_PER_BLOCK, len(windows)))
            candidates = np.concatenate([np.unique(top_k), block]) if start else block
            activations = (
                self.filters.T
                @ self.embeddings.take(windows[candidates], axis=0)
                .reshape(len(candidates), -1)
                .T
            )
            top_k = np.empty(self.weights.shape, np.int64)
            for positions in top_k:
                max_indices = activations.argmax(axis=1)
                positions[:], activations[filter_indices, max_indices] = (
                    candidates[max_indices],
                    -np.inf,
                )
        return windows[top_k]

    def _respond(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass on each text's top windows, returning window vectors, pooled activations and logits."""
        vectors = self.embeddings.take(windows, axis=0).reshape(*windows.shape[:-1], -1)
        pooled = np.maximum(
            (vectors * self.filters.T).sum(axis=-1) + self.filter_biases, 0
        )
        return vectors, pooled, (pooled * self.weights).sum(axis=(1, 2)) + self.bias

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean loss gradients with respect to filters, filter biases, weights, bias and window vectors."""
        vectors, pooled, logits = self._respond(windows)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_conv = grad_logits[:, None, None] * self.weights * (pooled > 0)
        return [
            np.einsum("tkfv,tkf->vf", vectors, grad_conv) * self._taps,
            grad_conv.sum(axis=(0, 1)),
            np.einsum("t,tkf->kf", grad_logits, pooled),
            grad_logits.sum(keepdims=True),
            grad_conv[..., None] * self.filters.T,
        ]

    def _initialise(
        self, texts: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialize the first embedding dimension with log-count ratios for label 1, and weight the filters toward it.

        Max pooling propagates gradients only to each filter's top windows, so with purely random
        initialization the few informative words in a long text would rarely be found.
        """
        rng.standard_normal(dtype=np.float32, out=self.embeddings[1:])
        self.embeddings *= 0.01
        self.embeddings[:, 0] = _compute_log_count_ratios(
            texts, labels, self.settings.buckets
        )
        self.filters[:] = rng.normal(0, 0.1, self.filters.shape)
        self.filters[
            : LOOKUPS_PER_WORD * self.settings.dimensions : self.settings.dimensions
        ] += (1 / LOOKUPS_PER_WORD)
        self.filters *= self._taps
        self.weights[:] = 1 / self.weights.size


def _compute_log_count_ratios(
    texts: Sequence[bytes], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Compute a conservative log ratio of each hash bucket's document frequency in class 1 versus class 0."""
    counts = np.zeros((2, num_buckets), np.float32)
    class_sizes = np.bincount(labels).tolist()
    for start in range(0, len(texts), TEXTS_PER_BLOCK):
        block = compute_embedding_indices(
            pa.array(texts[start : start + TEXTS_PER_BLOCK]), num_buckets
        )
        for indices, label in zip(block, labels[start:]):
            counts[label, indices.ravel()] += 1
    positive_lower_bound = np.maximum(counts[1] - 1.5 * np.sqrt(counts[1]), 0)
    expected_upper_bound = (
        (counts[0] + 1.5 * np.sqrt(counts[0])) * class_sizes[1] / class_sizes[0]
    )
    return np.maximum(
        np.log((positive_lower_bound + 1) / (expected_upper_bound + 1)), 0
    )
