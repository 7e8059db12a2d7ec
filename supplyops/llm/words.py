"""Word splitting for batches of texts, and 64-bit word and sequence hashes that are stable across tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from supplyops.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    to_python_list,
    offsets_to_segment_ids,
)

CACHE_BYTES = 32 * 1024**2
WORDS_PER_BATCH = 2**13


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


WHITESPACE = build_byte_mask(b" \t\n\v\f\r")


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE
):
    """Return the start and end offsets of each maximal run of non-separator bytes, and a mask of those bytes."""
    in_word = ~separators.take(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(in_word & ~is_continuation[:-1]),
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
        in_word,
    )


class WordBatch:
    """The flattened words of a batch of texts, where text ``i`` spans ``bounds[i]`` up to ``bounds[i + 1]``.

    Words are dictionary-encoded: ``codes`` indexes into ``distinct``, so each distinct word is processed once.
    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITESPACE):
        data, offsets = to_byte_buffer(texts)
        self.starts, self.ends, in_word = find_word_spans(data, offsets, separators)
        self.bounds = np.searchsorted(self.starts, offsets)
        encoded = from_byte_buffer(
            data[in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary

    def __len__(self) -> int:
        return len(self.codes)

    def owners(self) -> np.ndarray:
        """Return the index of the text each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def names(self) -> np.ndarray:
        return hash_values(self.distinct)[self.codes]


class WordCache:
    """Caches an expensive per-word function across batches. Evicts the least recently used half when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._words = self._values = pa.array([], pa.large_binary())
        self._ages = np.zeros(0, np.int32)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the binary value for each of the distinct words, computing any cache misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._ages += 1
        self._ages[hits] = 0
        if len(misses):
            batches = (
                misses.slice(start, WORDS_PER_BATCH)
                for start in range(0, len(misses), WORDS_PER_BATCH)
            )
            self._values = pa.concat_arrays(
                [self._values, *map(self._compute, batches)]
            )
            self._words = pa.concat_arrays([self._words, misses])
            self._ages = np.pad(self._ages, (0, len(misses)))
        values = self._values.take(cache_indices)
        while self._words.nbytes + self._values.nbytes > self._most_bytes:
            recent_indices = np.argsort(self._ages, kind="stable")[
                : len(self._ages) // 2
            ]
            self._words, self._values = self._words.take(
                recent_indices
            ), self._values.take(recent_indices)
            self._ages = self._ages[recent_indices]
        return values


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_python_list(values.cast(pa.large_binary()))),
        np.uint64,
        len(values),
    )


def mix_hashes(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Derive a pseudo-independent hash for each input hash and seed using the SplitMix64 finalizer."""
    mixed = hashes + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix_hashes(left * np.uint64(0xD1342543DE82EF95) + right, seed)
