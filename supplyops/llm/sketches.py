"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. Each of the first t passes hashes every shingle to a bin and a value. Another t
passes assign every shingle to each bin in turn, so no bin stays empty. A bin keeps the minimum value
from the earliest pass. Two sketches match in a bin with probability equal to the sets' Jaccard
similarity, and the number of matching bins obeys Chernoff bounds, as with t independent MinHashes.
A set stops early once its bins are full, which takes O(n + t log t) hashes instead of n t.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplyops.llm.batches import offsets_to_segment_ids
from supplyops.llm.words import WordBatch, hash_pairs, mix_hashes

EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the ``size``-word shingles of ASCII-lowercased text. Shorter text yields one shingle, blank text none."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(size, len(words))))))


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes, one per shingle in each text's `shingle_set`, and the per-text offsets into it."""
    words = WordBatch(pc.ascii_lower(texts))
    word_hashes = words.names()
    remaining = words.remaining()
    is_start = remaining >= size
    is_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    starts = np.flatnonzero(is_start)
    shingles = word_hashes[starts]
    remaining = remaining[starts]
    for i in range(1, size):
        shingles = np.where(
            remaining > i,
            hash_pairs(shingles, word_hashes.take(starts + i, mode="clip")),
            shingles,
        )
    offsets = np.searchsorted(starts, words.bounds)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhash_sketches(
    elements: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute one sketch (a row of bins) per set. Only the bins of an empty set remain `EMPTY_BIN`."""
    sketches = np.full((len(offsets) - 1, num_bins), EMPTY_BIN)
    set_ids = offsets_to_segment_ids(offsets)
    is_pending = np.diff(offsets) > 0
    pass_bits = (2 * num_bins).bit_length()
    for pass_index in range(2 * num_bins):
        if not len(elements):
            break
        hashes = mix_hashes(elements, pass_index)
        bin_indices = (
            (hashes % np.uint64(num_bins)).view(np.int64)
            if pass_index < num_bins
            else pass_index - num_bins
        )
        values = np.uint64(pass_index << 64 - pass_bits) | hashes >> np.uint64(
            pass_bits
        )
        np.minimum.at(sketches.reshape(-1), set_ids * num_bins + bin_indices, values)
        is_pending[is_pending] = sketches[is_pending].max(axis=1) == EMPTY_BIN
        keep_mask = is_pending[set_ids]
        elements = elements[keep_mask]
        set_ids = set_ids[keep_mask]
    return sketches


def compute_band_keys(sketches: np.ndarray, bins_per_band: int) -> np.ndarray:
    """Hash each LSH band of each sketch, including the band index so that keys differ across bands."""
    bands = sketches.reshape(len(sketches), -1, bins_per_band)
    keys = mix_hashes(np.arange(bands.shape[1], dtype=np.uint64))
    for i in range(bins_per_band):
        keys = hash_pairs(keys, bands[:, :, i])
    return keys


def compute_parity_bitmaps(
    elements: np.ndarray, offsets: np.ndarray, num_words: int
) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words per set, in which each element flips one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference (the bitmap filter of Sandes et al., 2017).
    """
    bitmaps = np.zeros((len(offsets) - 1, num_words), np.int64)
    bits = elements.view(np.int64) % (64 * num_words)
    np.bitwise_xor.at(
        bitmaps.reshape(-1),
        offsets_to_segment_ids(offsets) * num_words + bits // 64,
        1 << bits % 64,
    )
    return bitmaps


def required_band_count(similarity: float, bins_per_band: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at ``similarity``."""
    return (
        1
        if similarity >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**bins_per_band)))
    )
