"""Recompression (Jeż, 2013) of word sequences, used to select an interior symbol as each window's anchor.

Each pass replaces every maximal run of one symbol with a new symbol, then does the same for every left-right
pair. Both a symbol's side and a new symbol's id are hashes of its constituents. All tasks therefore assign the
same ids without a shared dictionary, and equal substrings are parsed identically, except near their ends.

Each boundary tracks its context: the span of words that determined it was not merged in earlier passes. A
symbol is interior to a window if its context lies within the window. Every occurrence of the window then
contains that symbol, regardless of the surrounding text. Single words are always interior.
"""

import numpy as np

from supplyops.llm.words import WordBatch, hash_pairs, mix_hashes

# Symbols of this many bytes rarely repeat by chance, so longer ones are no better as anchors.
MIN_DISTINCTIVE_BYTES = 24
WEIGHT_BITS = 8


def select_anchors(words: WordBatch, word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the most distinctive interior symbol for the window of ``width`` words starting at each word.

    Selects the longest symbol or, among those of at least `MIN_DISTINCTIVE_BYTES`, the one the most windows can
    share. The result depends only on the window's words, and is undefined if the window runs past the end of its text.
    """
    byte_offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
    keys, context_starts, context_widths = _collect_merged_symbols(
        words, word_hashes, byte_offsets, width
    )
    order = np.argsort(context_widths.astype(np.min_scalar_type(width)), kind="stable")
    width_groups = np.split(
        order, np.searchsorted(context_widths[order], np.arange(3, width + 1))
    )
    anchors = _compute_symbol_sort_keys(word_hashes, np.diff(byte_offsets), width - 1)
    # Each iteration widens all windows by one word and adds the symbols whose context has exactly that width.
    for _, indices in zip(range(1, width), width_groups):
        anchors[:-1] = np.maximum(anchors[:-1], anchors[1:])
        np.maximum.at(anchors, context_starts[indices], keys[indices])
    return anchors


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, width: int, seed: int
) -> np.ndarray:
    """Hash each window's full word sequence by combining pairs of hashes over progressively longer spans."""
    span_hashes = mix_hashes(word_hashes, seed)
    length = 1
    while length < width:
        step = min(length, width - length)
        span_hashes = hash_pairs(span_hashes[:-step], span_hashes[step:], seed)
        length = length + step
    return span_hashes[starts]


def compress(
    symbols: np.ndarray, is_barrier: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one recompression pass and return the new symbols and the indices of the remaining boundaries.

    ``is_barrier`` marks the boundaries that no symbol may cross, including the first and the last.
    """
    is_run_boundary = is_barrier.copy()
    is_run_boundary[1:-1] |= symbols[:-1] != symbols[1:]
    run_bounds = np.flatnonzero(is_run_boundary)
    runs = symbols[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    # A run inherits its symbol's side, so whether a boundary is merged depends only on its two neighbours.
    is_left = mix_hashes(runs, level).view(np.int64) < 0
    repeat_indices = np.flatnonzero(run_lengths > 1)
    runs[repeat_indices] = hash_pairs(
        runs[repeat_indices], run_lengths[repeat_indices].astype(np.uint64), level
    )

    pair_starts = np.flatnonzero(
        is_left[:-1] & ~is_left[1:] & ~is_barrier[run_bounds[1:-1]]
    )
    runs[pair_starts] = hash_pairs(runs[pair_starts], runs[pair_starts + 1], level)
    return np.delete(runs, pair_starts + 1), np.delete(run_bounds, pair_starts + 1)


def _collect_merged_symbols(
    words: WordBatch, symbols: np.ndarray, byte_offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sort key, context start and context width (in words) of each merged pair of adjacent symbols.

    Passes repeat until no new symbol could fit in a window.
    """
    positions = context_starts = context_ends = np.arange(
        len(words) + 1, dtype=np.int32
    )
    is_barrier = np.zeros(len(positions), bool)
    is_barrier[words.bounds] = True
    merges = [(symbols[:0], context_starts[:0], context_ends[:0])]
    level = 0
    while (
        fits_window := (context_ends[2:] - context_starts[:-2] <= width)
        & ~is_barrier[1:-1]
    ).any():
        level += 1
        compressed, retained_bounds = compress(symbols, is_barrier, level)
        fits_window[retained_bounds[1:-1] - 1] = False
        idx = np.flatnonzero(fits_window)
        sizes = byte_offsets[positions[idx + 2]] - byte_offsets[positions[idx]]
        context_widths = context_ends[idx + 2] - context_starts[idx]
        keys = _compute_symbol_sort_keys(
            hash_pairs(symbols[idx], symbols[idx + 1], level),
            sizes,
            width - context_widths,
        )
        merges.append((keys, context_starts[idx], context_widths))
        # A text boundary cannot be inferred from a window's words, so pad its context to exceed any window.
        padding = np.int32(width) * is_barrier[retained_bounds]
        context_starts = context_starts.take(retained_bounds - 1, mode="clip") - padding
        context_ends = context_ends.take(retained_bounds + 1, mode="clip") + padding
        symbols = compressed
        positions = positions[retained_bounds]
        is_barrier = is_barrier[retained_bounds]
    return list(map(np.concatenate, zip(*merges)))


def _compute_symbol_sort_keys(
    hashes: np.ndarray, sizes: np.ndarray, slack: np.ndarray | int
) -> np.ndarray:
    """Build keys that sort symbols by size, and distinctive ones by slack within a window, with ties broken by hash."""
    weights = np.where(
        sizes < MIN_DISTINCTIVE_BYTES,
        sizes,
        np.minimum(MIN_DISTINCTIVE_BYTES + slack, 2**WEIGHT_BITS - 1),
    )
    return weights.astype(np.uint64) << np.uint64(
        64 - WEIGHT_BITS
    ) | hashes >> np.uint64(WEIGHT_BITS)
