"""Subword segmentation lattices for batches of words, marginalised with the forward-backward algorithm."""

from base64 import b64decode
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from supplyops.llm.batches import to_byte_buffer

SPACE = ord(" ")
# Sentinel node with probability 1. Every sublattice starts from it, so sublattices can be computed independently.
OUTSIDE = -1


class Vocabulary:
    """A trie of subword pieces as byte strings. Every single byte is a piece, so any word can be segmented.

    Words are prefixed with one space, so pieces with a space after the first byte cannot match and are dropped.
    """

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = sorted(
            {
                piece
                for piece in (*single_bytes, *pieces)
                if piece and b" " not in piece[1:]
            }
        )
        prefixes = {
            piece[:length]
            for piece in self.pieces
            for length in range(1, len(piece) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        # With this ordering, a node's id is the index of its (parent, byte) key in the sorted transitions.
        self._transitions = np.array(
            [node_ids.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in node_ids]
        )
        self._piece_at = np.full(len(node_ids), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Read a rank file with one base64-encoded piece and its rank per line."""
        return cls(
            b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every match, shortest first."""
        padded = np.append(data, np.uint8(SPACE))
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        matches_by_length = []
        while not matches_by_length or len(starts):
            length = len(matches_by_length) + 1
            piece_ids = self._piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches_by_length.append(
                (starts[terminal], starts[terminal] + length, piece_ids[terminal])
            )
            transition_keys = nodes * 256 + padded[starts + length]
            nodes = np.minimum(
                np.searchsorted(self._transitions, transition_keys),
                len(self._transitions) - 1,
            )
            active = np.flatnonzero(self._transitions[nodes] == transition_keys)
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matched piece.

    Every path passes through the cut nodes (those no piece spans), so the sum over paths factorises over the
    sublattices between them. All sublattices are processed together, one vectorised step per depth and piece length.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_byte_buffer(words)
        data = np.insert(data, offsets[:-1], SPACE)
        self._word_starts = offsets[:-1] + np.arange(len(words))
        self._nodes = len(data) + 1
        starts, ends, piece_ids = vocabulary.matches(data)
        spanning = np.cumsum(
            np.bincount(starts + 1, minlength=self._nodes)
            - np.bincount(ends, minlength=self._nodes)
        )
        self._is_cut = spanning == 0
        depths = (
            ends - np.maximum.accumulate(np.arange(self._nodes) * self._is_cut)[starts]
        )
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        step_starts = (
            np.flatnonzero(np.diff(depths[order]) | np.diff(self._ends - self._starts))
            + 1
        )
        self._step_bounds = [0, *step_starts.tolist(), len(order)]
        self._sources = np.where(self._is_cut[self._starts], OUTSIDE, self._starts)

    def log_probabilities(self, piece_log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each word under each model, marginalised over all segmentations.

        ``piece_log_probs`` has one row per piece and one column per model.
        """
        sublattice_totals = (
            self._forward(piece_log_probs)[:OUTSIDE] * self._is_cut[:, None]
        )
        return np.add.reduceat(sublattice_totals[1:], self._word_starts)

    def expected_counts(
        self, piece_log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighting words by ``word_counts``."""
        forward = self._forward(piece_log_probs)
        backward = self._empty_sums(piece_log_probs)
        targets = np.where(self._is_cut[self._ends], OUTSIDE, self._ends)
        for stop, start in pairwise(reversed(self._step_bounds)):
            step = slice(start, stop)
            scores = backward[targets[step]] + piece_log_probs[self._pieces[step]]
            backward[self._starts[step]] = np.logaddexp(
                backward[self._starts[step]], scores
            )
        cut_nodes = np.flatnonzero(self._is_cut)
        log_norms = forward[cut_nodes[np.searchsorted(cut_nodes, self._ends)]]
        posteriors = np.exp(
            forward[self._sources]
            + piece_log_probs[self._pieces]
            + backward[targets]
            - log_norms
        )
        word_indices = (
            np.searchsorted(self._word_starts, self._starts, side="right") - 1
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(piece_log_probs)
        )

    def _forward(self, piece_log_probs: np.ndarray) -> np.ndarray:
        forward = self._empty_sums(piece_log_probs)
        for start, stop in pairwise(self._step_bounds):
            step = slice(start, stop)
            scores = forward.take(self._sources[step], axis=0) + piece_log_probs.take(
                self._pieces[step], axis=0
            )
            forward[self._ends[step]] = np.logaddexp(
                forward.take(self._ends[step], axis=0), scores
            )
        return forward

    def _empty_sums(self, piece_log_probs: np.ndarray) -> np.ndarray:
        log_sums = np.full((self._nodes + 1, *piece_log_probs.shape[1:]), -np.inf)
        log_sums[OUTSIDE] = 0
        return log_sums
