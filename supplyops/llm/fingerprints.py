"""Document fingerprinting with a homomorphic multiset hash (the lattice hash of Bellare and Micciancio, 1997).

Each paragraph (a non-blank line) is hashed to a wide vector of 16-bit lanes, and the fingerprint is
the sum of these vectors modulo 2**16. It therefore depends on how often each paragraph occurs but not
on their order. It can be updated incrementally, without the rest of the text, by adding or
subtracting a paragraph's vector.

The leading lanes hold SHAKE-128 output and are used for equality checks. The rest use signed feature
hashing: each word bigram in the paragraph adds 1 or -1 to a hashed lane. These sums stay small, so
their cosine similarity estimates the lexical overlap between two texts. The width protects against
accidental collisions; resisting an adversary who can insert many thousands of paragraphs would
require 1024 equality lanes.
"""

from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from supplyops.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    limit_arrow_batch_size,
    to_python_list,
)
from supplyops.llm.documents import select_texts
from supplyops.llm.words import WordBatch, hash_pairs

LANE = np.dtype("<i2")
EQUALITY_LANES, LIKENESS_LANES = 64, 128
NUM_LANES = EQUALITY_LANES + LIKENESS_LANES
EQUALITY_BYTES = EQUALITY_LANES * LANE.itemsize
PARAGRAPHS_PER_BLOCK = 2**16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (empty if null) and its `fingerprint` for each input row, without a shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    return select_texts(docs).withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Compute a fixed-size binary fingerprint. Null, empty and blank texts have no paragraphs and hash to all zeros."""
    return arrow_udf(_fingerprint_batch, BinaryType())(text)


def update_fingerprint(
    fingerprint: Column | str, deleted: Column | str, inserted: Column | str
) -> Column:
    """Remove the ``deleted`` paragraphs from a fingerprint and add the ``inserted`` ones. Nulls count as empty."""
    return arrow_udf(_update_fingerprint_batch, BinaryType())(
        fingerprint, deleted, inserted
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return 1 for equal fingerprints, otherwise the cosine similarity of their bigram lanes, clipped to [0, 1).

    This estimates the cosine similarity of the texts' word bigram counts, with a standard error below 0.09.
    Nulls count as empty.
    """
    return arrow_udf(_compute_batch_similarity, DoubleType())(left, right)


def _fingerprint_batch(text: pa.Array) -> pa.Array:
    return _pack_lanes(_compute_vector_sums(text))


def _update_fingerprint_batch(
    fingerprint: pa.Array, deleted: pa.Array, inserted: pa.Array
) -> pa.Array:
    return _pack_lanes(
        _unpack_lanes(fingerprint)
        - _compute_vector_sums(deleted)
        + _compute_vector_sums(inserted)
    )


def _compute_batch_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    left, right = _unpack_lanes(left), _unpack_lanes(right)
    left_vectors, right_vectors = (
        lanes[:, EQUALITY_LANES:].astype(np.float64) for lanes in (left, right)
    )
    norms = np.sqrt((left_vectors**2).sum(axis=1) * (right_vectors**2).sum(axis=1))
    cosines = np.clip(
        (left_vectors * right_vectors).sum(axis=1) / np.maximum(norms, 1),
        0,
        np.nextafter(1, 0),
    )
    return pa.array(np.where((left == right).all(axis=1), 1.0, cosines))


def _compute_vector_sums(texts: pa.Array) -> np.ndarray:
    """Sum the paragraph vectors into one row per text. 16-bit overflow provides the reduction modulo 2**16."""
    lines_by_text = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), "\n")
    lines = lines_by_text.flatten()
    line_to_text = pc.list_parent_indices(lines_by_text).to_numpy()
    words = WordBatch(lines)
    paragraphs = np.flatnonzero(np.diff(words.bounds))

    word_hashes = words.names()
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[words.bounds[paragraphs]] = 0
    bigram_hashes = hash_pairs(prev_hashes, word_hashes).view(np.int64)
    flat_indices = (
        line_to_text[words.owners()] * NUM_LANES
        + EQUALITY_LANES
        + bigram_hashes % LIKENESS_LANES
    )
    signed_counts = np.bincount(
        flat_indices, np.where(bigram_hashes < 0, -1, 1), len(texts) * NUM_LANES
    )
    sums = signed_counts.astype(np.int64).astype(LANE).reshape(-1, NUM_LANES)

    for start in range(0, len(paragraphs), PARAGRAPHS_PER_BLOCK):
        block = paragraphs[start : start + PARAGRAPHS_PER_BLOCK]
        digests = b"".join(
            [
                shake_128(line).digest(EQUALITY_BYTES)
                for line in to_python_list(lines.take(block))
            ]
        )
        text_indices, offsets = np.unique(line_to_text[block], return_index=True)
        vectors = np.frombuffer(digests, LANE).reshape(-1, EQUALITY_LANES)
        sums[text_indices, :EQUALITY_LANES] += np.add.reduceat(
            vectors, offsets, dtype=np.int16
        )
    return sums


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        lanes.astype(LANE).ravel(),
        np.arange(len(lanes) + 1) * NUM_LANES * LANE.itemsize,
    ).cast(pa.binary())


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = to_byte_buffer(
        fingerprints.cast(pa.large_binary()).fill_null(bytes(NUM_LANES * LANE.itemsize))
    )
    return data.view(LANE).reshape(len(fingerprints), NUM_LANES)
