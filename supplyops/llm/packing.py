"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, and the remainder into one chunk per set bit of its
length. Each chunk is its own training sequence, so sequences never span documents or need padding.
Sequences of equal length form a bucket, from which batches with equal token counts are drawn.

Each task indexes its chunks locally, and counts per task and length provide the offsets for global ids.
No bucket is shuffled to a single partition, even though the longest may hold most of the tokens.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from supplyops.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    map_partitions,
    select_sanitized_texts,
    broadcast_model,
)
from supplyops.llm.documents import stored
from supplyops.llm.tokens import TOKEN_ID_DTYPE, WordwiseEncoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task int, place long"


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    max_length: int = 4096,
    batch_tokens: int = 2**19,
    seed: int | None = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return one row per power-of-two chunk.

    The output has ``doc_id``, ``start``, ``length``, ``doc_tokens``, the packed ``ids``, ``sequence_id``
    (contiguous from 0, longest bucket first) and ``batch`` (from 0 within each bucket; all but the last hold
    exactly ``batch_tokens``). Documents are put in a random order determined by ``seed``, independent of
    partitioning. If ``seed`` is None, the input order is preserved and no text is shuffled.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are packed as usual.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    encoder = broadcast_model(docs.sparkSession, WordwiseEncoder.load(tokenizer_path))
    texts = select_sanitized_texts(docs)
    if seed is not None:
        sort_keys = [xxhash64(lit(seed), "doc_id", "text"), "doc_id"]
        texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    chunks = map_partitions(
        texts,
        lambda batches: _tokenize_and_split(batches, encoder.value, eos_id, max_length),
        PIECE_SCHEMA,
    )
    return _assign_sequence_ids(stored(chunks), batch_tokens)


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write the result of `pack` as a new Parquet table partitioned by sequence length."""
    chunks.write.partitionBy("length").parquet(path)


def decompose_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices, length_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_indices, lengths[length_indices]


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    encoder: WordwiseEncoder,
    eos_id: int,
    max_length: int,
) -> Iterator[dict]:
    counts_by_length: dict[int, int] = {}
    for batch in batches:
        data, offsets = to_byte_buffer(encoder.encode(batch["text"]))
        token_ids = np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:] // TOKEN_ID_DTYPE.itemsize, eos_id
        )
        doc_lengths = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
        doc_indices, lengths = decompose_into_powers_of_two(doc_lengths, max_length)
        chunk_offsets = sizes_to_offsets(lengths)
        local_indices = np.empty_like(lengths)
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            local_indices[lengths == length] = counts_by_length.get(
                length, 0
            ) + np.arange(count)
            counts_by_length[length] = counts_by_length.get(length, 0) + count
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": from_byte_buffer(token_ids, chunk_offsets * TOKEN_ID_DTYPE.itemsize),
            "task": np.full(len(lengths), TaskContext.get().partitionId(), np.int32),
            "place": local_indices,
        }


def _assign_sequence_ids(chunks: DataFrame, batch_tokens: int) -> DataFrame:
    counts = chunks.groupBy("length", "task").count()
    global_window = Window.orderBy(desc("length"), "task")
    bucket_window = Window.partitionBy("length").orderBy("task")
    task_offsets = counts.select(
        "length",
        "task",
        (F.sum("count").over(global_window) - col("count")).alias("first_sequence"),
        (F.sum("count").over(bucket_window) - col("count")).alias("first_in_bucket"),
    )
    return chunks.join(stored(task_offsets), ["length", "task"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (col("first_sequence") + col("place")).alias("sequence_id"),
        expr(f"(first_in_bucket + place) * length DIV {batch_tokens}").alias("batch"),
    )
