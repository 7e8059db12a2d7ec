"""Utilities for processing text with NumPy in size-bounded Arrow batches."""

import gc
import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplyops.llm.documents import text_or_empty, select_texts

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use roughly 30 times the memory of the input batch.
BATCH_BYTES = 2 * 1024**2

T = TypeVar("T")
Columns = Mapping[str, pa.Array | np.ndarray | list]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to `BATCH_BYTES`, unless the session already configures one."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model or vocabulary. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Serialize the wrapped object with its class definitions, which a plain broadcast pickles by reference."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._content),)


def sanitize_utf8(name: str = "text") -> Column:
    """Replace nulls with empty strings, and invalid UTF-8 (which Python cannot decode) with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def select_sanitized_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Like `documents.select_texts`, with `sanitize_utf8` applied to the text column."""
    return select_texts(docs, *extra_cols).withColumn("text", sanitize_utf8())


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch, producing the columns declared in ``schema_ddl``."""
    return map_partitions(df, lambda batches: map(func, batches), schema_ddl)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Like `map_batches`, but ``func`` takes an iterator so it can keep state across a partition's batches."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(
            batch for batch in iter_with_memory_cleanup(batches) if batch.num_rows
        ):
            yield pa.RecordBatch.from_pydict(result, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_with_memory_cleanup(batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's batches, calling `release_memory` before the first and after the last."""
    release_memory()
    yield from batches
    release_memory()


def release_memory() -> None:
    """Free unused memory. Reused Python workers would otherwise retain earlier jobs' models and freed pages."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array as a zero-copy view of ``data``. The inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(
    values: pa.Array, indices: pa.Array | np.ndarray, segment_offsets: np.ndarray
) -> pa.Array:
    """Concatenate the values at ``indices`` into one binary per segment, as delimited by ``segment_offsets``."""
    data, offsets = to_byte_buffer(values.take(indices))
    return from_byte_buffer(data, offsets[segment_offsets])


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
