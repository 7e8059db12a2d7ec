"""Table size estimation and partitioning for writes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from supplyops.session import set_if_unset
from supplyops.sources.scratch import scratch_tables

# IDs and hexadecimal keys make up most of a table, and Snappy compresses them poorly.
COMPRESSION = "zstd"
# Large tables are staged in buckets. These set the input bytes per bucket and the staged bytes each task sorts.
INPUT_BYTES_PER_BUCKET = 4 * 1024**2
MAX_BUCKETS = 64
COPIED_BYTES_PER_TASK = 16 * 1024**2
# A hash aggregation task holds only its groups in memory, so it can read far more input than a sort task.
MERGED_BYTES_PER_TASK = 128 * 1024**2
# With concurrent writers, a task keeps at most this many files open and buffers one row group per file.
MAX_OPEN_FILES, ROW_GROUP_BYTES = 24, 16 * 1024**2
_BUCKET = "_bucket"
_UNKNOWN_SIZE = 2**63 - 1


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the optimized plan is a single scan with no transformations."""
    return _get_optimized_plan(rows).children().isEmpty()


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the size estimate, which ignores filters, is within ``multiplier`` times the broadcast threshold."""
    return int(
        _get_optimized_plan(rows).stats().sizeInBytes()
    ) <= multiplier * _get_broadcast_threshold(rows)


def is_large(rows: DataFrame) -> bool:
    """Return whether any input table is known to exceed the broadcast threshold.

    Below that size, an extra job to find the rows that can skip the shuffle costs more than the shuffle itself.
    """
    return any(size > _get_broadcast_threshold(rows) for size in _get_input_sizes(rows))


def has_shuffle_join(rows: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle join, which would repartition the rows."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Limit scan partitions to a size a task can sort in memory, unless already configured on the session.

    Rows take about twenty times their Parquet size in a sorter, so the default 128 MB would spill to disk.
    """
    set_if_unset(spark, "spark.sql.files.maxPartitionBytes", "16m")
    set_if_unset(spark, "spark.sql.files.openCostInBytes", "128k")


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Keep a file open per output partition instead of sorting by partition, unless already configured.

    This suits sessions that write few partitions. A task that exceeds the limit still sorts its remaining rows.
    """
    set_if_unset(spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES))
    set_if_unset(spark, "parquet.block.size", str(ROW_GROUP_BYTES))


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Undo `limit_scan_partition_size` by coalescing, for a hash aggregate whose groups recur throughout the table.

    Each task shuffles one row per group it has seen. With small partitions, partial aggregation becomes less
    effective as the number of groups grows, so the shuffle grows faster than the table.
    """
    spark = rows.sparkSession
    input_bytes = max(_get_input_sizes(rows), default=0)
    cores = spark.sparkContext.defaultParallelism
    if (
        input_bytes
        <= cores * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return rows
    return rows.coalesce(cores * ceil(input_bytes / (cores * MERGED_BYTES_PER_TASK)))


def cluster_for_write(rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows for a write partitioned by ``columns``, so each output partition gets a few well-sized files.

    Rebalancing coalesces small partitions and splits skewed ones. Each output partition has a fixed overhead, so
    unless already configured, the minimum partition size is lowered to keep coalescing from leaving cores idle.
    """
    set_if_unset(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "32k",
    )
    return rows.hint("rebalance", *columns)


@contextmanager
def laid_out(rows: DataFrame, columns: Sequence[str]) -> Iterator[DataFrame]:
    """Like `cluster_for_write`, for a write inside the ``with`` block, but without shuffling a large table.

    A large table is staged as Parquet, hash-bucketed by the first of ``columns``. This writes a fraction of the bytes
    of a shuffle, regardless of input order. Each bucket is then read by as few tasks as its size allows.
    """
    if not is_large(rows):
        yield cluster_for_write(rows, columns)
        return
    spark, bucket = rows.sparkSession, col(_BUCKET)
    limit_scan_partition_size(spark)
    num_buckets = max(
        sum(_get_input_sizes(rows)) // INPUT_BYTES_PER_BUCKET,
        spark.sparkContext.defaultParallelism,
    )
    with scratch_tables(spark, compression=COMPRESSION) as materializer:
        staged = materializer(
            rows.withColumn(
                _BUCKET, pmod(F.hash(columns[0]), min(num_buckets, MAX_BUCKETS))
            ),
            _BUCKET,
        )
        task_counts = dict(_estimate_task_counts(staged, _BUCKET).collect())
        bucket_dfs = (
            staged.filter(bucket == bucket_id).coalesce(count)
            for bucket_id, count in task_counts.items()
        )
        # This DataFrame is empty, but it stops Spark from collapsing a union of single-partition inputs into one task.
        empty_df = staged.filter(~bucket.isin(list(task_counts)))
        yield reduce(DataFrame.union, bucket_dfs, empty_df).drop(_BUCKET)


@contextmanager
def gathered(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `laid_out`, for an unpartitioned table."""
    if not is_large(rows):
        yield cluster_for_write(rows)
        return
    with scratch_tables(rows.sparkSession, compression=COMPRESSION) as materializer:
        staged = materializer(rows)
        yield staged.coalesce(_estimate_task_counts(staged).first()[0] or 1)


def _estimate_task_counts(staged: DataFrame, *group_cols: str) -> DataFrame:
    files = staged.filter("_metadata.row_index = 0")
    return files.groupBy(*group_cols).agg(
        F.ceil(F.sum("_metadata.file_size") / COPIED_BYTES_PER_TASK)
    )


def _get_input_sizes(rows: DataFrame) -> list[int]:
    leaves = _get_optimized_plan(rows).collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return [size for size in sizes if size < _UNKNOWN_SIZE]


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
