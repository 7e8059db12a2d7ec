"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage like a checkpoint and survives the loss of any executor. It is also
columnar, and the planner learns its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from supplyops.session import is_local
from supplyops.sources.files import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A function that writes a DataFrame to storage and reads it back, like `materialize`.
Materializer = Callable[..., DataFrame]


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="supplyops-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted on application exit, and return its path."""
    scratch_dir = _create_owned_dir(spark)
    scratch_dir.remove_on_exit()
    return scratch_dir.path


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Write a DataFrame to a scratch table with ``options`` and read it back. The table is deleted on exit."""
    return _store(rows, create_scratch_dir(rows.sparkSession), **options)


@contextmanager
def scratch_tables(spark: SparkSession, **options) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are written with ``options`` and deleted after the block."""
    scratch_dir = _create_owned_dir(spark)
    try:
        yield lambda rows, *partition_by: _store(
            rows, scratch_dir.path, *partition_by, **options
        )
    finally:
        scratch_dir.remove()


def _create_owned_dir(spark: SparkSession) -> OwnFolder:
    return Folder(spark, shared_root(spark)).new_subfolder("supplyops-scratch")


def _store(rows: DataFrame, folder: str, *partition_by: str, **options) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
