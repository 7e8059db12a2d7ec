"""Durable checkpoints that let a long-running job resume after an interruption.

Each attempt writes a new directory, named with a hash of its inputs, and then adds a completion marker.
Nothing is overwritten or deleted: incomplete and stale directories are left for a retention job to clean up.
"""

import logging
from collections.abc import Callable, Iterable
from hashlib import blake2b
from uuid import uuid4

from pyspark.sql import SparkSession

from supplyops.sources.files import Folder
from supplyops.sources.raw import files_fingerprint

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"


def fingerprint_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> str:
    """Return a fingerprint that changes whenever a file in the given tables changes. Missing tables are skipped."""
    existing_tables = filter(
        Folder(spark, data_dir).exists, (f"{name}.parquet" for name in table_names)
    )
    return "\n".join(
        f"{table} {files_fingerprint(spark, f'{data_dir}/{table}')}"
        for table in existing_tables
    )


def write_if_absent(
    spark: SparkSession, parent_dir: str, fingerprint: str, write: Callable[[str], None]
) -> str:
    """Return a completed checkpoint path in ``parent_dir`` for ``fingerprint``, calling ``write(path)`` if none exists."""
    digest = blake2b(fingerprint.encode(), digest_size=8).hexdigest()
    if markers := Folder(spark, parent_dir).glob(f"{digest}-*/{COMPLETION_MARKER}"):
        path = f"{parent_dir}/{markers[0].partition('/')[0]}"
        log.info("%s is already complete", path)
        return path
    path = f"{parent_dir}/{digest}-{uuid4().hex}"
    write(path)
    Folder(spark, path).create_text(COMPLETION_MARKER, fingerprint)
    return path
