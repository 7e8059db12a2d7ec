"""Helpers for simulating cluster conditions in small local tests."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses cleanup in ``except Exception`` handlers."""


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so jobs use their large-table code paths."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@contextmanager
def killed_at(
    owner: type, method: str, when: Callable[[object], bool] = lambda _: True
) -> Iterator[None]:
    """Patch ``method`` to raise ``SimulatedCrash`` on instances matching ``when``, and assert the block raises it."""
    original_method = getattr(owner, method)

    def inject_crash(self, *args, **kwargs):
        if when(self):
            raise SimulatedCrash
        return original_method(self, *args, **kwargs)

    with patch.object(owner, method, inject_crash), pytest.raises(SimulatedCrash):
        yield
