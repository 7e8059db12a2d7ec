"""Merge-on-read tables for frequent small loads, where write cost depends only on the new data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from supplyops.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Journal:
    """A merge-on-read table: loads append to ``entries``, reads return ``resolve(entries)``, and `compact` persists it.

    ``resolve`` must preserve the columns, be idempotent, and be a no-op on rows from a single load.
    """

    entries: VersionedTable
    resolve: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.entries.read(combine_loads=self.resolve)

    def compact(self) -> None:
        """Replace all entries with the resolved rows. Like a load, this requires exclusive access to the table."""
        if self.entries.is_complete():
            self.entries.restate(self.read())
