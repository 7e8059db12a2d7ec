"""Incremental materialized views over a curation stream. Each appends a batch's changes instead of rewriting rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest, lit

from supplyops.dashboards.inventory import ALERT_COLUMNS, get_shortage_alerts
from supplyops.kpis.measures import STOCK_KEY, get_current_positions
from supplyops.kpis.tables import KpiTable
from supplyops.operators.dedup import keep_first
from supplyops.operators.joins import (
    having_keys,
    lacking_keys,
    with_size_stats,
    merge_aggregates,
)
from supplyops.operators.repeats import having_shared_keys, keep_latest
from supplyops.sources.journal import Journal
from supplyops.sources.versioned import VersionedTable
from supplyops.warehouse.staging import stage_inventory


class ChangeSet(NamedTuple):
    """Before and after images of the curated rows for the keys in a batch."""

    before: DataFrame
    after: DataFrame


class LiveView(ABC):
    """A journal-backed view that tracks which version of the curated table it reflects."""

    journal: Journal

    def follow(
        self, curated: Journal, get_last_change: Callable[[], ChangeSet]
    ) -> None:
        """Apply the curated table's latest change, or rebuild the view if it is new or has missed a version."""
        entries = self.journal.entries
        version = curated.entries.version().number
        if entries.has_loaded(f"curated-{version - 1}"):
            entries.append(
                self._adjust(get_last_change(), curated, version), f"curated-{version}"
            )
        elif not entries.has_loaded(f"curated-{version}"):
            entries.replace(
                self._computed(curated.read(), version), f"curated-{version}"
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    @abstractmethod
    def _computed(self, curated: DataFrame, version: int) -> DataFrame:
        """Compute the journal entries for a full refresh from the curated table."""

    @abstractmethod
    def _adjust(self, change: ChangeSet, curated: Journal, version: int) -> DataFrame:
        """Compute the journal entries to append for a change set."""


class LiveKpis(LiveView):
    """A KPI table that adds the totals of new curated rows and subtracts those of the rows they replace."""

    def __init__(self, spark: SparkSession, kpis: KpiTable, path: str, run_date: date):
        self._kpis = kpis
        self._run_date = run_date
        self.journal = Journal(VersionedTable(spark, path, kpis.keys), self._summed)

    def read(self) -> DataFrame:
        return self._kpis.published(self.journal.read(), self._run_date)

    def _computed(self, curated: DataFrame, version: int) -> DataFrame:
        return self._kpis.totals(curated)

    def _adjust(self, change: ChangeSet, curated: Journal, version: int) -> DataFrame:
        keys, (retracted, added) = self._kpis.keys, map(self._kpis.totals, change)
        negated = retracted.withColumns(
            {name: -col(name) for name in retracted.columns if name not in keys}
        )
        return merge_aggregates(keys, added, negated)

    def _summed(self, entries: DataFrame) -> DataFrame:
        return merge_aggregates(self._kpis.keys, entries).filter(
            col(self._kpis.count_column) > 0
        )


class ShortageBoard(LiveView):
    """Open shortage alerts as of ``run_date``, or as of the current UTC date if it is None.

    The journal also stores current positions that have no shortage, so a late-arriving stock count cannot
    reopen an alert that a newer count has cleared. Future-dated counts are retained too, so the board
    can be read as of any date on or after the one it was written for.
    """

    def __init__(self, spark: SparkSession, path: str, run_date: date | None):
        self._run_date = run_date
        self.journal = Journal(VersionedTable(spark, path, STOCK_KEY), self._standing)

    def read(self) -> DataFrame:
        return get_shortage_alerts(
            get_current_positions(self.journal.read(), self._run_date or today())
        )

    def _computed(self, curated: DataFrame, version: int) -> DataFrame:
        return _entries(
            self._relevant(_stage_stock_counts(curated)), version, stands=True
        )

    def _adjust(self, change: ChangeSet, curated: Journal, version: int) -> DataFrame:
        retracted, added = map(_stage_stock_counts, change)
        # A recount can remove a count from its stock key's history, e.g. if its date is unparseable. Only
        # then can a position fall back to an older count, which must be looked up in the curated table.
        before, after = (
            counts.select("inventory_id", *STOCK_KEY) for counts in (retracted, added)
        )
        fallback_keys = with_size_stats(
            lacking_keys(before, having_shared_keys(after, before)).select(*STOCK_KEY)
        )
        if not fallback_keys.isEmpty():
            added = added.unionByName(
                having_keys(_stage_stock_counts(curated.read()), fallback_keys)
            )
        return _entries(self._relevant(added), version, True).unionByName(
            _entries(retracted, version, False)
        )

    def _standing(self, entries: DataFrame) -> DataFrame:
        latest = keep_first(
            entries, ["inventory_id"], [desc("version"), desc("stands")]
        )
        return self._relevant(latest.filter("stands"))

    def _relevant(self, counts: DataFrame) -> DataFrame:
        """Return the stock counts that are the current position on the as-of date or any later date."""
        dated_counts = counts.withColumn(
            "_current_from", greatest("record_date", lit(self._run_date or today()))
        )
        latest = keep_latest(
            dated_counts,
            [*STOCK_KEY, "_current_from"],
            "record_date",
            [desc("inventory_id")],
        )
        return latest.drop("_current_from")


def today() -> date:
    return datetime.now(timezone.utc).date()


def _stage_stock_counts(curated: DataFrame) -> DataFrame:
    return stage_inventory(curated).select(
        *ALERT_COLUMNS, "inventory_id", "is_critical_shortage"
    )


def _entries(counts: DataFrame, version: int, stands: bool) -> DataFrame:
    return counts.withColumns({"version": lit(version), "stands": lit(stands)})
