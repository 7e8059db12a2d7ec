"""Versioned Parquet tables that support upserts and stay readable if a load is interrupted.

A Parquet directory cannot be overwritten while it is being read. Each load therefore writes new partition
folders, one per month or day, then commits a manifest of the folders that make up the table. Loads are
atomic for readers, and a folder is rewritten only if it contains an updated key. The manifest grows with
the number of periods and loads, not with the row count. Only one job may write to a table at a time.

    data/<write id>/_period=202406/
    versions/0000000002.json
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import StructType

from supplyops.functions.dates import Days, to_date_key, is_in_dates, is_in_date_range
from supplyops.operators.evolution import SchemaChanges, align_to_schema
from supplyops.operators.joins import having_keys, lacking_keys
from supplyops.operators.layout import (
    COMPRESSION,
    cluster_for_write,
    is_large,
    laid_out,
)
from supplyops.operators.repeats import having_shared_keys
from supplyops.sources.files import Folder
from supplyops.sources.tables import IncompleteTableError

log = logging.getLogger(__name__)

_PERIOD = "_period"
# Sentinel partition value for rows without a date.
_UNDATED_PERIOD = 0


class TableVersion(NamedTuple):
    """The manifest of one committed table version."""

    number: int
    columns: dict
    folders: Sequence[str] = ()
    # Columns dropped from the schema that still exist in older files.
    dropped_columns: Sequence[str] = ()
    # The load that created this version, and the folders containing its rows.
    load_id: str | None = None
    loaded: Sequence[str] = ()
    # Set by `sync_days`: a digest of each day's source data.
    day_digests: Mapping[str, str] | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


@dataclass(frozen=True)
class VersionedTable:
    """A table with atomic upserts on ``key``, partitioned by the month of ``date_column`` (or its day if ``by_day``).

    Files are sorted by whichever ``sorted_by`` columns are present, so filters on them skip most Parquet pages.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    date_column: str | None = None
    by_day: bool = False
    sorted_by: tuple[str, ...] = ()

    def version(self) -> TableVersion | None:
        """Return the latest committed version, or None before the first load."""
        versions_dir = Folder(self.spark, f"{self.path}/versions")
        manifest_name = versions_dir.last("*.json")
        return (
            TableVersion(**json.loads(versions_dir.read_text(manifest_name)))
            if manifest_name
            else None
        )

    def is_complete(self) -> bool:
        return self.version() is not None

    def has_loaded(self, load_id: str) -> bool:
        """Return whether ``load_id`` is the most recently committed load."""
        version = self.version()
        return version is not None and version.load_id == load_id

    def read(
        self, combine_loads: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read all rows, applying ``combine_loads`` if they come from more than one load."""
        version = self._published()
        df = self._scan(version.folders, version.schema)
        writes = {name.partition("/")[0] for name in version.folders}
        return combine_loads(df) if combine_loads and len(writes) > 1 else df

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows from ``start_date`` through ``end_date`` without listing any other partition."""
        version = self._published()
        periods = range(
            self._period_number(start_date), self._period_number(end_date) + 1
        )
        df = self._scan(_filter_by_periods(version.folders, periods), version.schema)
        return df.filter(is_in_date_range(col(self.date_column), start_date, end_date))

    def last_loaded(self) -> DataFrame:
        """Return the rows added by the last load."""
        version = self._published()
        return self._scan(version.loaded, version.schema)

    def rivals_of_last_load(self, days: Days | None = None) -> DataFrame:
        """Return earlier rows that share a key with `last_loaded`.

        If their possible dates are known, pass them as ``days`` to prune partitions.
        """
        version = self._published()
        keys = self.last_loaded().select(*self.key)
        earlier = sorted({*version.folders} - {*version.loaded})
        candidates = (
            earlier
            if days is None
            else _filter_by_periods(earlier, set(map(self._period_number, days)))
        )
        if candidates and is_large(keys):
            return having_shared_keys(self._scan(candidates, version.schema), keys)
        return having_keys(
            self._scan(
                self._folders_holding(keys, candidates, version.schema), version.schema
            ),
            keys,
        )

    def greatest_date(self, up_to: date = date.max) -> date | None:
        """Return the high-water mark: the latest stored date on or before ``up_to``."""
        version = self._published()
        max_period = self._period_number(up_to)
        # Scan the last two periods, because the cutoff month may contain only dates after the cutoff.
        periods = sorted(
            period
            for period in set(map(_parse_period, version.folders))
            if period <= max_period
        )
        latest_df = self._scan(
            _filter_by_periods(version.folders, periods[-2:]), version.schema
        )
        date_col = col(self.date_column)
        return (
            latest_df.filter(is_in_date_range(date_col, date.min, up_to))
            .agg(F.max(date_col))
            .first()[0]
        )

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._commit(self._emptied(df.schema), self._write_arranged(df), load_id)

    def restate(self, df: DataFrame) -> None:
        """Rewrite the table with logically equivalent rows, keeping the load ID and marking no rows as new."""
        load_id = self._published().load_id
        folders = self._write_arranged(df)
        self._commit(self._emptied(df.schema)._replace(folders=folders), [], load_id)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` without reading existing rows or deduplicating against them."""
        base = (
            self._evolved(df.schema) if self.is_complete() else self._emptied(df.schema)
        )
        self._commit(base, self._write_arranged(df), load_id)

    def sync_days(
        self, df: DataFrame, digests: Mapping[date, str], preclustered: bool = False
    ) -> list[date]:
        """Incrementally sync a day-partitioned table with ``df`` and return the days written.

        ``digests`` maps each day in ``df`` to a value that changes whenever its source data changes.
        Days with an unchanged digest are never computed, and days without a digest are deleted.
        Set ``preclustered`` if ``df`` is already clustered by day, to write it without repartitioning.
        """
        if not self.by_day:
            raise ValueError(f"{self.path} is not filed by day")
        stored_digests = (
            version.day_digests if (version := self.version()) else None
        ) or {}
        changed_days = sorted(
            day
            for day, digest in digests.items()
            if stored_digests.get(day.isoformat()) != digest
        )
        base = self._evolved(df.schema) if stored_digests else self._emptied(df.schema)
        retained = _filter_by_periods(
            base.folders, set(map(self._period_number, digests.keys() - changed_days))
        )
        base = base._replace(
            folders=retained,
            day_digests={day.isoformat(): digest for day, digest in digests.items()},
        )
        write = self._write if preclustered else self._write_arranged
        self._commit(
            base, write(df.filter(is_in_dates(col(self.date_column), changed_days)))
        )
        return changed_days

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(df)
        return self.read()

    def replace_undated(self, df: DataFrame) -> None:
        """Delete all undated rows and append ``df``, which may contain both dated and undated rows."""
        base = self._evolved(df.schema)
        dated_folders = [
            name for name in base.folders if _parse_period(name) != _UNDATED_PERIOD
        ]
        self._commit(base._replace(folders=dated_folders), self._write(df))

    def upsert(
        self, df: DataFrame, load_id: str | None = None, immutable_dates: bool = False
    ) -> None:
        """Insert ``df``, replacing all existing rows with a matching key.

        The table evolves to the schema of ``df``. Set ``immutable_dates`` if a key's date never
        changes, so that only the partitions being loaded are searched for matches.
        """
        if not self.is_complete():
            return self.replace(df, load_id)
        base = self._evolved(df.schema)
        if new_folders := self._write(df):
            keys = self._scan(new_folders, base.schema).select(*self.key).distinct()
            base = self._without(
                keys,
                base,
                set(map(_parse_period, new_folders)) if immutable_dates else None,
            )
        self._commit(base, new_folders, load_id)

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced data folders, for a retention job that runs between loads."""
        version = self._published()
        all_folders = Folder(self.spark, f"{self.path}/data").glob(f"*/{_PERIOD}=*")
        return [
            f"{self.path}/data/{name}"
            for name in sorted(set(all_folders) - set(version.folders))
        ]

    def _published(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise IncompleteTableError(f"{self.path} has not been loaded yet")
        return version

    def _emptied(self, schema: StructType) -> TableVersion:
        current = self.version()
        return TableVersion(
            current.number if current else 0, schema.toNullable().jsonValue()
        )

    def _evolved(self, target_schema: StructType) -> TableVersion:
        """Return the current version evolved to ``target_schema``.

        Existing files are read with the new schema, so adding, dropping or widening a column needs no rewrite.
        Any other type change, or re-adding a dropped column, rewrites the table.
        """
        current = self._published()
        target_schema = target_schema.toNullable()
        changes = SchemaChanges.between(current.schema, target_schema)
        if changes:
            log.info("columns of %s change: %s", self.path, changes)
        folders = current.folders
        dropped = sorted({*current.dropped_columns, *changes.dropped})
        if changes.converted or set(changes.added) & set(dropped):
            folders = self._write(
                align_to_schema(self._scan(folders, current.schema), target_schema)
            )
            dropped = []
        return TableVersion(current.number, target_schema.jsonValue(), folders, dropped)

    def _without(
        self, keys: DataFrame, base: TableVersion, periods: Collection[int] | None
    ) -> TableVersion:
        """Delete the rows matching ``keys`` by rewriting the folders that contain them (copy-on-write)."""
        candidates = (
            base.folders
            if periods is None
            else _filter_by_periods(base.folders, periods)
        )
        affected = self._folders_holding(keys, candidates, base.schema)
        rewritten = (
            self._write(lacking_keys(self._scan(affected, base.schema), keys))
            if affected
            else []
        )
        return base._replace(
            folders=sorted({*base.folders, *rewritten} - set(affected))
        )

    def _folders_holding(
        self, keys: DataFrame, candidates: Sequence[str], schema: StructType
    ) -> list[str]:
        """Return the candidate folders that contain any of ``keys``, reading only the key columns."""
        if not candidates:
            return []
        folder_col = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        existing_df = self._scan(candidates, schema).select(
            *self.key, folder_col.alias("_folder")
        )
        return [
            row[0]
            for row in having_keys(existing_df, keys)
            .select("_folder")
            .distinct()
            .collect()
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return align_to_schema(self.spark.range(0).select(), schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{name}" for name in folders)
        )

    def _period(self) -> Column:
        if not self.date_column:
            return lit(_UNDATED_PERIOD)
        date_key = to_date_key(self.date_column)
        return coalesce(
            date_key if self.by_day else (date_key / 100).cast("int"),
            lit(_UNDATED_PERIOD),
        )

    def _period_number(self, day: date | None) -> int:
        return (
            (day.year * 10_000 + day.month * 100 + day.day)
            // (1 if self.by_day else 100)
            if day
            else _UNDATED_PERIOD
        )

    def _write_arranged(self, df: DataFrame) -> list[str]:
        """Like `_write`, but cluster the rows first to avoid small files.

        Large loads into monthly partitions skip clustering, as each task already has enough rows for a file per month.
        """
        if self.by_day:
            with laid_out(df, [self.date_column]) as clustered_df:
                return self._write(clustered_df)
        if is_large(df):
            return self._write(df)
        return self._write(
            cluster_for_write(df, [self.date_column] if self.date_column else [])
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new partition folders and return their names."""
        write_id = uuid4().hex
        sort_columns = [name for name in self.sorted_by if name in df.columns]
        output_df = df.withColumn(_PERIOD, self._period())
        if sort_columns:
            output_df = output_df.sortWithinPartitions(_PERIOD, *sort_columns)
        output_df.write.partitionBy(_PERIOD).parquet(
            f"{self.path}/data/{write_id}", compression=COMPRESSION
        )
        return Folder(self.spark, f"{self.path}/data").glob(f"{write_id}/{_PERIOD}=*")

    def _commit(
        self, base: TableVersion, new_folders: Sequence[str], load_id: str | None = None
    ) -> None:
        folders = [*base.folders, *new_folders]
        version = base._replace(
            number=base.number + 1, folders=folders, load_id=load_id, loaded=new_folders
        )
        manifest_name = f"{version.number:010d}.json"
        Folder(self.spark, f"{self.path}/versions").create_text(
            manifest_name, json.dumps(version._asdict())
        )


def _parse_period(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _filter_by_periods(folders: Sequence[str], periods: Collection[int]) -> list[str]:
    return [name for name in folders if _parse_period(name) in periods]
