"""Shared feed curation logic. Each of the three feeds subclasses `Feed` to supply its own rules."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from supplyops.functions.cases import first_match
from supplyops.functions.dates import is_in_date_range
from supplyops.operators.dedup import keep_first, tiebreak_order
from supplyops.operators.layout import is_large, limit_scan_partition_size
from supplyops.operators.repeats import (
    KeyBloomFilter,
    deduplicate,
    deduplicate_in_parts,
)
from supplyops.schemas import LOAD_AUDIT_FIELDS, RAW_SCHEMAS
from supplyops.sources.scratch import Materializer, materialize

# Struct of a curated row's original raw columns, so it can later be deduplicated against new raw rows.
SOURCE_ROW = "source_row"
# Minimum rows of one date within a raw file chunk to justify separate curated files, and the chunk size in rows.
MIN_ROWS_TOGETHER = 10_000
ROWS_PER_STRETCH = 2**18
# The remaining rows are read three times. Up to this fraction of a feed, materializing costs less than two more scans.
MAX_SHARE_SET_ASIDE = 0.25


class CurationSplit(NamedTuple):
    """A feed's raw count, rejected rows and deduplicated rows: unclustered (``scattered``) or date-clustered (``together``)."""

    raw_count: int
    rejected: DataFrame
    scattered: DataFrame
    together: DataFrame | None = None


class Feed(ABC):
    """Base class that curates a feed in three steps: validate, deduplicate by key, and derive columns.

    Deduplication runs on raw rows, so the shuffle carries no derived columns and nothing is derived
    for dropped duplicates. Column expressions are cached because building them requires JVM calls.
    """

    name: str
    key: str
    schema: StructType
    partition_by: tuple[str, str]
    # The raw columns that the nightly table retains in its `SOURCE_ROW` struct.
    traced_columns: tuple[str, ...] = ()

    @property
    @abstractmethod
    def rejections(self) -> dict[str, Column]:
        """Rejection reasons mapped to their conditions on a raw row, in priority order."""

    @property
    @abstractmethod
    def key_value(self) -> Column:
        """The business key expression for a raw row."""

    @property
    @abstractmethod
    def ranking_dates(self) -> dict[str, Column]:
        """The date columns used by `preference`. Their names must not collide with raw columns."""

    @property
    @abstractmethod
    def business_day(self) -> Column:
        """The partition date of a row returned by `identified`."""

    @property
    @abstractmethod
    def preference(self) -> Column:
        """The deduplication sort order. The first row per key is kept."""

    @property
    @abstractmethod
    def derivations(self) -> list[dict[str, Column]]:
        """The curated column expressions, in steps that may each reference earlier steps."""

    @property
    def curated_preference(self) -> Column:
        """`preference` in terms of the curated columns."""
        return self.preference

    @property
    def key_day(self) -> Column | None:
        """The business date implied by a raw row's key (null if it has none), or None if keys do not determine dates."""
        return None

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def raw_schema(self) -> StructType:
        return RAW_SCHEMAS[self.raw_name]

    @property
    def job_name(self) -> str:
        return f"curate_{self.name}"

    @property
    def date_column(self) -> str:
        return self.partition_by[0]

    @cached_property
    def is_accepted(self) -> Column:
        """Whether a raw row passes validation. A condition that evaluates to null does not reject the row."""
        return reduce(
            operator.and_,
            (~condition.eqNullSafe(True) for condition in self.rejections.values()),
        )

    def rejected(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, with the first matching reason as ``quarantine_reason``."""
        invalid_df = raw_df.filter(reduce(operator.or_, self.rejections.values()))
        return invalid_df.withColumn("quarantine_reason", first_match(self.rejections))

    def identified(self, raw_df: DataFrame) -> DataFrame:
        """Add the business key and ranking date columns to raw rows."""
        return raw_df.withColumns({self.key: self.key_value, **self.ranking_dates})

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the raw rows that pass validation, with their business key and ranking dates."""
        return self.identified(raw_df.filter(self.is_accepted))

    def survivors(
        self,
        keyed_df: DataFrame,
        with_hash: bool = False,
        keep: Materializer | None = None,
    ) -> DataFrame:
        """Deduplicate by key in `preference` order, breaking ties by latest arrival, then by smallest raw values."""
        if with_hash:
            return keep_first(keyed_df, [self.key], self._survivor_order, with_hash)
        return deduplicate(keyed_df, [self.key], self._survivor_order, keep)

    def curated_survivors(self, curated_df: DataFrame) -> DataFrame:
        """Deduplicate curated rows as `survivors` does. Their `SOURCE_ROW` must contain all raw columns."""
        return deduplicate(curated_df, [self.key], self._curated_order)

    def derived(self, keyed_df: DataFrame) -> DataFrame:
        """Add every curated column, replacing any raw column of the same name."""
        return reduce(lambda df, step: df.withColumns(step), self.derivations, keyed_df)

    def stamped(self, df: DataFrame, run_date: date) -> DataFrame:
        """Add the audit columns: run date, job name and load timestamp."""
        audit_values = (
            lit(run_date.isoformat()),
            lit(self.job_name),
            current_timestamp(),
        )
        return df.withColumns(dict(zip(LOAD_AUDIT_FIELDS.names, audit_values)))

    def finished(
        self, deduped_df: DataFrame, run_date: date, source_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Convert deduplicated raw rows to curated rows, with audit columns and any ``source_columns`` in `SOURCE_ROW`."""
        columns = [*self.schema.names, *LOAD_AUDIT_FIELDS.names]
        if source_columns:
            deduped_df = deduped_df.withColumn(SOURCE_ROW, struct(*source_columns))
            columns.append(SOURCE_ROW)
        return self.stamped(self.derived(deduped_df), run_date).selectExpr(*columns)

    def curate(
        self,
        raw_df: DataFrame,
        run_date: date,
        source_columns: Sequence[str] = (),
        keep: Materializer | None = None,
    ) -> DataFrame:
        """Build the curated table from raw rows. See `deduplicate` for ``keep``."""
        return self.finished(
            self.survivors(self.accepted(raw_df), keep=keep), run_date, source_columns
        )

    def triage(
        self, raw_df: DataFrame, keep: Materializer = materialize
    ) -> CurationSplit:
        """Count the raw rows and split them for writing, using ``keep`` to materialize shared intermediates.

        ``raw_df`` must be read from Parquet. Date clustering is measured, so any input order yields the same rows.
        """
        if not is_large(raw_df):
            return CurationSplit(
                raw_df.count(),
                self.rejected(raw_df),
                self.survivors(self.accepted(raw_df)),
            )
        limit_scan_partition_size(raw_df.sparkSession)
        duplicate_filter = KeyBloomFilter(
            self.accepted(raw_df).select(self.key), at_least=2
        )
        # Chunk by position in the file, which is stable across scans, unlike task assignment.
        chunk_id = expr(
            f"xxhash64(_metadata.file_path, _metadata.row_index DIV {ROWS_PER_STRETCH})"
        )
        keyed_df = self.identified(raw_df.withColumn("_stretch", chunk_id)).withColumn(
            "_day", self.business_day
        )
        flagged_df = duplicate_filter.flagged(keyed_df, "_repeated").withColumn(
            "_single", self.is_accepted & ~col("_repeated")
        )
        raw_count, clustered_count, cluster_filter = _profile_date_runs(
            flagged_df, keep
        )
        if clustered_count > raw_count * (1 - MAX_SHARE_SET_ASIDE):
            keyed_df = keep(
                cluster_filter.flagged(flagged_df, "_in_run")
                .filter("NOT (_single AND _in_run)")
                .select(keyed_df.columns)
            )
        rejected_df = self.rejected(keyed_df.select(raw_df.columns))
        unique_df, deduped_df = deduplicate_in_parts(
            keyed_df.filter(self.is_accepted),
            [self.key],
            self._survivor_order,
            duplicate_filter,
        )
        if cluster_filter is None:
            return CurationSplit(
                raw_count, rejected_df, unique_df.unionByName(deduped_df)
            )
        unclustered_df, _ = cluster_filter.split(unique_df)
        return CurationSplit(
            raw_count,
            rejected_df,
            unclustered_df.unionByName(deduped_df),
            cluster_filter.suspects(flagged_df.filter("_single")),
        )

    def curate_for_filing(
        self, raw_df: DataFrame, run_date: date, split: CurationSplit | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the curated rows in two parts: those to repartition by date, and any already clustered by date.

        Both parts retain `traced_columns`. Pass ``split`` to reuse an existing `triage` result for ``raw_df``.
        """
        if not is_large(raw_df):
            return self.curate(raw_df, run_date, self.traced_columns), None
        *_, unclustered_df, clustered_df = split or self.triage(raw_df)
        unclustered_df = self.finished(unclustered_df, run_date, self.traced_columns)
        return unclustered_df, (
            None
            if clustered_df is None
            else self.finished(clustered_df, run_date, self.traced_columns)
        )

    def curate_period(
        self, raw_df: DataFrame, run_date: date, start_date: date, end_date: date
    ) -> DataFrame:
        """Return the curated rows dated from ``start_date`` to ``end_date``.

        If the key determines the date, keys outside the period are filtered out before the shuffle. Other
        large feeds use a Bloom filter to prune keys that have no row in the period.
        """
        in_period = is_in_date_range(col(self.date_column), start_date, end_date)
        if self.key_day is not None:
            raw_df = raw_df.filter(is_in_date_range(self.key_day, start_date, end_date))
        candidates_df = self.accepted(raw_df)
        if (
            self.key_day is None
            and (start_date, end_date) != (date.min, date.max)
            and is_large(raw_df)
        ):
            candidates_df = KeyBloomFilter(
                self.derived(candidates_df).filter(in_period).select(self.key)
            ).suspects(candidates_df)
        return self.finished(self.survivors(candidates_df), run_date).filter(in_period)

    def cut_after(self, raw_df: DataFrame, last_column: str) -> DataFrame:
        """Null out the raw fields after ``last_column`` so they are neither read nor shuffled.

        Ties are broken column by column, so later columns never affect the deduplicated values of
        earlier ones. Spark cannot infer this and would otherwise retain them all for the sort.
        """
        pruned_columns = self._fields[self._fields.index(last_column) + 1 :]
        return raw_df.withColumns(
            {
                name: lit(None).cast(self.raw_schema[name].dataType)
                for name in pruned_columns
            }
        )

    @cached_property
    def _fields(self) -> list[str]:
        return [name for name in self.raw_schema.names if name != "landed_at"]

    @cached_property
    def _survivor_order(self) -> list[Column]:
        return [self.preference, desc("landed_at"), *tiebreak_order(self._fields)]

    @cached_property
    def _curated_order(self) -> list[Column]:
        tiebreakers = tiebreak_order(f"{SOURCE_ROW}.{name}" for name in self._fields)
        return [
            self.curated_preference,
            desc(f"{SOURCE_ROW}.landed_at"),
            *tiebreakers,
            desc("etl_load_ts"),
        ]


def _profile_date_runs(
    df: DataFrame, keep: Materializer
) -> tuple[int, int, KeyBloomFilter | None]:
    """Count all rows and date-clustered unique-key rows in one scan, and build a Bloom filter of any clusters."""
    count_exprs = count("*").alias("total"), count_if("_single").alias("single")
    counts_df = keep(df.groupBy("_stretch", "_day").agg(*count_exprs))
    is_clustered = col("single") >= MIN_ROWS_TOGETHER
    total_count, clustered_count = counts_df.agg(
        F.sum("total"), F.sum(when(is_clustered, col("single")))
    ).first()
    return (
        total_count or 0,
        clustered_count or 0,
        (
            KeyBloomFilter(counts_df.filter(is_clustered).select("_stretch", "_day"))
            if clustered_count
            else None
        ),
    )
