"""Streaming curation of a feed.

Each micro-batch is deduplicated by key and appended to the curated table, along with each row's raw source.
Readers deduplicate across batches with the nightly job's rules, so late data is kept and no watermark is needed.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from supplyops.curation.feed import SOURCE_ROW, Feed
from supplyops.operators.layout import enable_concurrent_writers
from supplyops.operators.spines import collect_distinct_days
from supplyops.schemas import STRING, schema_of
from supplyops.session import run_concurrently
from supplyops.sources.journal import Journal
from supplyops.sources.scratch import scratch_tables
from supplyops.sources.tables import ParquetTable
from supplyops.sources.versioned import VersionedTable
from supplyops.streaming.landing import Landing, batch_load_id, with_trigger
from supplyops.streaming.views import ChangeSet, LiveView


def curated_journal(spark: SparkSession, feed: Feed, root: str) -> Journal:
    return Journal(
        VersionedTable(spark, f"{root}/curated", (feed.key,), feed.date_column),
        feed.curated_survivors,
    )


class CurationStream:
    """Quarantines rejected rows and upserts the rest of each micro-batch under ``root``, then refreshes the views.

    Every step is atomic and records its batch ID, so a batch that is replayed after a restart
    runs only its unfinished steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Landing,
        root: str,
        run_date: date,
        views: Sequence[LiveView] = (),
    ):
        self._spark = spark
        self._landing = source
        self._feed = source.feed
        self._root = root
        self._run_date = run_date
        self._views = views
        self._curated = curated_journal(spark, self._feed, root)
        self._entries = self._curated.entries

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Refresh any new or stale views, then start the stream. See `with_trigger` for ``interval``."""
        if self._entries.is_complete():
            self._update_views()
        writer = self._landing.stream(self._spark).writeStream.option(
            "checkpointLocation", f"{self._root}/checkpoint"
        )
        return with_trigger(writer.foreachBatch(self._on_batch), interval).start()

    def catch_up(self) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start().awaitTermination()

    def curated(self) -> DataFrame:
        return self._curated.read().drop(SOURCE_ROW)

    def quarantined(self) -> DataFrame:
        schema = schema_of(self._feed.raw_schema, quarantine_reason=STRING)
        return self._spark.read.schema(schema).parquet(
            f"{self._root}/quarantine", recursiveFileLookup=True
        )

    def apply(self, raw_df: DataFrame, load_id: str) -> None:
        """Process one batch of raw rows."""
        run_concurrently(
            self._spark,
            (
                partial(step, raw_df, load_id)
                for step in (self._quarantine, self._append)
            ),
        )
        self._update_views()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Avoid sorting by month, which buffers all of a task's wide rows. Only the stream's cloned session is affected.
        enable_concurrent_writers(batch_df.sparkSession)
        self.apply(self._landing.rows(batch_df), batch_load_id(self._spark, batch_id))

    def _quarantine(self, raw_df: DataFrame, load_id: str) -> None:
        quarantine_table = ParquetTable(
            self._spark, f"{self._root}/quarantine/load_id={load_id}", sparse=True
        )
        quarantine_table.replace(self._feed.rejected(raw_df))

    def _append(self, raw_df: DataFrame, load_id: str) -> None:
        if not self._entries.has_loaded(load_id):
            self._entries.append(
                self._feed.curate(raw_df, self._run_date, self._feed.raw_schema.names),
                load_id,
            )

    def _update_views(self) -> None:
        with scratch_tables(self._spark) as materialize:
            get_last_change = cache(partial(self._last_change, materialize))
            for view in self._views:
                view.follow(self._curated, get_last_change)

    def _last_change(self, materialize: Callable[[DataFrame], DataFrame]) -> ChangeSet:
        """Return the before and after images of the keys in the last batch.

        Only views need this lookup. None of them reads the raw source row, so it is dropped.
        """
        loaded = self._entries.last_loaded()
        key_day = self._feed.key_day
        days = (
            None
            if key_day is None
            else {
                None,
                *collect_distinct_days(loaded.select(f"{SOURCE_ROW}.*"), key_day),
            }
        )
        before = materialize(
            self._curated.resolve(self._entries.rivals_of_last_load(days))
        )
        after = self._curated.resolve(before.unionByName(loaded))
        return ChangeSet(before.drop(SOURCE_ROW), materialize(after.drop(SOURCE_ROW)))
