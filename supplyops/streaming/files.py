"""Streaming data quality metrics per landed CSV file, used to identify bad files."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from supplyops.curation.feed import Feed
from supplyops.curation.feeds import FEEDS, FEEDS_BY_NAME
from supplyops.functions.dates import utc_date
from supplyops.functions.numbers import percent
from supplyops.operators.joins import merge_aggregates
from supplyops.schemas import RAW_SCHEMAS
from supplyops.sources.csv import FILE_KEY, LandedLines, read_file_lines
from supplyops.sources.raw import bind_fields
from supplyops.sources.scratch import scratch_tables
from supplyops.sources.versioned import VersionedTable
from supplyops.streaming.landing import (
    Landing,
    batch_load_id,
    collect_batch_paths,
    with_trigger,
)


class FileMonitor:
    """Appends each file's `file_report` to a history table under ``root``. Replayed batches are skipped."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._history = VersionedTable(spark, f"{root}/history", tuple(FILE_KEY))

    def watch_folders(
        self, sources: Sequence[Landing], interval: str | None = None
    ) -> StreamingQuery:
        """Monitor landing directories of CSV files with headers. See `with_trigger` for ``interval``."""

        def read_lines(listing_df: DataFrame) -> DataFrame:
            paths = {
                name: collect_batch_paths(listing_df.filter(col("entity") == name))
                for name in FEEDS_BY_NAME
            }
            return reduce(
                DataFrame.unionByName,
                (read_file_lines(self._spark, paths[name], name) for name in paths),
            )

        listings = (
            source.stream(self._spark).withColumn("entity", lit(source.feed.name))
            for source in sources
        )
        return self._start(
            reduce(DataFrame.unionByName, listings), read_lines, interval
        )

    def watch_lines(
        self, path: str, files_per_batch: int = 1000, interval: str | None = None
    ) -> StreamingQuery:
        """Monitor a directory of ``landing_lines`` Parquet files, each of which contains complete CSV files."""
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        return self._start(
            reader.schema(RAW_SCHEMAS["landing_lines"]).parquet(path),
            lambda df: df,
            interval,
        )

    def read(self) -> DataFrame:
        return self._history.read()

    def _start(
        self,
        df: DataFrame,
        to_lines: Callable[[DataFrame], DataFrame],
        interval: str | None,
    ) -> StreamingQuery:
        writer = df.writeStream.option("checkpointLocation", f"{self._root}/checkpoint")
        return with_trigger(
            writer.foreachBatch(partial(self._on_batch, to_lines)), interval
        ).start()

    def _on_batch(
        self,
        to_lines: Callable[[DataFrame], DataFrame],
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        load_id = batch_load_id(self._spark, batch_id)
        if not self._history.has_loaded(load_id):
            with scratch_tables(self._spark) as materialize:
                self._history.append(
                    file_report(materialize(to_lines(batch_df)), materialize), load_id
                )


def file_report(
    lines_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the total, ragged and rejected row counts and the pass rate for each file of the three feeds.

    A row is ragged if its fields do not match the file's header. ``lines_df`` has the ``landing_lines``
    schema, and ``materialize`` stores the file headers.
    """
    files = LandedLines(
        lines_df.filter(col("entity").isin(*FEEDS_BY_NAME)), materialize
    )

    def get_rejects(feed: Feed) -> DataFrame:
        rejected_df = feed.rejected(
            bind_fields(files.of_entity(feed.name), feed.raw_name)
        )
        return rejected_df.select(
            lit(feed.name).alias("entity"), "file_name", lit(1).alias("rejected_count")
        )

    counts = files.shapes().select(
        *FILE_KEY, lit(1).alias("raw_count"), expr("int(is_ragged) AS ragged_count")
    )
    file_dates = files.lines.groupBy(FILE_KEY).agg(
        utc_date(F.max("landed_at")).alias("landing_date")
    )
    report = file_dates.join(
        merge_aggregates(FILE_KEY, counts, *map(get_rejects, FEEDS)), FILE_KEY, "left"
    ).fillna(0)
    return report.withColumn(
        "pass_rate", percent(expr("raw_count - rejected_count"), col("raw_count"))
    )
