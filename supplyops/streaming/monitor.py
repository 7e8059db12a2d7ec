"""Streaming data quality metrics: row count, rejected count and pass rate per feed and landing date."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from supplyops.functions.dates import utc_date
from supplyops.functions.numbers import percent
from supplyops.sources.versioned import VersionedTable
from supplyops.streaming.landing import Landing, with_trigger

_STATE_PARTITIONS = 4


class FeedMonitor:
    """A single streaming aggregation over the Parquet landing sources of all feeds, stored under ``root``.

    The state is one row per feed and day, which is small enough to retain indefinitely. There is
    therefore no watermark, and late data is always counted.
    """

    def __init__(self, spark: SparkSession, sources: Sequence[Landing], root: str):
        if any(source.file_format != "parquet" for source in sources):
            raise ValueError(
                "the feed monitor reads Parquet landings; `FileMonitor` watches CSV files"
            )
        # Spark keeps one state store per shuffle partition, so use a separate session with few partitions.
        self._spark = spark.newSession()
        self._spark.conf.set("spark.sql.shuffle.partitions", _STATE_PARTITIONS)
        self._landings = sources
        self._root = root
        self._history = VersionedTable(
            spark, f"{root}/history", ("entity", "landing_date")
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the stream. See `with_trigger` for ``interval``."""
        grouped = reduce(
            DataFrame.unionByName, map(self._verdicts, self._landings)
        ).groupBy(*self._history.key)
        metrics_df = grouped.agg(
            count("*").alias("raw_count"),
            count_if(~col("accepted")).alias("rejected_count"),
            percent(count_if("accepted"), count("*")).alias("pass_rate"),
            F.max("landed_at").alias("last_landed_at"),
        )
        writer = metrics_df.writeStream.outputMode("complete").option(
            "checkpointLocation", f"{self._root}/checkpoint"
        )
        return with_trigger(
            writer.foreachBatch(lambda batch_df, _: self._history.replace(batch_df)),
            interval,
        ).start()

    def catch_up(self) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start().awaitTermination()

    def read(self) -> DataFrame:
        return self._history.read()

    def _verdicts(self, source: Landing) -> DataFrame:
        return source.stream(self._spark).select(
            lit(source.feed.name).alias("entity"),
            utc_date("landed_at").alias("landing_date"),
            source.feed.is_accepted.alias("accepted"),
            "landed_at",
        )
