"""Streaming source for a feed's landing directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from supplyops.curation.feed import Feed
from supplyops.sources.raw import read_csv_input


@dataclass(frozen=True)
class Landing:
    """A source of Parquet files or CSV files with headers. The checkpoint ensures each file is ingested once."""

    feed: Feed
    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a stream of rows (Parquet) or file paths (CSV). `rows` converts a batch of either to raw rows."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        if self.file_format == "parquet":
            return reader.schema(self.feed.raw_schema).parquet(self.path)
        # Mapping CSV fields to columns requires each file's header, so stream the paths and read the files per batch.
        binary_file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            reader.format("binaryFile")
            .schema(binary_file_schema)
            .load(self.path)
            .select("path")
        )

    def rows(self, batch_df: DataFrame) -> DataFrame:
        if self.file_format == "parquet":
            return batch_df
        return read_csv_input(
            batch_df.sparkSession, collect_batch_paths(batch_df), self.feed.raw_name
        )


def collect_batch_paths(batch_df: DataFrame) -> list[str]:
    """Collect a CSV batch's paths (at most ``files_per_batch``), escaped because Spark treats paths as globs."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch_df.collect()]


def batch_load_id(spark: SparkSession, batch_id: int) -> str:
    """Return a load ID that is stable across replays of the batch. Must be called inside ``foreachBatch``."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger at an ``interval`` such as "5 minutes", or if it is None, process all available data and stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
