"""Plain Parquet tables, readable by any tool, for outputs that a job overwrites."""

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from supplyops.functions.dates import Days, is_in_dates
from supplyops.operators.layout import COMPRESSION, gathered, is_large, laid_out
from supplyops.operators.spines import collect_distinct_days
from supplyops.session import run_concurrently
from supplyops.sources.files import Folder
from supplyops.sources.scratch import scratch_tables

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REWRITE_FLAG = "_rewriting"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing or its last write did not finish."""


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files that is readable only if its last write completed.

    A partitioned table needs an explicit ``schema``: inference would read the partition value 007 as the
    number 7, and fails on an empty table. Set ``sparse`` when each task of a large scan outputs only a few
    rows; they are then compacted to avoid writing many small files.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    sparse: bool = False

    def is_complete(self) -> bool:
        table_dir = Folder(self.spark, self.path)
        return table_dir.exists("_SUCCESS") and not table_dir.glob(f"{_REWRITE_FLAG}-*")

    def read(self, merge_schema: bool = False) -> DataFrame:
        """Read the table. Declared columns that are missing from a file are null.

        ``merge_schema`` also includes undeclared columns, at the cost of reading the footer of
        every file.
        """
        self._require_complete()
        schema = self._merged_schema() if merge_schema else self.schema
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def read_days(self, days: Days) -> DataFrame:
        """Read the given values of the leading partition column without listing any other partition."""
        self._require_complete()
        table_dir = Folder(self.spark, self.path)
        partition_paths = [
            f"{self.path}/{name}"
            for name in map(self._day_folder, days)
            if table_dir.exists(name)
        ]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def replace(self, df: DataFrame, preclustered_df: DataFrame | None = None) -> int:
        """Overwrite the table and return the number of rows written.

        ``preclustered_df`` adds rows that are already clustered by partition and are written without a shuffle.
        """
        # Count after the last shuffle so that a retried task cannot double count.
        observation = Observation()
        with self._arranged(df) as clustered_df:
            output_df = (
                clustered_df
                if preclustered_df is None
                else preclustered_df.unionByName(clustered_df)
            )
            self._overwrite(output_df.observe(observation, count("*").alias("rows")))
        return observation.get["rows"]

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        with self._arranged(df) as clustered_df:
            self._overwrite(clustered_df)
        return self.spark.read.schema(df.schema).parquet(self.path).select(*df.columns)

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Overwrite only the given values of the leading partition column with ``df``.

        ``df`` may be derived from this table. Partitions are swapped one at a time, so the table is
        marked incomplete until the last one is in place.
        """
        day_col = col(self.partition_by[0])
        existing_df = self.read_days(days)
        # Clustering already materializes a large input, so neither branch reads the files being overwritten.
        with scratch_tables(self.spark) as materialize, self._arranged(
            df if is_large(df) else materialize(df)
        ) as df:
            # Dynamic partition overwrite skips partitions that receive no rows, so the few days
            # with a newly empty partition are overwritten in full.
            emptied_partitions_df = existing_df.select(*self.partition_by).subtract(
                df.select(*self.partition_by)
            )
            full_overwrite_days = collect_distinct_days(emptied_partitions_df, day_col)
            writes = [
                partial(
                    self._overwrite,
                    df.filter(~is_in_dates(day_col, full_overwrite_days)),
                    "dynamic",
                )
            ]
            writes += [
                partial(self._overwrite_day, df, day) for day in full_overwrite_days
            ]
            rewrite_flag = Folder(self.spark, self.path).new_subfolder(_REWRITE_FLAG)
            run_concurrently(self.spark, writes)
            rewrite_flag.remove()

    def _require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteTableError(
                f"{self.path} is missing or half written; run the job that builds it"
            )

    def _day_folder(self, day: date | None) -> str:
        return f"{self.partition_by[0]}={day or NULL_PARTITION}"

    def _arranged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        if self.partition_by:
            return laid_out(df, self.partition_by)
        return gathered(df) if self.sparse else nullcontext(df)

    def _overwrite(self, df: DataFrame, overwrite_mode: str = "static") -> None:
        self._writer(df, overwrite_mode).partitionBy(*self.partition_by).parquet(
            self.path
        )

    def _overwrite_day(self, df: DataFrame, day: date | None) -> None:
        day_column, *subpartition_columns = self.partition_by
        day_df = df.filter(is_in_dates(col(day_column), [day])).drop(day_column)
        writer = self._writer(day_df.hint("rebalance", *subpartition_columns))
        writer.partitionBy(*subpartition_columns).parquet(
            f"{self.path}/{self._day_folder(day)}"
        )

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        return (
            df.write.mode("overwrite")
            .option("compression", COMPRESSION)
            .option("partitionOverwriteMode", overwrite_mode)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        )

    def _merged_schema(self) -> StructType:
        declared = self.schema or StructType()
        if Folder(self.spark, self.path).first_data_file() is None:
            return declared
        inferred = self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        return StructType(
            declared.fields
            + [field for field in inferred if field.name not in declared.names]
        )
