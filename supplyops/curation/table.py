"""A feed's curated table, partitioned by business date and one categorical column."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from supplyops.curation.feed import SOURCE_ROW, Feed
from supplyops.functions.dates import Days, is_in_dates
from supplyops.functions.keys import rows_digest
from supplyops.operators.repeats import KeyBloomFilter
from supplyops.schemas import LOAD_AUDIT_FIELDS, STRING, schema_of
from supplyops.session import run_concurrently
from supplyops.sources.tables import NULL_PARTITION, ParquetTable

# Some values, such as empty or very long strings, are not valid in a partition directory name. Those rows go to
# a fallback partition, separate from the null partition, and the original value is preserved in a column.
UNFILED_PARTITION = "__UNFILED__"
_UNFILED_LABEL = "unfiled_label"
_MAX_FOLDER_BYTES = 255
# Characters that Spark percent-encodes as three bytes in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\\[\]^{]"""


@dataclass(frozen=True)
class CuratedTable:
    """Stores curated rows so that they read back exactly as written."""

    spark: SparkSession
    path: str
    feed: Feed

    @cached_property
    def schema(self) -> StructType:
        lineage = StructType(
            [self.feed.raw_schema[name] for name in self.feed.traced_columns]
        )
        return schema_of(
            self.feed.schema,
            LOAD_AUDIT_FIELDS,
            **({SOURCE_ROW: lineage} if lineage else {}),
        )

    @cached_property
    def files(self) -> ParquetTable:
        storage_schema = schema_of(self.schema, **{_UNFILED_LABEL: STRING})
        return ParquetTable(
            self.spark, self.path, storage_schema, self.feed.partition_by
        )

    def is_complete(self) -> bool:
        return self.files.is_complete()

    def read(self, merge_schema: bool = False) -> DataFrame:
        """Read the table. Schemas may differ between files; see `ParquetTable.read`."""
        return self._unfiled(self.files.read(merge_schema))

    def read_days(self, days: Days) -> DataFrame:
        return self._unfiled(self.files.read_days(days))

    def replace(self, df: DataFrame, extra_df: DataFrame | None = None) -> int:
        return self.files.replace(
            self._filed(df), None if extra_df is None else self._filed(extra_df)
        )

    def replace_days(self, df: DataFrame, days: Days) -> None:
        self.files.replace_days(self._filed(df), days)

    def sync(self, df: DataFrame, key_filter: KeyBloomFilter | None = None) -> int:
        """Like `replace`, but overwrite only changed date partitions. The rest keep their files and load timestamps.

        With ``key_filter``, replace only the stored rows whose key matches the Bloom filter, false positives included.
        """
        if key_filter is None and not self.is_complete():
            return self.replace(df)
        stored_df = self.read()
        target_df = key_filter.suspects(stored_df) if key_filter else stored_df
        incoming, stored = run_concurrently(
            self.spark, [partial(self._day_digests, side) for side in (df, target_df)]
        )
        retained_count = (
            stored_df.count() - sum(stats.rows for stats in stored.values())
            if key_filter
            else 0
        )
        if changed := [
            day
            for day in incoming.keys() | stored.keys()
            if incoming.get(day) != stored.get(day)
        ]:
            df = df.filter(is_in_dates(col(self.feed.date_column), changed))
            self.replace_days(
                (
                    key_filter.split(self.read_days(changed))[0].unionByName(df)
                    if key_filter
                    else df
                ),
                changed,
            )
        return retained_count + sum(stats.rows for stats in incoming.values())

    def _day_digests(self, df: DataFrame) -> dict[date | None, Row]:
        lineage_cols = (f"{SOURCE_ROW}.{name}" for name in self.feed.traced_columns)
        digest = rows_digest(*self.feed.schema.names, *lineage_cols).alias("digest")
        daily_stats = df.groupBy(self.feed.date_column).agg(
            count("*").alias("rows"), digest
        )
        return {row[0]: row for row in daily_stats.collect()}

    def _filed(self, df: DataFrame) -> DataFrame:
        col_name = self.feed.partition_by[1]
        value = col(col_name)
        dir_name_bytes = (
            len(col_name)
            + 1
            + octet_length(value)
            + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
        )
        is_invalid = (
            (dir_name_bytes > _MAX_FOLDER_BYTES)
            | value.contains("\0")
            | value.isin("", NULL_PARTITION)
        )
        partition_value = when(is_invalid, UNFILED_PARTITION).otherwise(value)
        return df.withColumns(
            {col_name: partition_value, _UNFILED_LABEL: when(is_invalid, value)}
        )

    def _unfiled(self, df: DataFrame) -> DataFrame:
        col_name = self.feed.partition_by[1]
        extra_cols = [
            column for column in df.columns if column not in self.files.schema.names
        ]
        return df.withColumn(col_name, coalesce(_UNFILED_LABEL, col_name)).select(
            *self.schema.names, *extra_cols
        )
