"""Date and label spines for reports that must show a day, month or label even if it has no data."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_add, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def day_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(date_col)
    )


def month_spine(
    spark: SparkSession, start_date: date, num_months: int, date_col: str
) -> DataFrame:
    """Return one row for each of ``num_months`` consecutive months, starting on ``start_date``."""
    offsets = spark.range(0, num_months, numPartitions=1)
    return offsets.select(
        add_months(lit(start_date), col("id").cast("int")).alias(date_col)
    )


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> list[date | None]:
    """Collect the distinct values of a date column. The result is small, with at most one value per calendar day."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a short list of labels or settings, using Arrow so no Python workers are needed."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
