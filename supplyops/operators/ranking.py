"""Global ranking and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from supplyops.operators.joins import join_lookup, with_size_stats
from supplyops.operators.layout import fits_broadcast
from supplyops.sources.scratch import materialize


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, as ``rank_col``.

    A table small enough to broadcast is sorted in a single task. A larger one is range-partitioned, and
    each partition is numbered separately and offset by the row count of the preceding partitions.
    """
    df = with_size_stats(df)
    if fits_broadcast(df):
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) + col("_offset")
    return join_lookup(partitioned, offsets, "_range").select(
        *df.columns, row_number.cast("int").alias(rank_col)
    )
