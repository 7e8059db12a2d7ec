"""Schema inference and schema drift detection for landed CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructField, StructType

from supplyops.functions.cases import map_values
from supplyops.operators.joins import join_lookup
from supplyops.sources.csv import DECIMAL_PATTERN, FILE_KEY, INTEGER_PATTERN, CsvFiles

# Ordered from narrowest to widest. Each type can hold all values of the preceding types.
_TYPES = ("int", "bigint", "double", "string")
MAX_COLUMNS = 10_000


def infer_columns(files: CsvFiles) -> DataFrame:
    """Return one row per entity and column name, with the narrowest type that fits every value.

    A column has drift if it is missing from any of the entity's files or its position varies. Fields
    are pre-aggregated to one row per file and position before the shuffle.
    """
    header_columns_df = (
        files.headers.select("*", posexplode("names").alias("position", "column_name"))
        .filter(
            "column_name != '' AND position + 1 = array_position(names, column_name)"
        )
        .drop("names")
    )
    value_stats_df = (
        files.records()
        .select(*FILE_KEY, posexplode_outer("fields").alias("position", "value"))
        .filter(isnotnull("value"))
        .groupBy(*FILE_KEY, "position")
        .agg(
            count("*").alias("values"),
            F.max(_type_index(col("value"))).alias("type_index"),
        )
    )
    column_stats_df = (
        header_columns_df.join(value_stats_df, [*FILE_KEY, "position"], "left")
        .groupBy("entity", "column_name")
        .agg(
            count("*").alias("file_count"),
            count_distinct("position").alias("position_count"),
            zeroifnull(F.sum("values")).alias("value_count"),
            map_values(F.max("type_index"), dict(enumerate(_TYPES)), "string").alias(
                "inferred_type"
            ),
        )
    )
    file_counts_df = files.headers.groupBy("entity").agg(
        count("*").alias("entity_files")
    )
    return (
        join_lookup(column_stats_df, file_counts_df, "entity")
        .withColumn(
            "has_drift", expr("file_count < entity_files OR position_count > 1")
        )
        .drop("entity_files")
    )


def read_inferred(files: CsvFiles) -> DataFrame:
    """Read files using an inferred schema: the union of all header columns, sorted by name."""
    widest_type = max_by(
        "inferred_type", array_position(lit(list(_TYPES)), col("inferred_type"))
    )
    columns = (
        infer_columns(files)
        .groupBy("column_name")
        .agg(widest_type)
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"the files have more than {MAX_COLUMNS} different columns; do they all have a header?"
        )
    return files.by_header(
        StructType(
            [
                StructField(name, DataType.fromDDL(dtype))
                for name, dtype in sorted(columns)
            ]
        )
    )


def _type_index(value: Column) -> Column:
    is_integer = value.rlike(INTEGER_PATTERN)
    return (
        when(~value.rlike(DECIMAL_PATTERN), _TYPES.index("string"))
        .when(~is_integer | value.try_cast("bigint").isNull(), _TYPES.index("double"))
        .when(
            value.try_cast("bigint").between(-(2**31), 2**31 - 1), _TYPES.index("int")
        )
        .otherwise(_TYPES.index("bigint"))
    )
