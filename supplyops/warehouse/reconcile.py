"""Warehouse reconciliation checks for orphan keys and incremental load discrepancies."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    substring_index,
)

from supplyops.functions.cases import first_match

# Fact name -> (business date column, staged column used as the product join key).
_FACT_LOOKUP_COLUMNS = {
    "fact_inventory": ("record_date", "product_id"),
    "fact_shipments": ("ship_date", "product_name"),
    "fact_procurement": ("order_date", "product_name"),
}


def find_orphan_keys(
    staged_by_fact: dict[str, DataFrame],
    dim_hospital: DataFrame,
    supplier_keys: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Return the hospital, supplier and product natural keys that resolve to a null surrogate key in a fact.

    ``staged_by_fact`` maps fact names to their staged DataFrames. Each is scanned once and aggregated
    by natural key before any join.
    """
    fact_keys_df = reduce(
        DataFrame.unionByName,
        (
            _aggregate_natural_keys(fact_name, df)
            for fact_name, df in staged_by_fact.items()
        ),
    )
    hospitals_df = dim_hospital.unpivot(
        "is_active", "hospital_id", "lookup", "natural_key"
    )
    suppliers_df = supplier_keys.unpivot([], "supplier_id", "lookup", "natural_key")
    products_df = dim_product.unpivot(
        [], ["product_id", "product_name"], "lookup", "natural_key"
    ).distinct()
    dim_keys_df = hospitals_df.select(
        "lookup", "natural_key", col("is_active").eqNullSafe(True).alias("usable")
    )
    dim_keys_df = dim_keys_df.unionByName(
        suppliers_df.unionByName(products_df).withColumn("usable", lit(True))
    )
    return (
        fact_keys_df.join(dim_keys_df, ["lookup", "natural_key"], "left")
        .filter("usable IS NOT TRUE")
        .select(
            "fact_name",
            concat(lit("dim_"), substring_index("lookup", "_", 1)).alias(
                "dimension_name"
            ),
            "natural_key",
            first_match({"UNKNOWN": isnull("usable")}, "INACTIVE").alias("reason"),
            "row_count",
            "first_date",
            "last_date",
        )
    )


def _aggregate_natural_keys(fact_name: str, staged_df: DataFrame) -> DataFrame:
    date_col, product_col = _FACT_LOOKUP_COLUMNS[fact_name]
    return (
        staged_df.unpivot(
            date_col,
            ["hospital_id", "supplier_id", product_col],
            "lookup",
            "natural_key",
        )
        .filter(isnotnull("natural_key"))
        .groupBy(lit(fact_name).alias("fact_name"), "lookup", "natural_key")
        .agg(
            count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )


def find_load_discrepancies(
    loaded_df: DataFrame,
    rebuilt_df: DataFrame,
    key_col: str,
    date_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys that differ between an incrementally loaded table and a full rebuild.

    A key is MISSING if it is only in the rebuild, SURPLUS if it is only in the loaded table, or STALE if
    the tables have different sets of ``compare_cols`` values for it. Each key has few rows, so both
    aggregations share a single shuffle on the key.
    """

    def tag_source(df: DataFrame, is_rebuilt: bool) -> DataFrame:
        return df.select(
            key_col,
            *compare_cols,
            col(date_col).alias("_day"),
            lit(is_rebuilt).alias("_rebuilt")
        )

    comparison_df = (
        tag_source(loaded_df, False)
        .unionByName(tag_source(rebuilt_df, True))
        .repartition(key_col)
        .groupBy(key_col, *compare_cols)
        .agg(
            expr("bool_or(NOT _rebuilt) AS in_loaded"),
            expr("bool_or(_rebuilt) AS in_rebuilt"),
            expr("max(_day) FILTER (WHERE _rebuilt) AS rebuilt_day"),
            expr("max(_day) AS any_day"),
        )
    )
    gap_conditions = {
        "MISSING": ~bool_or("in_loaded"),
        "SURPLUS": ~bool_or("in_rebuilt"),
        "STALE": bool_or(col("in_loaded") != col("in_rebuilt")),
    }
    return (
        comparison_df.groupBy(col(key_col).alias("record_id"))
        .agg(
            first_match(gap_conditions).alias("gap_type"),
            coalesce(F.max("rebuilt_day"), F.max("any_day")).alias("business_date"),
        )
        .filter(isnotnull("gap_type"))
    )
