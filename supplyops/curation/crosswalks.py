"""Crosswalk tables that map raw names to derived ids.

The feeds have no supplier or hospital ids, so curation derives them from names. These tables show
where one entity maps to several ids, or several entities collide on one id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, zeroifnull

from supplyops.config import PROCUREMENT_DEFAULTS
from supplyops.functions.cases import with_defaults
from supplyops.functions.keys import hospital_id_of, supplier_id_of
from supplyops.functions.text import clean_upper
from supplyops.operators.joins import join_lookup, with_size_stats


def build_supplier_crosswalk(
    shipments_raw: DataFrame, procurement_raw: DataFrame
) -> DataFrame:
    """Return one row per feed and raw vendor or department name, with its supplier id and ambiguity counts."""
    vendors_df = shipments_raw.filter(isnotnull("vendor"))
    name_counts_df = _count_values_by_feed(
        vendors_df, "vendor", procurement_raw, "department_name", "source_name"
    )
    names_df = name_counts_df.select(
        "feed",
        "source_name",
        supplier_id_of(col("source_name")).alias("supplier_id"),
        clean_upper("source_name").alias("supplier_name"),
        "row_count",
    )
    pairs_df = names_df.select("supplier_id", "supplier_name").distinct()
    ids_per_name_df = pairs_df.groupBy("supplier_name").agg(
        count("*").alias("ids_for_name")
    )
    names_per_id_df = pairs_df.groupBy("supplier_id").agg(
        count("*").alias("names_for_id")
    )
    crosswalk_df = join_lookup(
        join_lookup(names_df, ids_per_name_df, "supplier_name"),
        names_per_id_df,
        "supplier_id",
    )
    return crosswalk_df.select(*names_df.columns, "ids_for_name", "names_for_id")


def build_hospital_crosswalk(
    shipments_raw: DataFrame, procurement_raw: DataFrame, hospitals_df: DataFrame
) -> DataFrame:
    """Return one row per feed and raw place name, with its hospital id, collision count and master data match flag."""
    place_counts_df = _count_values_by_feed(
        shipments_raw, "country", procurement_raw, "customer_state", "place"
    )
    places_df = place_counts_df.withColumn("hospital_id", hospital_id_of(col("place")))
    collisions_df = places_df.groupBy("feed", "hospital_id").agg(
        count_distinct(clean_upper("place")).alias("places_for_id")
    )
    master_ids_df = hospitals_df.select(
        clean_upper("hospital_id").alias("hospital_id"), lit(True).alias("listed")
    )
    crosswalk_df = join_lookup(
        join_lookup(places_df, collisions_df, ["feed", "hospital_id"]),
        master_ids_df.distinct(),
        "hospital_id",
    )
    return crosswalk_df.select(
        "feed",
        "place",
        "hospital_id",
        "row_count",
        zeroifnull("places_for_id").alias("places_for_id"),
        isnotnull("listed").alias("is_listed"),
    )


def _count_values_by_feed(
    shipments_df: DataFrame,
    shipment_column: str,
    procurement_df: DataFrame,
    procurement_column: str,
    output_column: str,
) -> DataFrame:
    """Count the rows for each distinct column value in each feed."""

    def count_values(feed_name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.groupBy(lit(feed_name).alias("feed"), value.alias(output_column)).agg(
            count("*").alias("row_count")
        )

    procurement_counts_df = count_values(
        "procurement",
        procurement_df,
        with_defaults(PROCUREMENT_DEFAULTS)[procurement_column],
    )
    return with_size_stats(
        count_values("shipments", shipments_df, col(shipment_column)).unionByName(
            procurement_counts_df
        )
    )
