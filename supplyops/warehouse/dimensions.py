"""The four dimension tables. Surrogate keys are hashes of natural keys, so they are stable across rebuilds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    date_format,
    dayofmonth,
    dayofweek,
    isnotnull,
    isnull,
    lit,
    md5,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from supplyops.config import CALENDAR_END, CALENDAR_START
from supplyops.functions.dates import to_date_key, utc_text
from supplyops.functions.keys import add_prefix, surrogate_key
from supplyops.functions.text import clean_upper
from supplyops.operators.dedup import keep_first, tiebreak_order
from supplyops.operators.joins import join_lookup, with_size_stats
from supplyops.operators.layout import coalesce_for_aggregation
from supplyops.operators.spines import day_spine
from supplyops.schemas import HOSPITAL_FIELDS, SUPPLIER_FIELDS


def date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, with one row per day. Weeks are ISO weeks, and ``day_of_week`` is 0 for Sunday."""
    day = col("full_date")
    return day_spine(spark, start_date, end_date, "full_date").select(
        to_date_key(day).alias("date_key"),
        day,
        year(day).cast("smallint").alias("year"),
        quarter(day).cast("smallint").alias("quarter"),
        month(day).cast("smallint").alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        weekofyear(day).cast("smallint").alias("week_of_year"),
        dayofmonth(day).cast("smallint").alias("day_of_month"),
        (dayofweek(day) - 1).cast("smallint").alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def hospital_dimension(
    facility_master: DataFrame, curated_shipments: DataFrame
) -> DataFrame:
    """Build the hospital dimension from the facility master.

    Shipment destinations missing from the master are added as active inferred members.
    """
    cleaned = facility_master.withColumn("_id", clean_upper("hospital_id"))
    master_hospitals = keep_first(
        cleaned, ["_id"], tiebreak_order(HOSPITAL_FIELDS.names)
    )
    destinations = (
        curated_shipments.filter(isnotnull("hospital_id"))
        .groupBy(col("hospital_id").alias("_id"))
        .agg(F.min(clean_upper("destination_country")).alias("country"))
    )
    inferred_hospitals = join_lookup(
        destinations, cleaned.select("_id"), "_id", "left_anti"
    ).withColumns({"hospital_name": col("country"), "is_active": lit(True)})
    return (
        master_hospitals.unionByName(inferred_hospitals, allowMissingColumns=True)
        .withColumns(
            {"hospital_key": surrogate_key(col("_id")), "hospital_id": col("_id")}
        )
        .select("hospital_key", *HOSPITAL_FIELDS.names)
    )


def counted_products(curated_inventory: DataFrame) -> DataFrame:
    """Return one row per product in the stock counts, with its name and category."""
    # ``min`` on strings forces a sort aggregate, so deduplicate each product's rows with a hash aggregate first.
    # The optimizer would remove a plain ``distinct`` as redundant.
    stock_counts = coalesce_for_aggregation(curated_inventory)
    distinct_products = (
        stock_counts.groupBy("product_id", "product_name", "category")
        .count()
        .filter("count > 0")
    )
    return distinct_products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.min("category").alias("category")
    )


def shipped_products(curated_shipments: DataFrame) -> DataFrame:
    """Return one row per shipped product name, with attributes aggregated from its shipments."""
    return (
        curated_shipments.filter(isnotnull("product_name"))
        .groupBy("product_name")
        .agg(
            F.min("product_group_raw").alias("category"),
            F.min("sub_classification").alias("subcategory"),
            F.min("unit_of_measure_per_pack").cast("string").alias("unit_of_measure"),
            bool_or("is_critical").alias("is_critical"),
            F.min("dosage_form").alias("dosage_form"),
            F.min("manufacturing_site").alias("manufacturer"),
        )
    )


def product_dimension(counted: DataFrame, shipped: DataFrame) -> DataFrame:
    """Enrich `counted_products` with `shipped_products` by name, and add products that appear only in shipments."""
    counted = with_size_stats(counted)
    shipped = with_size_stats(shipped)
    enriched = counted.join(shipped.drop("category"), "product_name", "left")
    shipped_only = shipped.join(
        counted.select("product_name").distinct(), "product_name", "left_anti"
    )
    products = enriched.unionByName(
        shipped_only.withColumn("product_id", add_prefix("prd-", md5("product_name")))
    )
    return products.select(
        surrogate_key(col("product_id")).alias("product_key"),
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "unit_of_measure",
        col("is_critical").eqNullSafe(True).alias("is_critical"),
        "dosage_form",
        "manufacturer",
    )


def supplier_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 supplier dimension. A version keeps its surrogate key when a later extract expires it."""
    return history.select(
        surrogate_key(col("supplier_id"), utc_text("valid_from")).alias("supplier_key"),
        *SUPPLIER_FIELDS.names,
        col("valid_from").alias("effective_start_dt"),
        col("valid_to").alias("effective_end_dt"),
        isnull("valid_to").alias("is_current"),
    )


def get_current_suppliers(dim_supplier: DataFrame) -> DataFrame:
    """Return the current version of every supplier, including inactive suppliers."""
    return dim_supplier.filter("is_current")


def deduplicate_products_by_name(products: DataFrame) -> DataFrame:
    """Keep the product with the lowest ID for each name, so that a join on name cannot fan out."""
    return keep_first(
        products.filter(isnotnull("product_name")),
        ["product_name"],
        [asc("product_id")],
    )
