"""Precomputes the executive page for every setting of its month and region slicers.

Rows are pre-aggregated by month and region, and only the aggregates are exploded into their four matching
settings: both slicers set, either one, or neither. A setting is a struct, so joins on it are null-safe.
"""

from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lead,
    lit,
    octet_length,
    sequence,
    struct,
    substr,
    zeroifnull,
)

from supplyops.config import TIERS
from supplyops.functions.dates import month_start
from supplyops.functions.numbers import percent
from supplyops.kpis import measures
from supplyops.kpis.measures import STOCK_KEY
from supplyops.kpis.tables import SUPPLIER_KPIS
from supplyops.operators.joins import join_lookup, merge_aggregates
from supplyops.sources.scratch import materialize

_SLICER_COLUMNS = ["month_start", "hospital_region"]


def build_visuals(
    inventory: DataFrame,
    shipments: DataFrame,
    curated_shipments: DataFrame,
    dim_hospital: DataFrame,
    run_date: date,
    trend_months: int,
) -> DataFrame:
    """Return ``amount`` and ``pct`` per ``visual``, ``item`` and slicer setting with staged inventory or deliveries."""
    regions = dim_hospital.filter("is_active").select("hospital_id", "hospital_region")

    def add_slicer_cols(df: DataFrame, date_col: str) -> DataFrame:
        return join_lookup(df, regions, "hospital_id").withColumn(
            "month_start", month_start(date_col)
        )

    stock_counts = (
        add_slicer_cols(inventory, "record_date")
        .groupBy(_SLICER_COLUMNS)
        .agg(*measures.stock_counts())
    )
    delivery_counts = (
        add_slicer_cols(measures.filter_delivered(shipments), "ship_date")
        .groupBy(_SLICER_COLUMNS)
        .agg(*measures.delivery_counts())
    )
    totals = materialize(
        merge_aggregates(
            ["setting"],
            _explode_slicer_settings(stock_counts),
            _explode_slicer_settings(delivery_counts),
        )
    )
    supplier_totals = SUPPLIER_KPIS.totals(
        add_slicer_cols(curated_shipments, "ship_date"), _SLICER_COLUMNS
    )
    visuals = [
        *_build_trends(totals, run_date, trend_months),
        _compute_category_values(
            add_slicer_cols(
                _get_month_end_positions(inventory, run_date), "record_date"
            )
        ),
        _compute_tier_shares(
            merge_aggregates(
                ["setting", *SUPPLIER_KPIS.keys],
                _explode_slicer_settings(supplier_totals),
            ),
            totals,
            run_date,
        ),
    ]
    return reduce(DataFrame.unionByName, visuals)


def _slicer_setting(month: Column | None, region: Column | None) -> Column:
    return struct(
        lit(month is None).alias("all_months"),
        lit(region is None).alias("all_regions"),
        lit(month).cast("date").alias("month_start"),
        lit(region).cast("string").alias("hospital_region"),
    )


def _explode_slicer_settings(df: DataFrame) -> DataFrame:
    combinations = product(*([col(slicer), None] for slicer in _SLICER_COLUMNS))
    return df.withColumn(
        "setting", explode(array(*(_slicer_setting(*combo) for combo in combinations)))
    ).drop(*_SLICER_COLUMNS)


def _build_trends(
    totals: DataFrame, run_date: date, num_months: int
) -> list[DataFrame]:
    """Build fill rate and SLA trends per setting by joining each trend month to its totals for the same region."""
    offsets = totals.select(
        "setting", explode(sequence(lit(1 - num_months), lit(0))).alias("step")
    )
    trend_month = add_months(
        coalesce("setting.month_start", lit(run_date.replace(day=1))), "step"
    )
    join_key = (
        col("setting")
        .withField("all_months", lit(False))
        .withField("month_start", trend_month)
    )
    spine_df = offsets.withColumn("point", join_key)
    trend_df = spine_df.join(
        totals.withColumnRenamed("setting", "point"), "point", "left"
    ).fillna(0)
    return [
        _to_visual_rows(
            "FILL_TREND",
            trend_df,
            "point.month_start",
            "total_skus",
            measures.fill_rate(),
        ),
        _to_visual_rows(
            "SLA_TREND",
            trend_df,
            "point.month_start",
            "delivered_count",
            measures.sla_rate(),
        ),
    ]


def _get_month_end_positions(inventory: DataFrame, run_date: date) -> DataFrame:
    """Return the latest record per product, hospital and month. ``is_current`` is true if no later month has one."""
    # IDs in a window partition share the same product and hospital prefix, so sorting by the suffix is enough.
    id_suffix = substr(
        col("inventory_id").cast("binary"), octet_length(concat(*STOCK_KEY)) + 3
    )
    next_record_date = lead("record_date").over(
        Window.partitionBy(*STOCK_KEY).orderBy("record_date", id_suffix)
    )
    history_df = inventory.filter(col("record_date") <= run_date).withColumn(
        "next_day", next_record_date
    )
    month_end_df = history_df.filter(
        ~month_start("next_day").eqNullSafe(month_start("record_date"))
    )
    return month_end_df.withColumn("is_current", isnull("next_day"))


def _compute_category_values(positions: DataFrame) -> DataFrame:
    totals = positions.groupBy(*_SLICER_COLUMNS, "category", "is_current").agg(
        F.sum("inventory_value").alias("value")
    )
    exploded_df = _explode_slicer_settings(totals).filter(
        "is_current OR NOT setting.all_months"
    )
    category_totals = exploded_df.groupBy("setting", "category").agg(
        zeroifnull(F.sum("value")).alias("value")
    )
    return _to_visual_rows(
        "CATEGORY_VALUE",
        category_totals,
        "category",
        "value",
        _percent_of_total("value"),
    )


def _compute_tier_shares(
    supplier_totals: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    keys = ["setting", "reliability_tier"]
    counts = (
        SUPPLIER_KPIS.published(supplier_totals, run_date, "setting")
        .groupBy(keys)
        .count()
    )
    tiers = (
        settings.select("setting", explode(lit(list(TIERS))).alias(keys[1]))
        .join(counts, keys, "left")
        .fillna(0)
    )
    return _to_visual_rows(
        "SUPPLIER_TIERS", tiers, "reliability_tier", "count", _percent_of_total("count")
    )


def _percent_of_total(amount_col: str) -> Column:
    return percent(
        col(amount_col), F.sum(amount_col).over(Window.partitionBy("setting"))
    )


def _to_visual_rows(
    visual_name: str, df: DataFrame, item_col: str, amount_col: str, pct: Column
) -> DataFrame:
    label_cols = lit(visual_name).alias("visual"), col(item_col).cast("string").alias(
        "item"
    )
    return df.select(
        "setting.*",
        *label_cols,
        col(amount_col).cast("double").alias("amount"),
        pct.alias("pct")
    )
