"""Build the dashboards for all viewers in a single query.

A viewer has access to one hospital or to all of them, so each panel is computed once per audience
(a hospital or the whole network). Viewers are joined to the computed panels, never to the fact tables.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from supplyops.catalog import Catalog
from supplyops.curation.feeds import INVENTORY
from supplyops.dashboards.inventory import (
    ALERT_COLUMNS,
    TOP_PRODUCTS,
    build_fill_rate_matrix,
    get_shortage_alerts,
)
from supplyops.kpis import measures
from supplyops.operators.joins import join_lookup, with_size_stats
from supplyops.sources.scratch import materialize
from supplyops.warehouse.facts import with_surrogate_keys

_NETWORK_AUDIENCE = "ALL"


def build_panels(
    catalog: Catalog, viewer_access: DataFrame, trend_start: date
) -> DataFrame:
    """Return each panel's rows, as ``item`` and ``measure``, for every viewer from `security.resolve_viewer_access`."""
    hospital_keys = with_size_stats(catalog.hospital_keys)
    inventory = catalog.stg_inventory
    positions = materialize(
        catalog.positions.select(*ALERT_COLUMNS, "is_critical_shortage")
    )

    def explode_by_audience(df: DataFrame) -> DataFrame:
        """Emit each row once for the network audience and once for its hospital, if it has a hospital key."""
        keyed = (
            df
            if "hospital_key" in df.columns
            else with_surrogate_keys(df, hospital_keys)
        )
        return keyed.withColumn(
            "audience",
            explode(array_compact(array(lit(_NETWORK_AUDIENCE), "hospital_key"))),
        )

    product_groups = explode_by_audience(positions).groupBy("audience", "product_id")
    urgency = product_groups.agg(F.sum("restock_urgency_score").alias("total"))
    rank = row_number().over(
        Window.partitionBy("audience").orderBy(desc("total"), "product_id")
    )
    most_urgent = urgency.withColumn("rank", rank).filter(col("rank") <= TOP_PRODUCTS)
    recent_inventory = explode_by_audience(
        catalog.by_hospital(INVENTORY, trend_start, catalog.run_date)
    )
    daily_counts = recent_inventory.groupBy("audience", "record_date").agg(
        *measures.stock_counts()
    )
    deliveries = explode_by_audience(
        measures.filter_delivered(catalog.journeys_by_hospital)
    )
    carrier_counts = deliveries.groupBy("audience", "carrier").agg(
        *measures.delivery_counts()
    )
    summary = catalog.operational_summary.join(hospital_keys, "hospital_key", "left")
    panels = [
        _to_panel_rows(
            "critical_shortage_alerts",
            explode_by_audience(get_shortage_alerts(positions)),
            "product_id",
            "quantity_on_hand",
        ),
        _to_panel_rows(
            "stock_matrix",
            explode_by_audience(build_fill_rate_matrix(inventory)),
            "category",
            measures.fill_rate(),
        ),
        _to_panel_rows("top_restock_urgency", most_urgent, "product_id", "total"),
        _to_panel_rows(
            "daily_fill_rate_trend", daily_counts, "record_date", measures.fill_rate()
        ),
        _to_panel_rows(
            "delayed_by_carrier", carrier_counts, "carrier", "delayed_count"
        ),
        _to_panel_rows(
            "operational_summary",
            explode_by_audience(summary),
            "kpi_date",
            "operational_health_score",
        ),
    ]
    audience = when(col("access_level") == "ALL", _NETWORK_AUDIENCE).otherwise(
        col("hospital_key")
    )
    viewer_audiences = viewer_access.select(
        "principal_name", audience.alias("audience")
    )
    viewer_panels = join_lookup(
        reduce(DataFrame.unionByName, panels), viewer_audiences, "audience", "inner"
    )
    return viewer_panels.select(
        "principal_name", "panel", "hospital_id", "item", "measure"
    )


def _to_panel_rows(
    panel: str, df: DataFrame, item_column: str, measure: Column | str
) -> DataFrame:
    return df.select(
        "audience",
        lit(panel).alias("panel"),
        (
            "hospital_id"
            if "hospital_id" in df.columns
            else lit(None).cast("string").alias("hospital_id")
        ),
        col(item_column).cast("string").alias("item"),
        (col(measure) if isinstance(measure, str) else measure)
        .cast("double")
        .alias("measure"),
    )
