"""Delivery performance against promised transit times and by weekday."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from supplyops.functions.dates import month_start
from supplyops.functions.numbers import percent
from supplyops.kpis import measures
from supplyops.operators.joins import join_lookup
from supplyops.warehouse.facts import date_key


def compare_sla_to_promised_days(shipments: DataFrame) -> DataFrame:
    """Compare the schedule-based SLA rate with the share delivered within the promised days, by month and priority.

    A shipment is on time if it meets its own scheduled date, however lenient. ``on_time_beyond_promise``
    counts on-time shipments that still exceeded the transit threshold for their priority.
    """
    promised_days = col("sla_threshold_days")
    is_within_promise = col("actual_transit_days") <= promised_days
    monthly_totals = (
        measures.filter_delivered(shipments)
        .groupBy(
            month_start("ship_date").alias("month_start"), "priority", promised_days
        )
        .agg(
            *measures.delivery_counts(),
            count_if(col("planned_transit_days") > promised_days).alias(
                "scheduled_beyond_promise"
            ),
            count_if(col("is_sla_met") & ~is_within_promise).alias(
                "on_time_beyond_promise"
            ),
            percent(count_if(is_within_promise), count("*")).alias(
                "within_promise_pct"
            ),
        )
    )
    return monthly_totals.select("*", measures.sla_rate()).drop(
        "on_time_count", "delayed_count"
    )


def count_deliveries_by_weekday(shipments: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count delivered shipments per weekday, once by SHIP date and once by DELIVERY date.

    ``dim_date`` is a role-playing dimension, joined once for both roles. Unmatched dates get a null weekday.
    """
    role_date_keys = date_key("ship_date").alias("SHIP"), date_key(
        "actual_delivery_date"
    ).alias("DELIVERY")
    outcome_columns = ["actual_delivery_date", "is_sla_met", "actual_transit_days"]
    daily_totals = (
        measures.filter_delivered(shipments)
        .select(*outcome_columns, *role_date_keys)
        .unpivot(outcome_columns, ["SHIP", "DELIVERY"], "date_role", "date_key")
        .groupBy("date_role", "date_key")
        .agg(
            *measures.delivery_counts(),
            F.sum("actual_transit_days").alias("transit_sum"),
        )
    )
    weekday_columns = ["day_of_week", "day_name", "is_weekend"]
    weekday_totals = (
        join_lookup(
            daily_totals, dim_date.select("date_key", *weekday_columns), "date_key"
        )
        .groupBy("date_role", *weekday_columns)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("delivered_count", "on_time_count", "transit_sum")
            )
        )
    )
    avg_delivery_days = expr("transit_sum / delivered_count").alias("avg_delivery_days")
    return weekday_totals.select(
        "date_role",
        *weekday_columns,
        "delivered_count",
        measures.sla_rate(),
        avg_delivery_days,
    )
