"""Days of supply, overstock exposure and stock transfers between hospitals."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    try_divide,
    when,
)

from supplyops.analytics.shortages import stock_count_window, deduplicate_daily_counts
from supplyops.config import CALENDAR_END
from supplyops.curation.inventory import overstock_threshold
from supplyops.kpis.measures import STOCK_KEY
from supplyops.operators.joins import join_lookup


def days_of_supply(inventory: DataFrame, run_date: date) -> DataFrame:
    """Return the latest stock count, daily usage and projected stockout date per hospital and product.

    Usage is measured only between consecutive counts with no restock in between and stock left at the second.
    Zero stock has 0 days of supply. Otherwise the date is null if there is no usage or it is past `CALENDAR_END`.
    """
    record_date = col("record_date")
    quantity = col("quantity_on_hand")
    previous_date, previous_quantity = (
        lag(column).over(stock_count_window()) for column in (record_date, quantity)
    )
    stock_deltas = deduplicate_daily_counts(
        inventory.filter(record_date <= run_date)
    ).withColumns(
        {
            "days": datediff(record_date, previous_date),
            "used": previous_quantity - quantity,
        }
    )
    was_restocked = (
        col("days_since_restock").between(0, col("days") - 1).eqNullSafe(True)
    )
    is_valid_interval = (col("used") >= 0) & (quantity > 0) & ~was_restocked
    usage_totals = stock_deltas.groupBy(*STOCK_KEY).agg(
        F.max(record_date).alias("record_date"),
        max_by(quantity, record_date).alias("quantity_on_hand"),
        F.sum(when(is_valid_interval, col("days")).otherwise(0)).alias("observed_days"),
        F.sum(when(is_valid_interval, col("used")).otherwise(0)).alias("units_used"),
    )
    days_left = when(quantity == 0, 0.0).otherwise(
        try_divide(quantity * col("observed_days"), "units_used")
    )
    run_out_date = when(
        days_left <= datediff(lit(CALENDAR_END), record_date),
        date_add(record_date, days_left.try_cast("int")),
    )
    return usage_totals.withColumns(
        {
            "daily_use": try_divide("units_used", "observed_days"),
            "days_of_supply": days_left,
            "run_out_date": run_out_date,
        }
    )


def compute_overstock_exposure(inventory: DataFrame, run_date: date) -> DataFrame:
    """Return the excess units, their value and the start date of current overstock, per hospital and product.

    A stock count with any other status ends an overstock episode. Days without a count do not.
    """
    record_date = col("record_date")
    is_overstocked = col("stock_status") == "OVERSTOCK"
    episode_start = when(
        ~lag(is_overstocked, default=False).over(stock_count_window()), record_date
    )
    daily_counts = deduplicate_daily_counts(
        inventory.filter(record_date <= run_date)
    ).withColumns(
        {
            "spell_start": episode_start,
            "is_latest": lead(record_date).over(stock_count_window()).isNull(),
        }
    )
    episodes = daily_counts.withColumn(
        "since", F.max("spell_start").over(stock_count_window())
    )
    excess_units = col("quantity_on_hand") - overstock_threshold()
    return episodes.filter(col("is_latest") & is_overstocked).select(
        *STOCK_KEY,
        "category",
        record_date,
        "quantity_on_hand",
        excess_units.alias("excess_units"),
        (excess_units * col("unit_cost")).cast("decimal(24,4)").alias("excess_value"),
        col("since").alias("overstock_since"),
        datediff(record_date, "since").alias("days_overstocked"),
    )


def plan_transfers(positions: DataFrame, active_hospitals: DataFrame) -> DataFrame:
    """Plan transfers that replenish critical shortages to their reorder level from other hospitals' overstock.

    Only ``active_hospitals`` send or receive, and blank ids are excluded. A sender retains its overstock
    threshold or its safety stock, whichever is greater.

    For each product, deficits (most urgent first) and surpluses (largest first) get separate cumulative
    sums. Each interval between consecutive boundaries from either sum is one transfer. This avoids a
    pairwise join of hospitals and limits a product's window to at most one row per hospital.
    """
    quantity = col("quantity_on_hand")
    is_sender = col("stock_status") == "OVERSTOCK"
    deficit = greatest("reorder_level", "safety_stock").cast("bigint") - quantity
    surplus = quantity - greatest(overstock_threshold(), "safety_stock", lit(0))
    amount = when(is_sender, surplus).when(col("is_critical_shortage"), deficit)
    valid_positions = positions.filter(
        col("hospital_id").rlike(r"\S") & col("product_id").rlike(r"\S")
    )
    candidates = valid_positions.withColumns(
        {"gives": is_sender, "amount": amount}
    ).filter("amount > 0")
    active_candidates = join_lookup(
        candidates, active_hospitals.select("hospital_id"), "hospital_id", "left_semi"
    )
    priority_window = Window.partitionBy("product_id", "gives").orderBy(
        desc("restock_urgency_score"), desc("amount"), "hospital_id"
    )
    boundaries = (
        active_candidates.withColumn("end", F.sum("amount").over(priority_window))
        .groupBy("product_id", "end")
        .agg(
            _max_hospital_id_when(col("gives")).alias("giver"),
            _max_hospital_id_when(~col("gives")).alias("taker"),
        )
    )
    # Assign each interval to the sender and receiver with the nearest boundary at or after its end.
    descending_window = Window.partitionBy("product_id").orderBy(desc("end"))
    return boundaries.select(
        "product_id",
        last("giver", ignorenulls=True)
        .over(descending_window)
        .alias("from_hospital_id"),
        last("taker", ignorenulls=True).over(descending_window).alias("to_hospital_id"),
        (col("end") - lead("end", default=0).over(descending_window)).alias("units"),
    ).dropna()


def _max_hospital_id_when(condition: Column) -> Column:
    return F.max(when(condition, col("hospital_id")))
