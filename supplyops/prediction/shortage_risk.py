"""Predict whether a product's next stock count at a hospital will show a critical shortage.

Stock depletes steadily and jumps at a restock. The model therefore uses the margin above safety stock,
in units of the series' average depletion between counts, and the duration of the current shortage.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    floor,
    format_string,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from supplyops.analytics.shortages import stock_count_window, deduplicate_daily_counts
from supplyops.kpis.measures import STOCK_KEY
from supplyops.prediction.classifier import fit_classifier, predicted_probability

FEATURES = (
    "stock_status",
    "cover",
    "level_by_interval",
    "status_by_interval",
    "shortage_so_far",
    "shortage_record",
)
_HASH_BITS = 14


def with_features(inventory: DataFrame) -> DataFrame:
    """Return one row per series and day, with features from the counts to date and a label from the next count."""
    series_window = stock_count_window()
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    quantity = col("quantity_on_hand").cast("double")
    is_shortage = col("is_critical_shortage")
    daily_counts = deduplicate_daily_counts(inventory).withColumns(
        {
            "fall": lag(quantity).over(series_window) - quantity,
            "interval": _bucketize(
                log2(datediff("record_date", lag("record_date").over(series_window))),
                0,
                3,
            ),
            "next_date": lead("record_date").over(series_window),
            "next_is_short": lead(is_shortage).over(series_window),
        }
    )
    history = daily_counts.withColumns(
        {
            "usual_fall": avg(
                when((col("fall") >= 0) & (quantity > 0), col("fall"))
            ).over(running_window),
            "short_share": avg(is_shortage.cast("int")).over(running_window),
            "last_stocked": F.max(when(~is_shortage, col("record_date"))).over(
                running_window
            ),
        }
    )
    margin = quantity - col("safety_stock")
    shortage_days = datediff("record_date", "last_stocked")
    features = {
        "cover": _cross_features(
            is_shortage, _bucketize(4 * try_divide(margin, col("usual_fall")), -8, 16)
        ),
        "level_by_interval": _cross_features(
            "interval", _bucketize(3 * try_divide(margin, col("reorder_level")), -1, 12)
        ),
        "status_by_interval": _cross_features("interval", "stock_status"),
        "shortage_so_far": _cross_features(
            "interval", "stock_status", _bucketize(log2(shortage_days), 0, 5)
        ),
        "shortage_record": _cross_features(
            "stock_status", _bucketize(10 * col("short_share"), 0, 6)
        ),
    }
    return history.withColumns(features).select(
        *STOCK_KEY, "record_date", *FEATURES, "next_date", "next_is_short"
    )


def train(features_df: DataFrame, cutoff: date) -> PipelineModel:
    """Train on the rows of `with_features` whose label was known before the cutoff."""
    return fit_classifier(
        features_df.filter(col("next_date") < cutoff),
        FEATURES,
        col("next_is_short"),
        _HASH_BITS,
    )


def score(model: PipelineModel, features_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the shortage probability and the label, if known, of each `with_features` row on or after the cutoff."""
    return model.transform(features_df.filter(col("record_date") >= cutoff)).select(
        *STOCK_KEY,
        "record_date",
        predicted_probability().alias("shortage_probability"),
        "next_is_short"
    )


def _bucketize(value: Column, lower_bound: int, upper_bound: int) -> Column:
    """Clip a value to the bounds and round it down, preserving nulls."""
    return when(
        value.isNotNull(),
        floor(least(greatest(value, lit(lower_bound)), lit(upper_bound))),
    )


def _cross_features(*columns: Column | str) -> Column:
    """Build a feature cross with one category per combination of column values."""
    return format_string("|".join(["%s"] * len(columns)), *columns)
