"""Slowly changing dimension (SCD) Type 2 history: one row per version of a key, with its validity interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lag, lead, struct

from supplyops.operators.dedup import tiebreak_order
from supplyops.operators.repeats import deduplicate


def build_observations(extracts: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return one row per key and extract, with the extract time as ``valid_from``.

    Rows with a null key are dropped. For duplicate keys within an extract, the row that sorts first is kept.
    """
    attribute_cols = [
        name for name in extracts.columns if name not in (key_col, time_col)
    ]
    valid_df = extracts.filter(isnotnull(key_col))
    return deduplicate(
        valid_df, [key_col, time_col], tiebreak_order(attribute_cols)
    ).withColumnRenamed(time_col, "valid_from")


def build_scd2_versions(
    observations: DataFrame,
    key_col: str,
    tracked_cols: Sequence[str],
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions from observations, starting a new version whenever a tracked column changes.

    Pass ``open_versions`` to extend an existing history. They must predate all observations and are
    included in the result, closed if superseded. Any number of extracts needs only one shuffle, and
    each key's window holds at most one row per extract.
    """
    if open_versions is not None:
        observations = observations.unionByName(open_versions.drop("valid_to"))
    key_window = Window.partitionBy(key_col).orderBy("valid_from")
    tracked_values = struct(*tracked_cols)
    return (
        observations.withColumn(
            "_unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(key_window)),
        )
        .filter(~col("_unchanged"))
        .drop("_unchanged")
        .withColumn("valid_to", lead("valid_from").over(key_window))
    )
