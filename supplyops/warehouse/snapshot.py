"""SCD Type 2 history of the supplier master.

A change to the tier, score, active flag or email opens a new version. Other changes are ignored, and
suppliers missing from an extract are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros

from supplyops.config import SUPPLIER_TRACKED_COLUMNS
from supplyops.operators.history import build_observations, build_scd2_versions
from supplyops.sources.versioned import VersionedTable


def supplier_history(
    extracts_df: DataFrame, open_versions_df: DataFrame | None = None
) -> DataFrame:
    """Build SCD2 versions from supplier master extracts, optionally continuing from existing open versions."""
    observations_df = build_observations(extracts_df, "supplier_id", "landed_at")
    return build_scd2_versions(
        observations_df, "supplier_id", SUPPLIER_TRACKED_COLUMNS, open_versions_df
    )


def merge_extracts(history_table: VersionedTable, extracts_df: DataFrame) -> None:
    """Merge all extracts newer than the latest stored version into the history table.

    The merge is atomic and idempotent: versions are closed and opened in one commit, so an interrupted
    merge or a replayed extract changes nothing. Closed versions are stored separately and never rewritten.
    """
    open_versions_df = (
        history_table.read().filter(isnull("valid_to"))
        if history_table.is_complete()
        else None
    )
    watermark_micros = (
        None
        if open_versions_df is None
        else open_versions_df.agg(unix_micros(F.max("valid_from"))).first()[0]
    )
    if watermark_micros is None:
        return history_table.replace(supplier_history(extracts_df))
    new_extracts_df = extracts_df.filter(
        col("landed_at") > timestamp_micros(lit(watermark_micros))
    )
    if not new_extracts_df.isEmpty():
        history_table.replace_undated(
            supplier_history(new_extracts_df, open_versions_df)
        )
