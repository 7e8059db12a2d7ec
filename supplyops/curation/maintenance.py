"""Incremental updates to curated tables that avoid a full rebuild."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from supplyops.config import SHIPMENT_DATE_FORMATS
from supplyops.curation.feed import SOURCE_ROW
from supplyops.curation.feeds import INVENTORY
from supplyops.curation.shipments import ShipmentFeed
from supplyops.functions.dates import is_in_dates
from supplyops.lake import Lake
from supplyops.operators.joins import having_keys, lacking_keys
from supplyops.operators.repeats import having_shared_keys, lacking_shared_keys
from supplyops.operators.spines import collect_distinct_days
from supplyops.sources.scratch import scratch_tables


def refresh_inventory_dates(
    lake: Lake, existing_raw_df: DataFrame, new_raw_df: DataFrame, run_date: date
) -> list[date | None]:
    """Upsert newly landed stock counts into the curated table, rewriting only the affected date partitions.

    ``existing_raw_df`` holds the raw rows the table was built from. Returns the affected dates: those
    of all valid records, existing or new, that share an id with a valid new record.
    """
    feed, table = INVENTORY, lake.curated(INVENTORY)
    with scratch_tables(lake.spark) as materialize:
        new_df = materialize(feed.accepted(new_raw_df))
        new_ids_df = materialize(new_df.select(feed.key).distinct())
        # The id determines the date, so filter out all other dates before the join.
        same_dates_df = existing_raw_df.filter(
            is_in_dates(feed.key_day, collect_distinct_days(new_df, feed.key_day))
        )
        candidates_df = new_df.unionByName(
            materialize(having_shared_keys(feed.accepted(same_dates_df), new_ids_df))
        )
        if affected_dates := collect_distinct_days(candidates_df, "counted_on"):
            unchanged_df = feed.stamped(
                lacking_shared_keys(table.read_days(affected_dates), new_ids_df),
                run_date,
            )
            table.replace_days(
                unchanged_df.unionByName(
                    feed.finished(feed.survivors(candidates_df), run_date)
                ),
                affected_dates,
            )
    return affected_dates


def replay_shipment_quarantine(
    lake: Lake, run_date: date, date_formats: Sequence[str] = SHIPMENT_DATE_FORMATS
) -> None:
    """Revalidate a run's quarantined shipments with additional date formats, and upsert those that pass.

    A recovered row is deduplicated against the stored shipment with the same id, exactly as during
    curation. The quarantine is rewritten last, so no row is removed from it before the table is updated.
    """
    feed = ShipmentFeed(date_formats)
    table = lake.curated(feed)
    quarantine = lake.quarantine(feed, run_date)
    curated_df = table.read()
    quarantined_df = quarantine.read().drop("quarantine_reason")
    with scratch_tables(lake.spark) as materialize:
        recovered_df = materialize(
            feed.survivors(feed.accepted(quarantined_df)).withColumn(
                "_recovered", lit(True)
            )
        )
        existing_df = curated_df.select(
            feed.key, *feed.ranking_dates, f"{SOURCE_ROW}.*", "ship_date"
        )
        matched_df = materialize(
            having_keys(existing_df, recovered_df.select(feed.key))
        )
        candidates_df = recovered_df.unionByName(
            matched_df.drop("ship_date"), allowMissingColumns=True
        )
        upserts_df = materialize(
            feed.finished(
                feed.survivors(candidates_df).filter("_recovered"),
                run_date,
                feed.traced_columns,
            )
        )
        upsert_ids_df = upserts_df.select(feed.key)
        affected_df = upserts_df.unionByName(
            having_keys(matched_df, upsert_ids_df), allowMissingColumns=True
        )
        if affected_dates := collect_distinct_days(affected_df, "ship_date"):
            unchanged_df = lacking_keys(table.read_days(affected_dates), upsert_ids_df)
            table.replace_days(unchanged_df.unionByName(upserts_df), affected_dates)
        quarantine.replace(materialize(feed.rejected(quarantined_df)))
