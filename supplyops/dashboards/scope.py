"""Dashboard source data, filtered by row-level security and slicer selections."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from supplyops.catalog import Catalog, open_catalog
from supplyops.curation.feed import Feed
from supplyops.curation.feeds import INVENTORY, SHIPMENTS
from supplyops.dashboards.security import resolve_viewer_access
from supplyops.functions.dates import is_in_date_range, months_before
from supplyops.kpis.measures import get_current_positions
from supplyops.kpis.tables import SUPPLIER_KPIS
from supplyops.operators.joins import join_lookup


class Scope:
    """A catalog's tables, filtered by ``viewer``, ``month`` and hospital ``region``. None disables a filter."""

    def __init__(
        self,
        catalog: Catalog,
        viewer: str | None = None,
        month: date | None = None,
        region: str | None = None,
    ):
        self.tables = catalog
        self.month = month
        self._region = region
        self._sees_all, self._own_key = True, None
        if viewer is not None:
            access = resolve_viewer_access(
                catalog.raw("report_viewers"),
                catalog.keeping("dim_hospital").dim_hospital,
            )
            grant = access.filter(col("principal_name") == viewer).first()
            self._sees_all = bool(grant) and grant.access_level == "ALL"
            self._own_key = grant and grant.hospital_key

    def shown(self, panel: DataFrame) -> DataFrame:
        """Return the panel if the viewer has access. Otherwise return no rows, not even zero-filled dates or totals."""
        return panel if self._sees_all or self._own_key else panel.limit(0)

    def narrowed(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter to rows of in-scope hospitals whose ``date_col`` falls in the selected month, if any."""
        return self._at_hospitals(
            df.filter(is_in_date_range(col(date_col), *self.months(1)))
            if self.month
            else df
        )

    def months(self, num_months: int) -> tuple[date, date]:
        """Return the inclusive date range of ``num_months`` months ending with the selected month or the run month."""
        end_month = self.month or self.tables.run_date
        return months_before(end_month, num_months - 1), months_before(
            end_month, -1
        ) - timedelta(days=1)

    def staged(self, feed: Feed, start_date: date, end_date: date) -> DataFrame:
        """Return the staged rows of in-scope hospitals for the given date range, ignoring the selected month."""
        return self._at_hospitals(self.tables.staged(feed, start_date, end_date))

    def fact(self, feed: Feed) -> DataFrame:
        """Return the in-scope inventory or shipment facts, for callers that need only the hospital dimension key."""
        if self.month:
            return self._at_hospitals(self.tables.by_hospital(feed, *self.months(1)))
        fact_df = (
            self.tables.inventory_by_hospital
            if feed is INVENTORY
            else self.tables.journeys_by_hospital
        )
        return self._at_hospitals(fact_df)

    @cached_property
    def counts(self) -> DataFrame:
        return (
            self.staged(INVENTORY, *self.months(1))
            if self.month
            else self._at_hospitals(self.tables.stg_inventory)
        )

    @cached_property
    def positions(self) -> DataFrame:
        return get_current_positions(self.counts, self.tables.run_date)

    @cached_property
    def journeys(self) -> DataFrame:
        return self.narrowed(self.tables.journeys, SHIPMENTS.date_column)

    @cached_property
    def supplier_scores(self) -> DataFrame:
        """The published supplier scores, or scores recomputed from in-scope shipments when a filter applies."""
        if self._sees_all and self.month is None and self._region is None:
            return self.tables.supplier_scores
        shipments = self.narrowed(self.tables.curated_shipments, SHIPMENTS.date_column)
        return SUPPLIER_KPIS.compute(shipments, self.tables.run_date)

    def _at_hospitals(self, df: DataFrame) -> DataFrame:
        """Apply the viewer and region filters. Only active hospitals match, as only they have a key in the facts."""
        if self._sees_all and self._region is None:
            return df
        is_visible = (
            lit(True) if self._sees_all else col("hospital_key") == lit(self._own_key)
        )
        in_region = (
            lit(True)
            if self._region is None
            else col("hospital_region") == self._region
        )
        hospitals = self.tables.dim_hospital.filter(
            col("is_active") & is_visible & in_region
        )
        join_key = "hospital_key" if "hospital_key" in df.columns else "hospital_id"
        # On fact tables, also apply the viewer restriction as a literal filter to enable predicate pushdown.
        visible_df = df.filter(is_visible) if join_key == "hospital_key" else df
        return join_lookup(
            visible_df, hospitals.select(join_key), join_key, "left_semi"
        ).select(*df.columns)


def open_scope(
    spark: SparkSession,
    data_dir: str,
    viewer: str | None = None,
    month: date | None = None,
    region: str | None = None,
    **options,
) -> Scope:
    return Scope(open_catalog(spark, data_dir, **options), viewer, month, region)
