"""Production streams and their downstream views."""

from datetime import date

from supplyops.curation.feed import Feed
from supplyops.curation.feeds import INVENTORY
from supplyops.kpis.tables import KPI_TABLES, KpiTable
from supplyops.lake import Lake
from supplyops.sources.journal import Journal
from supplyops.streaming.curation import CurationStream, curated_journal
from supplyops.streaming.landing import Landing
from supplyops.streaming.views import LiveKpis, LiveView, ShortageBoard


def live_kpis(kpi_table: KpiTable, lake: Lake, run_date: date) -> LiveKpis:
    return LiveKpis(lake.spark, kpi_table, lake.live_path(kpi_table.name), run_date)


def shortage_board(lake: Lake, run_date: date | None = None) -> ShortageBoard:
    return ShortageBoard(lake.spark, lake.live_path("shortage_board"), run_date)


def build_live_views(
    feed: Feed, lake: Lake, run_date: date, continuous: bool = False
) -> list[LiveView]:
    """Build all downstream views of a feed. If ``continuous``, the shortage board uses the current UTC date."""
    views = [
        live_kpis(kpi_table, lake, run_date)
        for kpi_table in KPI_TABLES
        if kpi_table.feed is feed
    ]
    return (
        [*views, shortage_board(lake, None if continuous else run_date)]
        if feed is INVENTORY
        else views
    )


def curation_stream(
    source: Landing, lake: Lake, run_date: date, *views: LiveView
) -> CurationStream:
    return CurationStream(
        lake.spark, source, lake.live_path(source.feed.name), run_date, views
    )


def live_journals(feed: Feed, lake: Lake, run_date: date) -> list[Journal]:
    """Return the journals that a feed's stream appends to."""
    view_journals = (view.journal for view in build_live_views(feed, lake, run_date))
    return [
        curated_journal(lake.spark, feed, lake.live_path(feed.name)),
        *view_journals,
    ]
