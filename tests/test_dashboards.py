"""Dashboards for one viewer, month or region, and their agreement with the reports that cover all at once."""

from datetime import date
from functools import partial

import pytest

from supplyops.dashboards import queries as dashboards
from supplyops.session import run_concurrently
from supplyops.sources.scratch import materialize
from supplyops.warehouse.queries import operational_summary
from tests.rows import write_valid_inputs, count, hospital, make_shipment, values

MAY = date(2024, 5, 1)
# Each panel that a viewer is served, with its item and measure.
PANELS = {
    dashboards.critical_shortage_alerts: ("product_id", "quantity_on_hand"),
    dashboards.stock_matrix: ("category", "inventory_fill_rate_pct"),
    dashboards.top_restock_urgency: ("product_id", "total_urgency"),
    dashboards.daily_fill_rate_trend: ("record_date", "inventory_fill_rate_pct"),
    dashboards.delayed_by_carrier: ("carrier", "delayed_count"),
    operational_summary: ("kpi_date", "operational_health_score"),
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    roles = {
        "hosp-alph": "HospitalOpsUser",
        "HOSP-SHUT": "HospitalOpsUser",
        "chief": "ExecutiveViewer",
    }
    others = [
        hospital(hospital_id="HOSP-BETA", hospital_region="South"),
        hospital(hospital_id="HOSP-SHUT", is_active=False),
    ]
    late = {
        "po_sent_to_vendor_date": "5/3/2024",
        "delivered_to_client_date": "6/30/2024",
    }
    return write_valid_inputs(
        tmp_path_factory.mktemp("inputs"),
        report_viewers=[
            {"principal_name": name, "role_name": role} for name, role in roles.items()
        ]
        * 2,
        hospitals_raw=[hospital(), *others],
        inventory_raw=[
            count(quantity_on_hand=2),
            count(record_date="2024-05-09", quantity_on_hand=8),
            *(
                count(hospital_id=name, quantity_on_hand=0)
                for name in ("HOSP-BETA", "HOSP-SHUT")
            ),
        ],
        shipments_raw=[
            make_shipment(),
            make_shipment(id="S2", **late),
            make_shipment(id="S3", country="Betaland", **late),
        ],
    )


def collect_panel_rows(spark, inputs: str, viewer: str) -> list[tuple]:
    def figures(panel) -> list[tuple]:
        rows = values(panel(spark, inputs, viewer=viewer), *PANELS[panel])
        return [
            (panel.__name__, str(item), measure)
            for item, measure in rows
            if measure is not None
        ]

    return sorted(
        sum(run_concurrently(spark, (partial(figures, panel) for panel in PANELS)), [])
    )


def test_hospital_staff_get_their_own_figures_and_executives_the_networks(
    spark, inputs
):
    own = collect_panel_rows(spark, inputs, "hosp-alph")
    assert own == [
        ("critical_shortage_alerts", "ITM1", 2),
        ("daily_fill_rate_trend", "2024-06-30", 100),
        ("delayed_by_carrier", "AIR", 1),
        *(
            ("operational_summary", f"2024-{day}", score)
            for day, score in [
                ("05-03", 0),
                ("05-09", 40),
                ("06-03", 60),
                ("06-30", 40),
            ]
        ),
        ("stock_matrix", "DRESSINGS", 100),
        ("top_restock_urgency", "ITM1", 80),
    ]
    everyone = values(
        dashboards.viewer_dashboards(spark, inputs),
        "principal_name",
        "panel",
        "item",
        "measure",
    )
    assert everyone == [
        *(("chief", *row) for row in collect_panel_rows(spark, inputs, "chief")),
        *(("hosp-alph", *row) for row in own),
    ]


def test_an_unlisted_viewer_gets_no_rows_on_any_page(spark, inputs):
    visuals = {
        operational_summary,
        *(visual for page in dashboards.PAGES.values() for visual in page),
    }
    counts = (
        lambda visual=visual: visual(spark, inputs, viewer="HOSP-BETA").count()
        for visual in visuals
    )
    assert set(run_concurrently(spark, counts)) == {0}


def test_the_slicers_reach_the_whole_executive_page(spark, inputs):
    page = dashboards.page("executive", spark, inputs, month=MAY, region="North")
    assert values(
        page["executive_kpi_cards"], "inventory_fill_rate_pct", "shipment_sla_pct"
    ) == [(100, 0)]
    trend = values(
        page["executive_six_month_trend"],
        "month_start",
        "total_skus",
        "delivered_count",
    )
    assert (trend[0], trend[-1]) == ((date(2023, 12, 1), 0, 0), (MAY, 1, 1))
    assert values(page["inventory_value_by_category"], "total_inventory_value") == [20]
    assert values(
        page["supplier_tier_distribution"], "total_shipments", "reliability_tier"
    )[-1] == (1, "WATCH_LIST")
    slices = materialize(dashboards.executive_page_slices(spark, inputs))
    chosen = slices.filter(f"month_start = '{MAY}' AND hospital_region = 'North'")
    assert chosen.count() == 6 + 6 + 1 + 4
    assert values(chosen.filter("amount > 0"), "visual", "item", "amount", "pct") == [
        ("CATEGORY_VALUE", "DRESSINGS", 20, 100),
        ("FILL_TREND", "2024-05-01", 1, 100),
        ("SLA_TREND", "2024-05-01", 1, 0),
        ("SUPPLIER_TIERS", "WATCH_LIST", 1, 100),
    ]
