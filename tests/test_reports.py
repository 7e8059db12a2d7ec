"""Test KPIs, dashboards and analytics queries against hand-calculated results."""

from datetime import date

import pytest

from supplyops.analytics import queries as analytics
from supplyops.catalog import open_catalog
from supplyops.curation.queries import load_audit
from supplyops.dashboards import queries as dashboards
from supplyops.dashboards.executive import filter_cards_by_slicers
from supplyops.dashboards.security import resolve_viewer_access, filter_visible_rows
from supplyops.kpis import queries as kpis
from supplyops.sources.scratch import materialize
from tests.rows import (
    write_valid_inputs,
    count,
    hospital,
    make_order,
    make_shipment,
    supplier,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_valid_inputs(tmp_path, **tables))


def test_fill_rate_is_green_at_target_and_amber_at_alert_threshold(run):
    records = [
        count(
            category=f"{stockouts} out",
            item_id=f"{stockouts}/{item}",
            quantity_on_hand=int(item >= stockouts),
        )
        for stockouts in (1, 2, 3)
        for item in range(20)
    ]
    matrix_df = run(dashboards.stock_matrix, inventory_raw=records)
    assert values(matrix_df, "inventory_fill_rate_pct", "band") == [
        (85.0, "RED"),
        (90.0, "AMBER"),
        (95.0, "GREEN"),
    ]


def test_slicers_select_one_executive_card_row(run):
    records = [
        count(),
        count(record_date="2024-05-01", quantity_on_hand=0),
        count(hospital_id="HOSP-NONE"),
    ]
    records.append(count(hospital_id="HOSP-NONE", record_date="2024-05-01"))
    cards_df = materialize(run(dashboards.executive_kpi_cards, inventory_raw=records))
    may = date(2024, 5, 15)
    for month, region, fill_rate in [
        (None, None, 75.0),
        (may, None, 50.0),
        (None, "North", 50.0),
        (may, "North", 0.0),
    ]:
        assert values(
            filter_cards_by_slicers(cards_df, month, region), "inventory_fill_rate_pct"
        ) == [fill_rate]


def test_row_level_security_applies_most_permissive_role(spark, tmp_path):
    roles = [
        ("hosp-alph", "HospitalOpsUser"),
        ("HOSP-NONE", "HospitalOpsUser"),
        ("HOSP-BETA", "Auditor"),
        ("chief", "HospitalOpsUser"),
        ("chief", "ExecutiveViewer"),
    ]
    data_dir = write_valid_inputs(
        tmp_path,
        report_viewers=[
            {"principal_name": name, "role_name": role} for name, role in roles
        ],
        hospitals_raw=[hospital(), hospital(hospital_id="HOSP-BETA")],
        inventory_raw=[
            count(hospital_id=f"HOSP-{name}") for name in ("ALPH", "BETA", "NONE")
        ],
        shipments_raw=[
            make_shipment(id=str(country), country=country)
            for country in ("Alphaland", "Betaland", None)
        ],
    )
    catalog = open_catalog(spark, data_dir).keeping("fact_inventory", "fact_shipments")
    access_df = materialize(
        resolve_viewer_access(catalog.raw("report_viewers"), catalog.dim_hospital)
    )
    expected = {
        "chief": 3,
        "hosp-alph": 1,
        "HOSP-ALPH": 0,
        "HOSP-NONE": 0,
        "HOSP-BETA": 0,
    }
    for fact_df in (catalog.fact_inventory, catalog.fact_shipments):
        assert {
            viewer: filter_visible_rows(fact_df, access_df, viewer).count()
            for viewer in expected
        } == expected


def test_stockout_episode_ends_at_next_in_stock_record(run):
    quantities = {1: 0, 4: 0, 9: 7, 10: 8, 20: None}
    records = [
        count(record_date=f"2024-06-{day:02}", quantity_on_hand=units)
        for day, units in quantities.items()
    ]
    episodes_df = run(analytics.stockout_episodes, inventory_raw=records)
    expected = [(date(2024, 6, 1), 2, 8), (date(2024, 6, 20), 1, None)]
    assert values(episodes_df, "start_date", "stockout_counts", "days_out") == expected


def test_daily_usage_excludes_intervals_with_restock(run):
    stock_by_day = {
        1: (100, "2024-05-01"),
        5: (80, "2024-05-01"),
        9: (70, "2024-06-08"),
        10: (60, "2024-06-08"),
    }
    records = [
        count(
            record_date=f"2024-06-{day:02}",
            quantity_on_hand=units,
            last_restocked_date=restock_date,
        )
        for day, (units, restock_date) in stock_by_day.items()
    ]
    supply_df = run(analytics.days_of_supply, inventory_raw=records)
    assert values(supply_df, "observed_days", "daily_use", "run_out_date") == [
        (5, 6.0, date(2024, 6, 20))
    ]


def test_largest_overstock_is_allocated_to_most_urgent_shortage_first(run):
    quantities = {
        "EMPTY": 0,
        "SHORT": 4,
        "UNSERVED": 4,
        "LOW": 7,
        "FULL": 38,
        "SPARE": 35,
    }
    records = [
        count(hospital_id=name, quantity_on_hand=units)
        for name, units in quantities.items()
    ]
    records.append(count(item_id="other", hospital_id="FULL", quantity_on_hand=99))
    transfers_df = run(
        analytics.stock_transfer_plan,
        inventory_raw=records,
        hospitals_raw=[hospital(hospital_id=name) for name in quantities],
    )
    expected = [("FULL", "EMPTY", 8), ("SPARE", "EMPTY", 2), ("SPARE", "SHORT", 3)]
    assert (
        values(transfers_df, "from_hospital_id", "to_hospital_id", "units") == expected
    )


def test_transfers_preserve_safety_stock_and_exclude_inactive_hospitals_and_blank_ids(
    run,
):
    records = [
        count(hospital_id=name, quantity_on_hand=0)
        for name in ("", "\t", "CLOSED", "NOWHERE", "TAKER")
    ]
    records.append(count(hospital_id="GIVER", quantity_on_hand=50, safety_stock=47))
    for item, source in (("", "GIVER"), ("B", "CLOSED")):
        records += [
            count(item_id=item, hospital_id=name, quantity_on_hand=units)
            for name, units in ((source, 99), ("TAKER", 0))
        ]
    hospitals = [
        hospital(hospital_id=name, is_active=name != "CLOSED")
        for name in ("", "\t", "CLOSED", "TAKER", "GIVER")
    ]
    transfers_df = run(
        analytics.stock_transfer_plan, inventory_raw=records, hospitals_raw=hospitals
    )
    assert values(transfers_df, *transfers_df.columns) == [
        ("ITM1", "GIVER", "TAKER", 3)
    ]


def test_stockout_has_zero_days_of_supply_without_observed_usage(run):
    supply_df = run(
        analytics.days_of_supply,
        inventory_raw=[count(quantity_on_hand=0), count(item_id="B")],
    )
    assert values(supply_df, "days_of_supply", "run_out_date") == [
        (0, date(2024, 6, 30)),
        (None, None),
    ]


def test_load_audit_returns_current_run_and_retains_history(spark, lake, tmp_path):
    data_dir = write_valid_inputs(tmp_path / "inputs")
    assert [load_audit(spark, data_dir, output=lake).count() for _ in range(2)] == [
        3,
        3,
    ]
    assert lake.load_audit.read().count() == 6


def test_suppliers_match_transitively_on_non_blank_name_or_email(run):
    attributes = [
        ("a", "One", ""),
        ("B", " one", "x@b.example"),
        ("C", "Two", "X@b.example"),
        ("D", "", ""),
        ("E", "", " "),
    ]
    suppliers = [
        supplier(supplier_id=key, supplier_name=name, contact_email=email)
        for key, name, email in attributes
    ]
    groups_df = run(analytics.supplier_duplicate_groups, suppliers_raw=suppliers)
    assert values(groups_df, "group_id", "group_size") == [
        ("A", 3),
        ("A", 3),
        ("A", 3),
        ("D", 1),
        ("E", 1),
    ]


def test_spend_coverage_deduplicates_order_lines(run):
    order_lines = [
        make_order(),
        make_order(order_status="CLOSED"),
        make_order(product_name="Splint", order_item_total=300.0),
    ]
    coverage_df = run(analytics.procurement_spend_coverage, procurement_raw=order_lines)
    assert values(coverage_df, "total_lines", "reported_spend", "coverage_pct") == [
        (2, 100.0, 25.0)
    ]
