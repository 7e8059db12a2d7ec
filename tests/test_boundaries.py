"""Boundary-value tests for the business rules, with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from supplyops.analytics import queries as analytics
from supplyops.curation import queries as curation
from supplyops.kpis import measures
from supplyops.kpis import queries as kpis
from supplyops.quality import queries as quality
from supplyops.warehouse import queries as warehouse
from tests.rows import (
    parse_utc,
    write_valid_inputs,
    count,
    hospital,
    make_order,
    make_shipment,
    supplier,
    values,
)

ONE_MICROSECOND = timedelta(microseconds=1)
APRIL, MAY, JUNE = (date(2024, month, 1) for month in (4, 5, 6))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_valid_inputs(tmp_path, **tables))


def make_delivered_shipment(
    shipment_id: str,
    sent_date: str,
    planned_days: int,
    actual_days: int | None,
    **overrides,
) -> dict:
    def add_days(days: int) -> str:
        return (date.fromisoformat(sent_date) + timedelta(days)).isoformat()

    delivered_date = None if actual_days is None else add_days(actual_days)
    dates = {
        "scheduled_delivery_date": add_days(planned_days),
        "delivered_to_client_date": delivered_date,
    }
    return make_shipment(
        id=shipment_id, po_sent_to_vendor_date=sent_date, **dates, **overrides
    )


def test_source_freshness_warns_after_25_hours_and_errors_after_49(run):
    landed_at = parse_utc("2024-06-28 02:00")
    checks_df = run(
        quality.source_freshness,
        inventory_raw=[count(landed_at=landed_at)],
        shipments_raw=[make_shipment(landed_at=landed_at - ONE_MICROSECOND)],
        procurement_raw=[
            make_order(landed_at=parse_utc("2024-06-29 03:00")),
            make_order(landed_at=parse_utc("2024-06-29 03:00") + ONE_MICROSECOND),
        ],
    ).filter(col("check_date").between("2024-06-28", "2024-06-30"))
    assert [
        row[2:]
        for row in values(checks_df, "entity", "check_date", "new_rows", "status")
    ] == [
        *[(1, "PASS"), (0, "PASS"), (0, "WARN")],
        *[(0, "MISSING"), (1, "PASS"), (1, "PASS")],
        *[(1, "PASS"), (0, "WARN"), (0, "ERROR")],
    ]


def test_freshness_gate_considers_only_curated_rows(run):
    stale_landed_at = parse_utc("2024-06-29 02:00")
    checks_df = run(
        quality.source_freshness_gate,
        inventory_raw=[
            count(landed_at=parse_utc("2024-06-30 02:00")),
            count(item_id=None),
        ],
        shipments_raw=[
            make_shipment(landed_at=stale_landed_at),
            make_shipment(delivered_to_client_date=None),
        ],
        procurement_raw=[make_order(landed_at=parse_utc("2024-07-01 04:30"))],
    )
    assert [
        row[2:]
        for row in values(
            checks_df, "check_date", "entity", "age_hours", "status", "gate_passed"
        )
    ] == [
        *[(25.0, "PASS", True), (-1.5, "PASS", True), (49.0, "WARN", True)],
        *[(49.0, "WARN", False), (22.5, "PASS", False), (73.0, "ERROR", False)],
    ]


def test_inventory_is_late_only_after_3am_cutoff(run):
    inventory_rows = [
        count(
            record_date="2024-06-27",
            landed_at=parse_utc("2024-06-28 03:00"),
            category=None,
        ),
        count(
            record_date="2024-06-27",
            landed_at=parse_utc("2024-06-30 03:00"),
            category="",
            item_id="B",
        ),
        count(
            record_date="2024-06-28",
            landed_at=parse_utc("2024-06-29 03:00") + ONE_MICROSECOND,
        ),
        count(record_date="2024-06-29", quantity_on_hand=-1),
        count(landed_at=parse_utc("2024-06-01 00:00")),
    ]
    gate_df = run(
        quality.inventory_partition_gate, inventory_raw=inventory_rows
    ).filter("run_date >= '2024-06-27'")
    assert [
        row[1:]
        for row in values(gate_df, "run_date", "row_count", "partition_count", "status")
    ] == [
        (2, 1, "PASS"),
        (1, 1, "BACKFILLED"),
        (0, 0, "MISSING"),
        (1, 1, "PASS"),
    ]
    profile_df = run(
        quality.feed_lateness_profile, inventory_raw=inventory_rows
    ).filter("entity = 'inventory'")
    assert values(profile_df, "nights_late", "row_count", "covered_pct") == [
        (0, 2, 50.0),
        (1, 1, 75.0),
        (2, 1, 100.0),
    ]


@pytest.mark.parametrize(
    ("kpi", "met", "missed", "alerts"),
    [
        ("inventory_fill_rate_pct", [95], [90, 94.99], [89.99]),
        ("stockout_pct", [2], [2.01], []),
        ("shipment_sla_pct", [90], [89.99], []),
        ("avg_delivery_days", [5], [5.01], []),
        ("cost_variance_pct", [-5, 5], [-10.01, -5.01, 5.01, 10], [10.01]),
        ("operational_health_score", [88], [87.99], []),
    ],
)
def test_kpi_targets_are_inclusive_and_alert_thresholds_are_exclusive(
    spark, kpi, met, missed, alerts
):
    df = spark.range(1).select(
        explode(lit([float(value) for value in met + missed + alerts])).alias(kpi)
    )
    assert values(df.filter(measures.meets_target(kpi)), kpi) == met
    assert values(df.filter(measures.breaches_alert_limit(kpi)), kpi) == alerts


def test_delivery_trend_compares_only_consecutive_calendar_months(run):
    shipments = [
        make_delivered_shipment("A", "2024-03-31", 1, 2),
        make_delivered_shipment("B", "2024-05-01", 3, 3),
        make_delivered_shipment("C", "2024-06-30", 1, 2),
    ]
    shipments += [
        make_delivered_shipment("D", "2024-06-01", 1, None),
        make_delivered_shipment("E", "2024-06-01", 9, 9, product_group="other"),
    ]
    shipments.append(
        make_delivered_shipment("F", "2024-06-01", 5, 5, product_group="ACT")
    )
    trend_df = run(kpis.delivery_time_trend, shipments_raw=shipments)
    assert values(
        trend_df,
        "priority",
        "month_start",
        "delayed_change",
        "avg_delivery_days",
        "meets_target",
    ) == [
        ("CRITICAL", date(2024, 3, 1), None, 2, True),
        ("CRITICAL", MAY, None, 3, False),
        ("CRITICAL", JUNE, 1, 2, True),
        ("LOW", JUNE, None, 9, None),
        ("STANDARD", JUNE, None, 5, True),
    ]


def test_null_hospital_segment_is_distinct_from_all_hospitals_rollup(run):
    shipments = [
        make_delivered_shipment(str(i), "2024-06-03", min(i, 1), 1) for i in range(10)
    ]
    segments_df = run(
        kpis.shipment_sla_segments,
        shipments_raw=[
            *shipments,
            make_delivered_shipment("X", "2024-06-03", 0, 1, country=None),
        ],
    )
    expected = [
        (False, "HOSP-ALPH", 10, True),
        (False, None, 1, False),
        (True, None, 11, False),
    ]
    actual = values(
        segments_df, "all_hospitals", "hospital_id", "total_shipments", "meets_target"
    )
    assert actual == [row for row in expected for _ in range(4)]


def test_turnover_averages_inventory_value_per_item_before_summing(run):
    inventory_rows = [
        count(record_date=f"2024-06-0{day}", quantity_on_hand=4 * day)
        for day in (1, 2, 3)
    ]
    inventory_rows += [
        count(item_id="B", quantity_on_hand=12),
        count(record_date="2024-05-01", quantity_on_hand=0),
    ]
    shipments = [
        make_shipment(),
        make_shipment(id="2", item_description=None),
        make_shipment(id="3", item_description="Never counted"),
    ]
    turnover_df = run(
        kpis.inventory_turnover, inventory_raw=inventory_rows, shipments_raw=shipments
    )
    assert values(
        turnover_df,
        "month_start",
        "category",
        "cogs",
        "avg_inventory_value",
        "turnover_ratio",
    ) == [
        (MAY, "DRESSINGS", 0, 0, None),
        (JUNE, "ARV", 10, None, None),
        (JUNE, "DRESSINGS", 10, 50, 0.2),
        (JUNE, None, 10, None, None),
    ]


def test_life_critical_product_below_safety_stock_is_shortage_not_stockout(run):
    stock_levels = [
        ("2024-04-01", 5),
        ("2024-05-01", 4),
        ("2024-06-01", 0),
        ("2024-06-02", 9),
    ]
    inventory_rows = [
        count(record_date=day, quantity_on_hand=quantity)
        for day, quantity in stock_levels
    ]
    inventory_rows.append(
        count(
            item_id="B", item_name="Splint", hospital_id="HOSP-BETA", quantity_on_hand=0
        )
    )
    tables = {
        "inventory_raw": inventory_rows,
        "shipments_raw": [make_shipment(first_line_designation="TRUE")],
    }
    shortages = values(
        run(kpis.critical_shortage_counts, **tables),
        "record_date",
        "critical_shortage_count",
        "meets_target",
    )
    assert [row[1:] for row in shortages] == [
        (0, True),
        (1, False),
        (1, False),
        (0, True),
        (1, True),
    ]
    rates_df = run(kpis.life_critical_stockout_rate, **tables)
    expected_by_month = [
        (APRIL, 0, "MET"),
        (MAY, 0, "MET"),
        (JUNE, 50, "MISSED"),
        (None, 25, "MISSED"),
    ]
    assert values(
        rates_df, "hospital_id", "month_start", "life_critical_stockout_pct", "status"
    ) == [
        *(("HOSP-ALPH", *row) for row in expected_by_month),
        *(("HOSP-BETA", month, None, "NO_DATA") for month in (JUNE, None)),
        *((None, *row) for row in expected_by_month),
    ]


def test_orphan_keys_include_unknown_and_inactive_but_not_null(run):
    inventory_rows = [
        count(hospital_id="HOSP-SHUT", record_date=day, supplier_id=None)
        for day in ("2024-05-01", "2024-06-01")
    ]
    orphans_df = run(
        warehouse.orphan_keys,
        inventory_raw=[
            *inventory_rows,
            count(supplier_id="", record_date="2024-04-01"),
        ],
        procurement_raw=[
            make_order(product_name="Splint", order_date_dateorders="2024-06-01")
        ],
        hospitals_raw=[hospital(), hospital(hospital_id="HOSP-SHUT", is_active=None)],
    )
    assert values(orphans_df, *orphans_df.columns) == [
        ("fact_inventory", "dim_hospital", "HOSP-SHUT", "INACTIVE", 2, MAY, JUNE),
        ("fact_inventory", "dim_supplier", "", "UNKNOWN", 1, APRIL, APRIL),
        ("fact_procurement", "dim_product", "SPLINT", "UNKNOWN", 1, JUNE, JUNE),
    ]


def test_shipment_due_on_run_date_is_not_overdue(run):
    inventory_rows = [
        count(hospital_id=hospital_id, quantity_on_hand=quantity)
        for hospital_id, quantity in {"HOSP-ALPH": 0, "B": 31, "C": 30, "D": 4}.items()
    ]
    shipments = [
        make_delivered_shipment(str(days), "2024-06-28", days, None)
        for days in (1, 2, 3)
    ] + [make_shipment()]
    cover_df = run(
        analytics.shortage_inbound_cover,
        inventory_raw=inventory_rows,
        shipments_raw=shipments,
    )
    assert values(cover_df, "hospital_id", *cover_df.columns[4:]) == [
        ("D", 0, 0, 0, None, 1),
        ("HOSP-ALPH", 3, 12, 1, date(2024, 6, 30), 1),
    ]


def test_supplier_scorecard_joins_facts_without_fan_out(run):
    scorecard_df = run(
        analytics.supplier_scorecard,
        inventory_raw=[
            count(),
            count(item_id="B", quantity_on_hand=0),
            count(item_id="C", supplier_id="SUP-L1"),
        ],
        shipments_raw=[
            make_delivered_shipment(str(days), "2024-06-03", 1, days)
            for days in (1, 2, None)
        ],
        procurement_raw=[make_order(), make_order(order_id=2, order_status="CANCELED")],
    )
    assert values(scorecard_df, *scorecard_df.columns) == [
        ("SUP-757602", "ABC", "GPO", 2, 1, 2, 50, 30, 2, 200),
        ("SUP-L1", None, None, 1, 0, 0, None, 0, 0, 0),
    ]


def test_crosswalks_report_supplier_name_variants_and_hospital_id_collisions(run):
    vendor_countries = [
        ("ABC", "Alphaland"),
        ("ABC", " alphaland"),
        ("abc ", "Alphaville"),
        (None, None),
        (None, "404"),
    ]
    shipments = [
        make_shipment(vendor=vendor, country=country)
        for vendor, country in vendor_countries
    ]
    tables = {
        "shipments_raw": shipments,
        "procurement_raw": [make_order(customer_state=None)],
    }
    suppliers_df = run(curation.supplier_id_crosswalk, **tables)
    assert values(
        suppliers_df,
        "feed",
        "source_name",
        "supplier_name",
        "row_count",
        "ids_for_name",
        "names_for_id",
    ) == [
        ("procurement", "ABC", "ABC", 1, 2, 1),
        ("shipments", "ABC", "ABC", 2, 2, 1),
        ("shipments", "abc ", "ABC", 1, 2, 1),
    ]
    assert values(
        run(curation.hospital_id_crosswalk, **tables),
        "place",
        "hospital_id",
        "places_for_id",
        "is_listed",
    ) == [
        (" alphaland", "HOSP-ALPH", 2, True),
        ("404", "HOSP-", 1, False),
        ("Alphaland", "HOSP-ALPH", 2, True),
        ("Alphaville", "HOSP-ALPH", 2, True),
        ("UNK", "HOSP-UNK", 1, False),
        (None, None, 0, False),
    ]


def test_quarantine_summary_counts_one_reason_per_row_and_all_violations(run):
    inventory_rows = [
        count(item_id=None, quantity_on_hand=-1),
        count(quantity_on_hand=-1),
        count(quantity_on_hand=0, unit_cost=0.0),
    ]
    summary_df = run(
        curation.quarantine_reason_summary, inventory_raw=inventory_rows
    ).filter("entity = 'inventory'")
    assert values(
        summary_df, "quarantine_reason", "quarantined_count", "violation_count"
    ) == [
        ("INVALID_UNIT_COST", 0, 0),
        ("MISSING_HOSPITAL_ID", 0, 0),
        ("MISSING_ITEM_ID", 1, 1),
        ("NEGATIVE_QUANTITY", 1, 2),
    ]


def test_sla_includes_last_promised_day_and_groups_by_ship_and_delivery_weekday(run):
    lead_times = [(2, 2), (3, 3), (2, 3), (1, 2), (9, None)]
    shipments = [
        make_delivered_shipment(str(i), "2024-06-06", *case)
        for i, case in enumerate(lead_times)
    ]
    promised_sla_df = run(analytics.sla_by_promised_days, shipments_raw=shipments)
    assert values(promised_sla_df, *promised_sla_df.columns) == [
        (JUNE, "CRITICAL", 2, 4, 1, 1, 50, 50)
    ]
    weekday_sla_df = run(analytics.sla_by_weekday, shipments_raw=shipments)
    assert values(weekday_sla_df, *weekday_sla_df.columns) == [
        ("DELIVERY", 0, "Sunday", True, 2, 50, 3),
        ("DELIVERY", 6, "Saturday", True, 2, 50, 2),
        ("SHIP", 4, "Thursday", False, 4, 50, 2.5),
    ]


def test_supplier_tier_duration_ignores_changes_to_other_attributes(run):
    extracts = [
        (1, "GOLD", True),
        (2, "GOLD", False),
        (4, "SILVER", False),
        (5, "PLATINUM", False),
    ]
    supplier_rows = [
        supplier(
            landed_at=parse_utc(f"2024-0{month}-01 00:00"),
            reliability_tier=tier,
            is_active=is_active,
        )
        for month, tier, is_active in extracts
    ]
    changes_df = run(analytics.supplier_tier_changes, suppliers_raw=supplier_rows)
    assert values(changes_df, *changes_df.columns) == [
        (APRIL, "GOLD", "SILVER", 1, 91, "DOWN"),
        (MAY, "SILVER", "PLATINUM", 1, 30, "UP"),
    ]


def test_overstock_streak_spans_date_gaps_until_status_changes(run):
    stock_levels = {
        "2024-04-01": 40,
        "2024-04-02": 30,
        "2024-05-01": 31,
        "2024-06-01": 33,
        "2024-07-01": 0,
    }
    inventory_rows = [
        count(record_date=day, quantity_on_hand=quantity)
        for day, quantity in stock_levels.items()
    ]
    inventory_rows += [
        count(item_id="B", record_date="2024-04-01", quantity_on_hand=99),
        count(item_id="B"),
    ]
    exposure_df = run(analytics.overstock_exposure, inventory_raw=inventory_rows * 2)
    assert values(exposure_df, *exposure_df.columns[3:]) == [
        (JUNE, 33, 3, Decimal("7.5"), MAY, 31)
    ]
