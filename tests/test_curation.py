"""Tests for each feed's curation rules, using hand-written rows and generated edge cases."""

import random
from datetime import date

import pytest
from supplyops.curation.feeds import FEEDS, INVENTORY, PROCUREMENT, SHIPMENTS
from tests.comparison import assert_same_rows, drop_audit_timestamps
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    RUN_DATE,
    parse_utc,
    count,
    make_raw_df,
    make_order,
    make_shipment,
    values,
    write_table,
)

YESTERDAY = date(2024, 6, 29)


@pytest.fixture
def curate(spark):
    return lambda feed, *rows: feed.curate(
        make_raw_df(spark, feed.raw_name, rows), RUN_DATE
    )


@pytest.mark.parametrize(
    ("feed", "row", "reasons"),
    [
        (INVENTORY, count(item_id=None, quantity_on_hand=-1), ["MISSING_ITEM_ID"]),
        (
            INVENTORY,
            count(quantity_on_hand=None, unit_cost=-0.01),
            ["INVALID_UNIT_COST"],
        ),
        (
            INVENTORY,
            count(
                item_id="", quantity_on_hand=None, unit_cost=None, record_date="soon"
            ),
            [],
        ),
        (
            SHIPMENTS,
            make_shipment(
                po_sent_to_vendor_date="2-Jun-24", scheduled_delivery_date=None
            ),
            ["INVALID_SHIP_DATE"],
        ),
        (SHIPMENTS, make_shipment(vendor=" ", delivered_to_client_date="lost"), []),
        (PROCUREMENT, make_order(order_item_quantity=0), ["INVALID_QUANTITY"]),
        (PROCUREMENT, make_order(order_item_quantity=None), []),
    ],
)
def test_row_is_accepted_or_rejected_with_first_failure_reason(
    spark, feed, row, reasons
):
    raw_df = make_raw_df(spark, feed.raw_name, [row])
    assert values(feed.rejected(raw_df), "quarantine_reason") == reasons
    assert feed.accepted(raw_df).count() == 1 - len(reasons)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_curation_is_unaffected_by_row_order_and_duplicates(spark, curate, feed):
    rows = generate_edge_case_tables()[feed.raw_name]
    shuffled_df = make_raw_df(
        spark, feed.raw_name, random.Random(1).sample(rows * 2, len(rows) * 2)
    ).repartition(5)
    assert_same_rows(
        drop_audit_timestamps(feed.curate(shuffled_df, RUN_DATE)),
        drop_audit_timestamps(curate(feed, *rows)),
    )


def test_stock_status_at_each_boundary(curate):
    inventory_rows = (
        count(item_id=str(quantity), quantity_on_hand=quantity)
        for quantity in (None, 4, 5, 9, 10, 30, 31)
    )
    assert values(
        curate(INVENTORY, *inventory_rows),
        "quantity_on_hand",
        "stock_status",
        "restock_urgency_score",
    ) == [
        (0, "STOCKOUT", 100),
        (4, "CRITICAL_LOW", 80),
        (5, "LOW", 50),
        (9, "LOW", 50),
        (10, "ADEQUATE", 10),
        (30, "ADEQUATE", 10),
        (31, "OVERSTOCK", 10),
    ]


def test_deduplication_prefers_latest_restock_then_latest_arrival_then_lowest_values(
    curate,
):
    curated_df = curate(
        INVENTORY,
        count(quantity_on_hand=1, last_restocked_date=None),
        count(quantity_on_hand=2, last_restocked_date="2024-03-01"),
        count(quantity_on_hand=3, landed_at=parse_utc("2024-06-30 01:00")),
        count(quantity_on_hand=4),
        count(quantity_on_hand=5),
        count(quantity_on_hand=6, record_date="06/30/2024"),
    )
    expected = [("ITM1-HOSP-ALPH-06/30/2024", 6), ("ITM1-HOSP-ALPH-20240630", 4)]
    assert values(curated_df, "inventory_id", "quantity_on_hand") == expected


def test_delivery_outcome_at_each_boundary(curate):
    delivery_dates = ("6/9/2024", "6/10/2024", "6/12/2024", "6/13/2024", None)
    curated_df = curate(
        SHIPMENTS,
        *(
            make_shipment(id=str(day), delivered_to_client_date=day)
            for day in delivery_dates
        )
    )
    assert values(
        curated_df, "delivery_delay_days", "is_sla_met", "delivery_performance"
    ) == [
        (-1, True, "EARLY"),
        (0, True, "ON_TIME"),
        (2, False, "SLIGHTLY_LATE"),
        (3, False, "SIGNIFICANTLY_LATE"),
        (None, None, "IN_TRANSIT"),
    ]


def test_procurement_keeps_latest_line_per_order_and_drops_customer_columns(curate):
    curated_df = curate(
        PROCUREMENT,
        make_order(order_date_dateorders="6/2/2024 23:59", order_item_total=1.0),
        make_order(
            order_item_total=10.1, order_status=" canceled", shipping_mode="same day"
        ),
        make_order(order_id=2, order_item_total=0.0),
    )
    actual = values(
        curated_df,
        "purchase_order_id",
        "budget_amount",
        "cost_variance_pct",
        "po_status",
        "approval_level",
    )
    assert actual == [
        ("PO-1", 10.61, -4.81, "CANCELLED", "STANDARD"),
        ("PO-2", 0.0, None, "RECEIVED", "DIRECTOR"),
    ]
    assert not [name for name in curated_df.columns if name.startswith("customer")]
