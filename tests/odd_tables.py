"""Small test tables full of edge cases: nulls, duplicates, ties, ID collisions and invalid dates.

Values are sampled from short lists, so keys collide often. All data is synthetic.
"""

import random
from datetime import date
from decimal import Decimal

from tests.rows import parse_utc

LANDING_TIMES = [
    parse_utc(time)
    for time in (
        "2024-04-30 01:00",
        "2024-05-01 03:00",
        "2024-06-01 02:59",
        "2024-07-01 01:00",
    )
]
NAMES = ["Gauze", " gauze", "Sérum", "Splint", "", "Swab " * 120, None]
PLACES = ["Alphaland", "alpha isles ", "Béta Coast", "Gamma", "Delta", "404", None]
VENDORS = ["ABC", "ABC", "abc ", "Médica", "", None]
SUPPLIER_IDS = ["SUP-757602", "sup-757602 ", "SUP-L1", "SUP-L2", "SUP-L3", "", None]
AMOUNTS = [0.0, 0.005, 1.005, 2.675, 10.1, 99.99995, 1234567.8912, -3.335, None]

# The dates that first appear in each batch, in LANDING_TIMES order.
COUNT_DATES = [
    ["2024-04-29", "04/29/2024", "2000-01-01", "2024-02-30", None],
    ["2024-04-30", "4/30/2024"],
    ["2024-05-31", "20240531"],
    ["2024-06-30", "06/30/2024", "2024-0630", "2031-01-01"],
]
SHIP_DATES = [
    ["4/10/2024", "2024-04-29", "29-Apr-24", "2000-01-01", "4/29/2024", "soon", None],
    ["4/30/2024"],
    ["2024-05-20", "5/31/2024"],
    ["6/29/2024", "29-JUN-24", "2204-06-29"],
]

INVENTORY_VALUES = {
    "item_id": ["A", "a ", "A-B", "É1", "é1", "C\t", "", None],
    "item_name": NAMES,
    "category": ["007", " a/b=c", "", None],
    "hospital_id": [
        "HOSP-ALPH",
        "hosp-alph ",
        "B-HOSP-ALPH",
        "HOSP-ALPH-20240630",
        "HOSP-GAMM",
        "HOSP-DELT",
        None,
    ],
    "supplier_id": SUPPLIER_IDS,
    "quantity_on_hand": [0, 1, 4, 9, 30, 31, 2_000_000_000, -1, None],
    "reorder_level": [10, 999_999_999, None],
    "safety_stock": [0, 5, None],
    "unit_cost": AMOUNTS,
    "last_restocked_date": ["2024-04-01", "04/01/2024", "2024-07-04", "never", None],
}
SHIPMENT_VALUES = {
    "id": [*(f"S{i}" for i in range(70)), "s1", "S1 ", "", None],
    "project_code": ["P1", "P2", None],
    "country": PLACES,
    "shipment_mode": ["Air", " air", "Truck", "Ocean", "", "tbd", None],
    "scheduled_delivery_date": [
        "5/2/2024",
        "2024-06-03",
        "2024-06-30",
        "7/4/2024",
        "3-Jun-24",
        None,
    ],
    "delivered_to_client_date": [
        "5/1/2024",
        "2-May-24",
        "2024-06-05",
        "6-jun-24",
        "31-Jun-24",
        None,
        None,
    ],
    "product_group": ["ARV", " hrdt", "ACT", "other", None],
    "sub_classification": ["Adult", "adult", None],
    "vendor": VENDORS,
    "item_description": [*NAMES, "Only shipped"],
    "dosage_form": ["Tablet", "Gel", None],
    "unit_of_measure_per_pack": [9, 10, None],
    "line_item_quantity": [0, 3, -2, 2_000_000_000, None],
    "line_item_value": [*AMOUNTS, 1e11],
    "unit_price": AMOUNTS,
    "manufacturing_site": ["Örebro", "Zug", None],
    "first_line_designation": ["TRUE", "true ", "Yes", "false", "false", None],
    "weight_kilograms": [0.0, 12.5, -1.0, None],
    "freight_cost_usd": AMOUNTS,
}
ORDER_VALUES = {
    "order_id": [*range(-1, 50), None],
    "order_date_dateorders": [
        "4/29/2024 0:00",
        "4/29/2024 23:59",
        "2024-06-30",
        "6/30/2024 24:00",
        "6/30/2024",
        None,
    ],
    "shipping_date_dateorders": ["05/01/2024 08:30", "2024-13-01", None],
    "order_status": ["COMPLETE", " pending", "SUSPECTED_FRAUD", "ON_HOLD", None],
    "order_item_quantity": [1, 5, 5, 0, None],
    "order_item_total": [*AMOUNTS, 0.1, 1e13],
    "shipping_mode": ["Same Day", "same day", "First Class", "Second Class", None],
    "days_for_shipment_scheduled": [2, 40_000, None],
    "late_delivery_risk": [0, 1, None],
    "category_name": ["Dressings", "general ", "", None],
    "department_name": VENDORS,
    "product_name": NAMES,
    "product_price": AMOUNTS,
    "customer_state": PLACES,
}
SUPPLIER_VALUES = {
    "supplier_id": SUPPLIER_IDS,
    "supplier_name": ["ABC", " abc", "Médica", "", None],
    "supplier_type": ["GPO", "gpo", "WHOLESALER", "BROKER", None],
    "country": [" Alphaland", " ", None],
    "contact_email": ["Sales@abc.example", None],
    "contract_end_dt": [date(2025, 1, 1), None],
    "preferred_flag": [True, False, None],
    "reliability_tier": ["GOLD", " gold", None],
    "reliability_score": [Decimal("80.00"), None],
    "is_active": [True, True, False, None],
    "landed_at": [
        parse_utc("2024-04-29 00:00"),
        parse_utc("2024-04-30 00:00:00.250"),
        *LANDING_TIMES[2:],
    ],
}
HOSPITALS = [
    {
        "hospital_id": "HOSP-ALPH",
        "hospital_name": "Alpha",
        "hospital_region": "North",
        "is_active": True,
    },
    {
        "hospital_id": "hosp-alph ",
        "hospital_name": "Alpha",
        "hospital_region": "South",
        "is_active": False,
    },
    {
        "hospital_id": "HOSP-GAMM",
        "hospital_name": "Gamma",
        "hospital_region": "North",
        "is_active": False,
    },
    {"hospital_id": "HOSP-BTAC", "hospital_name": "Beta", "is_active": None},
    {"hospital_id": "HOSP-IDLE", "hospital_name": "Idle", "is_active": True},
]
VIEWER_VALUES = {
    "principal_name": [
        "HOSP-ALPH",
        "hosp-alph",
        "HOSP-ALPH ",
        "HOSP-GAMM",
        "HOSP-DELT",
        "HOSP-IDLE",
        "ALL",
        "chief",
    ],
    "role_name": [
        "HospitalOpsUser",
        "HospitalOpsUser",
        "HospitalOpsUser",
        "Auditor",
        "ExecutiveViewer",
    ],
}
RULE_VALUES = {
    "rule_id": ["R1", "R2", "r3", "R10"],
    "rule_name": ["made up"],
    "entity": ["inventory", "inventory", "shipments", "procurement", "returns"],
    "rule_type": [
        "NULL_CHECK",
        "DUPLICATE",
        "RANGE",
        "ACCEPTED_VALUES",
        "FRESHNESS",
        "REGEX",
    ],
    "column_name": [
        "category",
        "unit_cost",
        "vendor",
        "unit_price",
        "order_id",
        "landed_at",
        "VENDOR",
        None,
    ],
    "key_columns": [["item_id", "hospital_id"], ["id", "id"], [], None],
    "min_value": [0.0, None],
    "max_value": [10.1, None],
    "accepted_values": [["007", "ABC", None], [], None],
    "max_age_hours": [1, 2, None],
    "severity": ["ERROR", "ERROR", "WARN"],
    "is_active": [True, True, True, False],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every raw input, keyed by table name."""
    random_choice = random.Random(seed).choice

    def sample_rows(column_values: dict[str, list], num_rows: int) -> list[dict]:
        rows = [
            {
                column: random_choice(options)
                for column, options in column_values.items()
            }
            for _ in range(num_rows)
        ]
        return rows + rows[::10]

    def sample_batches(
        column_values: dict[str, list],
        date_column: str,
        dates_by_batch: list[list],
        batch_size: int,
    ) -> list[dict]:
        rows, dates = [], []
        for landed_at, new_dates in zip(LANDING_TIMES, dates_by_batch):
            dates += new_dates
            rows += sample_rows(
                column_values
                | {date_column: dates + new_dates * 2, "landed_at": [landed_at]},
                batch_size,
            )
        return rows

    return {
        "inventory_raw": sample_batches(
            INVENTORY_VALUES, "record_date", COUNT_DATES, 150
        ),
        "shipments_raw": sample_batches(
            SHIPMENT_VALUES, "po_sent_to_vendor_date", SHIP_DATES, 80
        ),
        "procurement_raw": sample_rows(
            ORDER_VALUES | {"landed_at": LANDING_TIMES[:2]}, 160
        ),
        "suppliers_raw": sample_rows(SUPPLIER_VALUES, 40),
        "hospitals_raw": HOSPITALS + HOSPITALS[:1],
        "report_viewers": sample_rows(VIEWER_VALUES, 14),
        "quality_rules": sample_rows(RULE_VALUES, 150),
        "landing_lines": landing_lines(),
    }


# Deliberately malformed CSV files, keyed by entity and file name.
CSV_FILES = {
    ("inventory", "a.csv"): [
        "item_id,item_name,category,hospital_id,supplier_id,quantity_on_hand,reorder_level,safety_stock,unit_cost",
        'A,"Gauze, 5\\" wide", x ,H,S,12 boxes,7.5,3000000000,$3.20,2024-01-01,01/02/2024,surplus',
        'A,"",,H,S,-3,+4,"1,200",1e3',
        "",
        "   ",
        "B",
        "B",
    ],
    ("inventory", "header only.csv"): ["ITEM_NAME,ITEM_ID,NEVER FILLED"],
    ("shipments", "b.csv"): [
        "id,pq #,project code",
        "1,P,Q",
        "#2,Q,P" + ",3" * 35,
        ",,,",
    ],
    ("procurement", "c.csv"): [
        'Order Id,Order Date (DateOrders),Sales,SALES,,"Note/Remark, long"',
        "5000000000,1/2/2024 3:04,1.5,9,x,hello",
        "seven,,2",
    ],
    ("procurement", "d.csv"): [
        "SALES,ORDER ID",
        ".5,8,surplus",
        "n/a,99999999999999999999",
    ],
}


def landing_lines() -> list[dict]:
    return [
        {
            "entity": entity,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
            "landed_at": LANDING_TIMES[0],
        }
        for (entity, file_name), lines in CSV_FILES.items()
        for line_no, line in reversed(list(enumerate(lines, start=3)))
    ]
