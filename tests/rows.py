"""Factories for raw input rows. Each returns a valid row, and tests override the fields they need.

All names, IDs and addresses are synthetic.
"""

import csv
from collections.abc import Iterable
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from supplyops.operators.spines import create_local_df
from supplyops.schemas import RAW_SCHEMAS

RUN_DATE = date(2024, 6, 30)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


DEFAULT_LANDED_AT = parse_utc("2024-07-01 01:00")


def count(**overrides) -> dict:
    return {
        "item_id": "ITM1",
        "item_name": "Gauze",
        "category": "Dressings",
        "hospital_id": "HOSP-ALPH",
        "supplier_id": "SUP-757602",
        "quantity_on_hand": 20,
        "reorder_level": 10,
        "safety_stock": 5,
        "unit_cost": 2.5,
        "last_restocked_date": "2024-04-01",
        "record_date": "2024-06-30",
        "landed_at": DEFAULT_LANDED_AT,
    } | overrides


def make_shipment(**overrides) -> dict:
    return {
        "id": "S1",
        "country": "Alphaland",
        "shipment_mode": "Air",
        "po_sent_to_vendor_date": "6/3/2024",
        "scheduled_delivery_date": "2024-06-10",
        "delivered_to_client_date": "10-Jun-24",
        "product_group": "ARV",
        "vendor": "ABC",
        "item_description": "Gauze",
        "line_item_quantity": 4,
        "line_item_value": 10.0,
        "unit_price": 2.5,
        "freight_cost_usd": 3.0,
        "landed_at": DEFAULT_LANDED_AT,
    } | overrides


def make_order(**overrides) -> dict:
    return {
        "order_id": 1,
        "order_date_dateorders": "6/3/2024 9:05",
        "order_status": "COMPLETE",
        "order_item_quantity": 2,
        "order_item_total": 100.0,
        "shipping_mode": "First Class",
        "late_delivery_risk": 0,
        "category_name": "Dressings",
        "department_name": "ABC",
        "product_name": "Gauze",
        "product_price": 50.0,
        "customer_id": 7,
        "customer_state": "Alphaland",
        "landed_at": DEFAULT_LANDED_AT,
    } | overrides


def supplier(**overrides) -> dict:
    return {
        "supplier_id": "SUP-757602",
        "supplier_name": "ABC",
        "supplier_type": "GPO",
        "contact_email": "sales@abc.example",
        "payment_terms": "NET30",
        "reliability_tier": "GOLD",
        "reliability_score": Decimal("80.00"),
        "is_active": True,
        "landed_at": parse_utc("2024-01-01 00:00"),
    } | overrides


def hospital(**overrides) -> dict:
    return {
        "hospital_id": "HOSP-ALPH",
        "hospital_name": "Alpha General",
        "hospital_region": "North",
        "is_active": True,
    } | overrides


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the raw table's schema, filling missing columns with null."""
    schema = RAW_SCHEMAS[table_name]
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write raw rows to Parquet with timezone-naive UTC timestamps, as the source systems do."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(RAW_SCHEMAS[table_name], timestamp_utc=False)
        ),
        path,
    )
    return str(path)


def write_csv(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write raw rows to a CSV file with a header, omitting the `landed_at` column."""
    path.parent.mkdir(parents=True, exist_ok=True)
    fields = [
        column for column in RAW_SCHEMAS[table_name].names if column != "landed_at"
    ]
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file, fields, extrasaction="ignore", doublequote=False, escapechar="\\"
        )
        writer.writeheader()
        writer.writerows(rows)


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every raw input table to `folder`. Tables that are not provided are written empty."""
    for table_name in RAW_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def write_valid_inputs(folder: Path, **overrides: Iterable[dict]) -> str:
    """Write default inputs that pass all quality gates and tests, replacing any tables given in `overrides`."""
    tables = {
        "inventory_raw": [count()],
        "shipments_raw": [make_shipment()],
        "procurement_raw": [make_order()],
        "suppliers_raw": [supplier()],
        "hospitals_raw": [hospital()],
    }
    return write_inputs(folder, **tables | overrides)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=nulls_last)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))
