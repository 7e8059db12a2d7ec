"""Compare exact queries that cannot be expressed in SQL with brute-force Python implementations."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supplyops.analytics.queries import supplier_duplicate_groups
from tests.rows import values

CHECKED_AT = datetime(2024, 7, 1, 3)
SOURCE_ID_COLUMNS = {
    "inventory": "item_id",
    "shipments": "id",
    "procurement": "order_id",
}
RULE_TYPE_CHECKS = {
    "NULL_CHECK": lambda data_type: True,
    "DUPLICATE": lambda data_type: True,
    "RANGE": lambda data_type: pa.types.is_integer(data_type)
    or pa.types.is_floating(data_type),
    "ACCEPTED_VALUES": pa.types.is_string,
    "FRESHNESS": pa.types.is_timestamp,
}


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_rule_columns(rule: dict) -> list[str]:
    return (
        rule["key_columns"]
        if rule["rule_type"] == "DUPLICATE" and rule["key_columns"]
        else [rule["column_name"]]
    )


def iter_feeds_with_rules(data_dir: str):
    configured_rules = pq.read_table(f"{data_dir}/quality_rules.parquet").to_pylist()
    for entity in SOURCE_ID_COLUMNS:
        table = pq.read_table(f"{data_dir}/{entity}_raw.parquet")
        column_types = {field.name: field.type for field in table.schema}
        rules = [
            rule
            for rule in configured_rules
            if rule["is_active"]
            and rule["entity"] == entity
            and rule["rule_type"] in RULE_TYPE_CHECKS
            if all(
                name in column_types
                and RULE_TYPE_CHECKS[rule["rule_type"]](column_types[name])
                for name in get_rule_columns(rule)
            )
        ]
        yield entity, table.to_pylist(), rules


def violates_rule(rule: dict, row: dict) -> bool:
    value = row[rule["column_name"]]
    min_value = rule["min_value"]
    max_value = rule["max_value"]
    if value is None:
        return rule["rule_type"] == "NULL_CHECK"
    if rule["rule_type"] == "RANGE":
        return (min_value is not None and value < min_value) or (
            max_value is not None and value > max_value
        )
    return rule["rule_type"] == "ACCEPTED_VALUES" and value not in (
        rule["accepted_values"] or ()
    )


def failed_records(rule: dict, rows: list[dict]) -> int:
    if rule["rule_type"] == "DUPLICATE":
        return len(rows) - len(
            {tuple(row[name] for name in get_rule_columns(rule)) for row in rows}
        )
    if rule["rule_type"] == "FRESHNESS":
        cutoff = CHECKED_AT - timedelta(
            hours=25 if rule["max_age_hours"] is None else rule["max_age_hours"]
        )
        return int(not any(row[rule["column_name"]] >= cutoff for row in rows))
    return sum(violates_rule(rule, row) for row in rows)


def test_supplier_duplicate_groups(spark, data_dir):
    clusters: list[set] = []
    for row in pq.read_table(f"{data_dir}/suppliers_raw.parquet").to_pylist():
        normalizers = {
            "supplier_id": str.upper,
            "supplier_name": str.upper,
            "contact_email": str.lower,
        }
        attributes = {
            name: normalize((row[name] or "").strip(" "))
            for name, normalize in normalizers.items()
        }
        if attributes["supplier_id"]:
            match_keys = {attribute for attribute in attributes.items() if attribute[1]}
            merged_cluster = match_keys.union(
                *(cluster for cluster in clusters if cluster & match_keys)
            )
            clusters = [cluster for cluster in clusters if not cluster & match_keys] + [
                merged_cluster
            ]
    groups = [
        [value for name, value in cluster if name == "supplier_id"]
        for cluster in clusters
    ]
    expected = sorted(
        (supplier_id, min(ids), len(ids)) for ids in groups for supplier_id in ids
    )
    assert (
        values(
            supplier_duplicate_groups(spark, data_dir),
            "supplier_id",
            "group_id",
            "group_size",
        )
        == expected
    )
