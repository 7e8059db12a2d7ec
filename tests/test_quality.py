"""Data quality rules and model tests: failure counts, stored results and failure reporting."""

import pytest
from supplyops.quality.evaluation import evaluate_rules
from supplyops.quality.rules import (
    ACCEPTED_VALUES,
    DUPLICATE,
    FRESHNESS,
    NULL_CHECK,
    RANGE,
    WARN,
    Rule,
)
from tests.rows import parse_utc, count, make_raw_df, values

CHECKED_AT = parse_utc("2024-07-01 03:00")


@pytest.fixture
def counts(spark):
    rows = [
        count(),
        count(category=None, unit_cost=None),
        count(category=None, unit_cost=9.0),
        count(category="x"),
    ]
    return make_raw_df(spark, "inventory_raw", rows)


def test_counts_failed_records_for_each_rule_type(counts):
    rules = [
        Rule("1", NULL_CHECK, "category"),
        Rule("2", DUPLICATE, key_columns=("item_id", "category"), severity=WARN),
        Rule("3", RANGE, "unit_cost", min_value=2.5, max_value=8.9),
        Rule("4", RANGE, "unit_cost"),
        Rule("5", ACCEPTED_VALUES, "category", accepted_values=("Dressings", "X")),
        Rule("6", FRESHNESS, "landed_at", max_age_hours=2),
        Rule("7", FRESHNESS, "landed_at", max_age_hours=1),
    ]
    assert values(
        evaluate_rules(counts, rules, CHECKED_AT),
        "rule_id",
        "failed_records",
        "pass_rate",
        "status",
    ) == [
        ("1", 2, 50.0, "FAIL"),
        ("2", 1, 75.0, "WARN"),
        ("3", 1, 75.0, "FAIL"),
        ("4", 0, 100.0, "PASS"),
        ("5", 1, 75.0, "FAIL"),
        ("6", 0, 100.0, "PASS"),
        ("7", 1, 0.0, "FAIL"),
    ]


def test_invalid_rules_are_logged_and_skipped(counts, caplog):
    rules = [
        Rule("unknown type", "REGEX", "category"),
        Rule("no column", NULL_CHECK, "colour"),
        Rule("wrong type", RANGE, "category", min_value=0),
        Rule("inactive", NULL_CHECK, "category", is_active=False),
        Rule("usable", NULL_CHECK, "item_id"),
    ]
    assert values(evaluate_rules(counts, rules, CHECKED_AT), "rule_id") == ["usable"]
    assert [record.args[0] for record in caplog.records] == [
        "unknown type",
        "no column",
        "wrong type",
    ]
    assert evaluate_rules(counts, rules[:-1], CHECKED_AT).isEmpty()
