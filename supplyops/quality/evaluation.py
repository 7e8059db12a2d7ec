"""Evaluate quality rules on a table in a single pass, plus one pass for each additional uniqueness key."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    posexplode,
    size,
    when,
    zeroifnull,
)

from supplyops.config import FRESHNESS_WARN_HOURS
from supplyops.functions.cases import first_match
from supplyops.functions.dates import hours_between
from supplyops.functions.numbers import rounded_percent
from supplyops.operators.dedup import KEY_HASH
from supplyops.operators.joins import merge_aggregates
from supplyops.operators.spines import create_local_df
from supplyops.quality.rules import DUPLICATE, ERROR, FRESHNESS, ROW_RULES, Rule, quoted
from supplyops.schemas import INT, STRING, schema_of

log = logging.getLogger(__name__)

_RULE_METADATA_SCHEMA = schema_of(
    rule_no=INT,
    rule_id=STRING,
    rule_name=STRING,
    rule_type=STRING,
    severity=STRING,
    checked=STRING,
)


def get_applicable_rules(rules: Iterable[Rule], df: DataFrame) -> list[Rule]:
    """Return the active rules compatible with the table's schema. Incompatible rules are logged and skipped."""
    applicable = []
    for rule in rules:
        if rule.is_active and (skip_reason := rule.obstacle(df.schema)):
            log.warning("skipping quality rule %s: %s", rule.rule_id, skip_reason)
        elif rule.is_active:
            applicable.append(rule)
    return applicable


def evaluate_rules(
    df: DataFrame,
    rules: Iterable[Rule],
    checked_at: datetime,
    hashed_key: Sequence[str] = (),
) -> DataFrame:
    """Return one row per applicable rule, with its failed record count, pass rate and status.

    ``hashed_key`` names the key that, together with its hash, `dedup.keep_first` has already partitioned the rows by.
    """
    rules = get_applicable_rules(rules, df)
    rules_by_name = {f"rule_{index}": rule for index, rule in enumerate(rules)}
    failure_counts = array(
        *(
            _failure_count(rule, name, checked_at)
            for name, rule in rules_by_name.items()
        )
    ).cast("array<bigint>")
    metrics = _compute_metrics(df, rules_by_name, tuple(hashed_key))
    results = metrics.select(
        "total_records", posexplode(failure_counts).alias("rule_no", "failed_records")
    )
    metadata = [
        (
            index,
            rule.rule_id,
            rule.rule_name,
            rule.rule_type,
            rule.severity,
            ", ".join(rule.columns),
        )
        for index, rule in enumerate(rules)
    ]
    return _with_rule_status(
        results.join(
            create_local_df(df.sparkSession, metadata, _RULE_METADATA_SCHEMA), "rule_no"
        )
    )


def split_by_rules(df: DataFrame, rules: Iterable[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split into rows that pass every row-level ERROR rule and rejected rows tagged with the rules they violate."""
    error_rules = [
        rule
        for rule in get_applicable_rules(rules, df)
        if rule.severity == ERROR and rule.rule_type in ROW_RULES
    ]
    violations = [when(rule.violation(), rule.rule_id) for rule in error_rules] or [
        lit(None).cast("string")
    ]
    failed_rule_ids = array_sort(array_distinct(array_compact(array(*violations))))
    failure_cols = {
        "failed_rule_ids": array_join(failed_rule_ids, ","),
        "failed_rule_count": size(failed_rule_ids),
    }
    is_valid = coalesce(*violations).isNull()
    return df.filter(is_valid), df.filter(~is_valid).withColumns(failure_cols)


def _compute_metrics(
    df: DataFrame, rules: Mapping[str, Rule], hashed_key: tuple[str, ...]
) -> DataFrame:
    """Return one row: ``total_records`` and a column per rule with its violation count, duplicate count or latest time."""
    unique_keys = {
        name: tuple(sorted(set(rule.columns)))
        for name, rule in rules.items()
        if rule.rule_type == DUPLICATE
    }
    first_key = next(iter(unique_keys.values()), ())
    rules_by_key: dict[tuple[str, ...], dict[str, Rule]] = {first_key: {}}
    for name, rule in rules.items():
        rules_by_key.setdefault(unique_keys.get(name, first_key), {})[name] = rule
    partition_keys = {hashed_key: (KEY_HASH, *hashed_key)} if hashed_key else {}
    first, *others = (
        _aggregate_metrics_by_key(df, partition_keys.get(key, key), key_rules)
        for key, key_rules in rules_by_key.items()
    )
    return (
        merge_aggregates([], first, *(other.drop("total_records") for other in others))
        if others
        else first
    )


def _aggregate_metrics_by_key(
    df: DataFrame, key_cols: Sequence[str], rules: Mapping[str, Rule]
) -> DataFrame:
    """Aggregate rule metrics per key, then across all keys."""
    per_key_aggs = [count("*").alias("_rows")]
    global_aggs = [zeroifnull(F.sum("_rows")).alias("total_records")]
    for name, rule in rules.items():
        if rule.rule_type == DUPLICATE:
            global_aggs.append(F.sum(col("_rows") - 1).alias(name))
        elif rule.rule_type == FRESHNESS:
            per_key_aggs.append(F.max(quoted(rule.column_name)).alias(name))
            global_aggs.append(F.max(name).alias(name))
        else:
            per_key_aggs.append(count_if(rule.violation()).alias(name))
            global_aggs.append(F.sum(name).alias(name))
    return df.groupBy(*map(quoted, key_cols)).agg(*per_key_aggs).agg(*global_aggs)


def _failure_count(rule: Rule, metric_col: str, checked_at: datetime) -> Column:
    if rule.rule_type != FRESHNESS:
        return zeroifnull(metric_col)
    max_age_hours = (
        FRESHNESS_WARN_HOURS if rule.max_age_hours is None else rule.max_age_hours
    )
    return when(
        hours_between(metric_col, lit(checked_at)) <= max_age_hours, 0
    ).otherwise(1)


def _with_rule_status(results: DataFrame) -> DataFrame:
    failed = col("failed_records")
    is_freshness = col("rule_type") == FRESHNESS
    # Freshness is a table-level check, so its pass rate is either 0% or 100%.
    total = when(is_freshness, 1).otherwise(greatest("total_records", lit(1)))
    status = first_match(
        {"PASS": failed == 0, "FAIL": col("severity") == ERROR}, "WARN"
    )
    return results.select(
        "rule_id",
        "rule_name",
        "rule_type",
        "severity",
        "total_records",
        failed,
        rounded_percent(total - failed, total).alias("pass_rate"),
        status.alias("status"),
        format_string(
            "%s on %s: %d of %d failed", "rule_type", "checked", failed, total
        ).alias("details"),
    )
