"""CASE expressions built from the lookup tables in the configuration."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_match(conditions: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition. A null condition does not match."""
    return _build_case_when(
        ((condition, label) for label, condition in conditions.items()), default
    )


def map_values(
    value: Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in ``mapping``, returning ``default`` for null or unmapped values."""
    return _build_case_when(
        ((value == key, result) for key, result in mapping.items()), default
    )


def assign_band(
    value: Column, lower_bounds: Mapping[str, float], default_band: str
) -> Column:
    """Return the first band whose inclusive lower bound the value meets. List bands from highest to lowest."""
    return first_match(
        {band: value >= lower_bound for band, lower_bound in lower_bounds.items()},
        default_band,
    )


def with_defaults(defaults: Mapping[str, Any]) -> dict[str, Column]:
    """Return expressions that replace nulls in each named column with its default."""
    return {name: coalesce(name, lit(value)) for name, value in defaults.items()}


def _build_case_when(branches: Iterable[tuple[Column, Any]], default: Any) -> Column:
    first, *rest = branches
    case_expr = when(*first)
    for condition, result in rest:
        case_expr = case_expr.when(condition, result)
    return case_expr if default is None else case_expr.otherwise(default)
