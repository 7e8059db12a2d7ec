"""Compare the generic operators with plain Python implementations on small random tables."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import bool_and, col, count, desc, expr, md5
from pyspark.sql.types import DecimalType

from supplyops.operators import joins
from supplyops.operators.components import find_component_roots
from supplyops.operators.dedup import keep_first, tiebreak_order
from supplyops.operators.evolution import SchemaChanges, align_to_schema
from supplyops.operators.history import build_observations, build_scd2_versions
from supplyops.operators.ranking import with_row_number, top_n
from supplyops.operators.spines import create_local_df
from supplyops.schemas import BIGINT, INT, STRING, schema_of
from tests.rows import nulls_last, values


@pytest.fixture
def table(spark):
    """Return a factory for multi-partition DataFrames with integer columns."""
    return lambda names, rows: create_local_df(
        spark, rows, schema_of(**dict.fromkeys(names.split(), INT))
    ).repartition(3)


def random_rows(size: int, *limits: int) -> list[tuple]:
    rng = random.Random(size)
    return [
        tuple(rng.choice([*range(limit), None]) for limit in limits)
        for _ in range(size)
    ]


def test_keep_first_returns_first_row_per_key(table):
    rows = random_rows(200, 30, 3, 3)
    expected = {
        min((row for row in rows if row[0] == key), key=nulls_last)
        for key, _, _ in rows
    }
    deduped_df = keep_first(table("k a b", rows), ["k"], tiebreak_order(["a", "b"]))
    assert values(deduped_df, "k", "a", "b") == sorted(expected, key=nulls_last)


def test_key_filters_split_rows_with_null_safe_matching(table):
    rows, keys = random_rows(60, 4, 4), [(1, 2), (None, 0), (None, None), (9, 9)]
    matched = sorted((row for row in rows if row in keys), key=nulls_last)
    unmatched = sorted((row for row in rows if row not in keys), key=nulls_last)
    rows, duplicate_keys_df, distinct_keys_df = (
        table("a b", rows),
        table("a b", keys * 2),
        table("a b", keys),
    )
    assert values(joins.having_keys(rows, duplicate_keys_df), "a", "b") == matched
    assert values(joins.lacking_keys(rows, duplicate_keys_df), "a", "b") == unmatched
    flagged_df = joins.flag_matching_keys(rows, distinct_keys_df, "found")
    assert [
        values(flagged_df.filter(condition), "a", "b")
        for condition in ("found", "NOT found")
    ] == [matched, unmatched]


def test_merge_aggregates_matches_null_keys(table):
    merged_df = joins.merge_aggregates(
        ["k"], table("k a", [(1, 10), (None, 20)]), table("k b", [(2, 30), (None, 40)])
    )
    assert values(merged_df, "k", "a", "b") == [
        (1, 10, None),
        (2, None, 30),
        (None, 20, 40),
    ]


def test_as_of_join_returns_version_valid_at_event_time(table):
    events = [(key, time) for key in (1, 2, 3, None) for time in range(6)]
    history = [(1, 1, 10), (1, 3, None), (1, 5, 30), (2, 4, 40), (None, 0, 50)]

    def get_value_as_of(key, time):
        matches = [
            value
            for row_key, valid_from, value in history
            if key is not None and row_key == key and valid_from <= time
        ]
        return matches[-1] if matches else None

    joined_df = joins.join_as_of(
        table("k t", events), table("k t v", history), "k", "t"
    )
    assert values(joined_df, "k", "t", "v") == [
        (key, time, get_value_as_of(key, time)) for key, time in events
    ]


def test_only_tracked_column_changes_create_scd2_versions(table):
    extracts = [
        (1, 1, None, 0),
        (1, 2, None, 9),
        (1, 3, 7, 9),
        (1, 3, 8, 0),
        (1, 5, None, 1),
        (None, 1, 1, 1),
    ]
    history_df = build_scd2_versions(
        build_observations(table("k t tracked other", extracts), "k", "t"),
        "k",
        ["tracked"],
    )
    expected = [(1, 3, None, 0), (3, 5, 7, 9), (5, None, None, 1)]
    assert values(history_df, "valid_from", "valid_to", "tracked", "other") == expected


def test_top_rows_are_numbered_in_order(table):
    df = table("v", [(value,) for value in range(50)])
    assert values(top_n(df, [desc("v")], 3, "rank"), "rank", "v") == [
        (1, 49),
        (2, 48),
        (3, 47),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    df = spark.range(200_000).withColumn("filler", md5(col("id").cast("string")))
    numbered_df = with_row_number(df, [desc("id")], "rank")
    assert numbered_df.agg(
        count("*"), bool_and(expr("rank + id = 200000"))
    ).first() == (200_000, True)


def test_connected_components_handle_long_chains_and_large_stars(table):
    nodes = list(range(400))
    random.Random(5).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    roots_df = find_component_roots(
        table("node parent", [(max(edge), min(edge)) for edge in edges * 2])
    )
    assert values(roots_df, "node", "parent") == sorted(expected)


def test_schema_changes_are_classified():
    stored_schema = schema_of(
        same=INT, gone=INT, wider=INT, narrower=BIGINT, money=DecimalType(10, 2)
    )
    target_schema = schema_of(
        money=DecimalType(14, 4), narrower=INT, wider=BIGINT, same=INT, new=STRING
    )
    assert SchemaChanges.between(stored_schema, target_schema) == SchemaChanges(
        ("new",), ("gone",), ("money", "wider"), ("narrower",)
    )
    assert not SchemaChanges.between(target_schema, target_schema)


def test_align_to_schema_adds_drops_and_casts_columns(table):
    aligned_df = align_to_schema(
        table("a b", [(1, 2)]), schema_of(c=STRING, a=DecimalType(5, 2))
    )
    assert aligned_df.collect() == [(None, Decimal("1.00"))]
