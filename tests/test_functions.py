"""Tests for column expressions, checked against literal values and Python's Decimal arithmetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from supplyops.functions import dates, keys, numbers, text
from supplyops.functions.cases import assign_band, map_values
from supplyops.operators.spines import create_local_df
from supplyops.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema_of
from supplyops.sources.raw import normalize_column_name
from tests.conditions import settings
from tests.rows import parse_utc, values


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to each input and returns the results keyed by input."""

    def evaluate_function(func, inputs, *types) -> dict:
        inputs, column_names = list(inputs), [
            f"argument_{i}" for i in range(len(types))
        ]
        rows = [
            (index, *(value if len(types) > 1 else [value]))
            for index, value in enumerate(inputs)
        ]
        input_df = create_local_df(
            spark, rows, schema_of(place=INT, **dict(zip(column_names, types)))
        )
        result_df = input_df.withColumn("result", func(*map(col, column_names)))
        return {
            inputs[index]: result
            for index, result in values(result_df, "place", "result")
        }

    return evaluate_function


def round_to_cents(amount: Decimal) -> float:
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("date_format", "spellings", "misfits"),
    [
        (
            "yyyy-MM-dd",
            ["2024-02-09"],
            ["2024-2-9", " 2024-02-09", "2024-02-09\n", "2024-02-09T00", "2023-02-29"],
        ),
        (
            "MM/dd/yyyy",
            ["02/09/2024"],
            ["2/9/2024", "02/09/24", "13/01/2024", "02/09/0000"],
        ),
        (
            "M/d/yyyy",
            ["2/9/2024", "02/09/2024"],
            ["2/30/2024", "5/6/24", "2/9/2024 ", "٢/٩/٢٠٢٤"],
        ),
        (
            "M/d/yyyy H:mm",
            ["2/9/2024 0:00", "02/09/2024 23:59"],
            ["2/9/2024", "2/9/2024 24:00", "2/9/2024 1:5"],
        ),
        (
            "d-MMM-yy",
            ["9-Feb-24", "09-FEB-24", "9-feb-24"],
            ["9-February-24", "30-Feb-24", "9-Foo-24"],
        ),
    ],
)
def test_parse_date_requires_full_format_match(
    evaluate, date_format, spellings, misfits
):
    expected = dict.fromkeys(spellings, date(2024, 2, 9)) | dict.fromkeys(
        [*misfits, "", None]
    )
    assert (
        evaluate(lambda value: dates.parse_date(value, [date_format]), expected, STRING)
        == expected
    )


def test_two_digit_years_parse_as_20xx(evaluate):
    parsed = evaluate(
        lambda value: dates.parse_date(value, ["d-MMM-yy"]), ["1-Jan-99"], STRING
    )
    assert parsed == {"1-Jan-99": date(2099, 1, 1)}


def test_utc_helpers_ignore_the_session_time_zone(spark, evaluate):
    timestamps = [parse_utc("2024-03-10 02:30"), parse_utc("1969-12-31 23:59:59.250")]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        utc_dates, utc_strings = (
            evaluate(func, timestamps, TIMESTAMP)
            for func in (dates.utc_date, dates.utc_text)
        )
    assert list(utc_dates.values()) == [date(2024, 3, 10), date(1969, 12, 31)]
    assert list(utc_strings.values()) == [
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59.25",
    ]


def test_months_before_crosses_year_boundaries():
    assert dates.months_before(date(2024, 1, 31), 2) == date(2023, 11, 1)
    assert dates.months_before(date(2024, 12, 5), -1) == date(2025, 1, 1)


def test_multiplication_is_exact_to_the_cent(evaluate):
    rng = random.Random(3)
    random_cases = [
        (rng.randrange(-(10**9), 10**9) / 10**4, rng.randrange(5000))
        for _ in range(2000)
    ]
    cases = [
        (1.005, 1),
        (2.675, 1),
        (-0.005, 1),
        (1234567.8912, 2_000_000_000),
        (5e12, 3),
        *random_cases,
    ]
    expected = {
        (amount, factor): round_to_cents(Decimal(repr(amount)) * factor)
        for amount, factor in cases
    }
    assert evaluate(numbers.times_in_cents, cases, DOUBLE, INT) == expected


def test_percentages_round_half_away_from_zero(evaluate):
    cases = [
        (part, total)
        for total in (*range(1, 40), 160, 4000)
        for part in range(-total, total + 1)
    ]
    expected = {
        (part, total): round_to_cents(Decimal(100 * part) / total)
        for part, total in cases
    }
    assert evaluate(numbers.rounded_percent, cases, BIGINT, BIGINT) == expected


@pytest.mark.parametrize(
    "function", [numbers.percent, numbers.rounded_percent, numbers.variance_percent]
)
def test_zero_or_null_divisor_returns_null(evaluate, function):
    assert set(
        evaluate(function, [(1, 0), (0, 0), (1, None)], BIGINT, BIGINT).values()
    ) == {None}


def test_exact_sum_has_no_floating_point_error(spark):
    amounts_df = spark.range(1000, numPartitions=7).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(numbers.exact_sum("amount")).first()[0] == 100


def test_supplier_id_hashes_name_without_normalization(evaluate):
    ids = evaluate(keys.supplier_id_of, ["ABC", "abc", "ABC ", None], STRING)
    assert (ids["ABC"], ids[None]) == ("SUP-757602", None)
    assert len(set(ids.values())) == 4


def test_hospital_id_uses_first_four_ascii_letters(evaluate):
    expected = {"d'Ar Vel": "HOSP-DARV", "Éire": "HOSP-IRE", "404": "HOSP-", None: None}
    assert evaluate(keys.hospital_id_of, expected, STRING) == expected


def test_surrogate_key_distinguishes_null_positions_and_empty_strings(evaluate):
    assert (
        len(
            set(
                evaluate(
                    keys.surrogate_key,
                    [("a", None), (None, "a"), ("a", "")],
                    STRING,
                    STRING,
                ).values()
            )
        )
        == 3
    )


def test_clean_upper_trims_only_leading_and_trailing_spaces(evaluate):
    expected = {"  sérum b ": "SÉRUM B", "a\t": "A\t", " ": "", None: None}
    assert evaluate(text.clean_upper, expected, STRING) == expected


def test_boolean_parsing_matches_only_case_insensitive_true(evaluate):
    expected = {"true": True, "TRUE": True, "true ": False, "Yes": False, None: False}
    assert evaluate(text.says_true, expected, STRING) == expected


def test_header_normalization_matches_between_spark_and_python(evaluate):
    expected = {
        "Order Date (DateOrders)": "order_date_dateorders",
        "PO / SO #": "po___so_#",
    }
    assert evaluate(text.header_name, expected, STRING) == expected
    assert {header: normalize_column_name(header) for header in expected} == expected


def test_lookups_and_bands_fall_back_to_their_default(evaluate):
    assert evaluate(
        lambda key: map_values(key, {"a": 1}, 9), ["a", "A", None], STRING
    ) == {"a": 1, "A": 9, None: 9}
    bands = evaluate(
        lambda score: assign_band(score, {"HIGH": 90, "MID": 60}, "LOW"),
        [90, 89, 60, 59],
        INT,
    )
    assert bands == {90: "HIGH", 89: "MID", 60: "MID", 59: "LOW"}
