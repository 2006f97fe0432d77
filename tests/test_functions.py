"""Edge-case tests for the column functions."""

import csv
import datetime
import io
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit, transform

from claimtally.functions import ages, csv_text, dates, money, ratios, text
from claimtally.functions.payers import classify_payer
from tests.support import evaluate


def evaluate_on_strings(spark, rule, values):
    return evaluate(
        spark, rule(col("text")), "text string", [(value,) for value in values]
    )


# (input string, strict result, lenient result). The malformed inputs are synthetic.
AMOUNT_CASES = [
    (None, None, None),
    ("", None, None),
    (" ", None, 0),
    (" 12.5 ", 12.5, 12.5),
    ("+.5", 0.5, 0.5),
    ("3.", 3, 3),
    ("1e3", 1000, 1000),
    ("1e", None, 1),
    ("1.005", 1.01, 1.01),
    ("-1.005", -1.01, -1.01),
    ("12abc", None, 12),
    ("1,234.50", None, 1),
    ("$9", None, 0),
    ("NaN", None, 0),
    ("5d", None, 5),
    ("5\n", None, 5),
    ("\t5", None, 0),
    ("٣", None, 0),
    ("1e16", None, None),
    ("10000000000000000", None, None),
    ("0e100", 0, 0),
    ("0.0001e18", 1e14, 1e14),
    ("1e-999999999", 0, 0),
    ("1e2147483647", None, None),
]


def test_strict_and_lenient_money_parsing(spark):
    inputs, expected_strict, expected_lenient = map(list, zip(*AMOUNT_CASES))
    assert evaluate_on_strings(spark, money.parse_money_safe, inputs) == expected_strict
    assert (
        evaluate_on_strings(spark, money.parse_money_lenient, inputs)
        == expected_lenient
    )


def test_patient_responsibility_propagates_nulls_and_allows_negatives(spark):
    responsibility = money.patient_responsibility(col("total"), col("covered"))
    assert evaluate(
        spark, responsibility, "total int, covered int", [(5, 7), (5, None), (None, 1)]
    ) == [-2, None, None]


def test_rounded_percent_avoids_double_rounding(spark):
    percent = ratios.rounded_percent(col("part"), col("whole"), 1)
    cases = [
        ("1", 16),
        ("-1", 16),
        ("1004999.99", 10_000_000),
        ("-0.01", 10**9),
        ("1", 0),
        ("1", None),
    ]
    rows = [(Decimal(part), whole) for part, whole in cases]
    assert evaluate(spark, percent, "part decimal(28,2), whole long", rows) == [
        6.3,
        -6.3,
        10.0,
        0,
        None,
        None,
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(-40, 40).filter(bool)),
        min_size=30,
    )
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    def evaluate_ratios(half_even):
        quotient = ratios.rounded_ratio(col("n"), col("d"), 0, half_even)
        return evaluate(spark, quotient, "n long, d long", pairs)

    exact_ratios = [Fraction(n, d) for n, d in pairs]
    assert evaluate_ratios(True) == [round(value) for value in exact_ratios]
    assert evaluate_ratios(False) == [
        int(value + Fraction(1 if value > 0 else -1, 2)) for value in exact_ratios
    ]


def test_cohort_size_rounds_half_even_with_minimum_of_one(spark):
    populations = [(0,), (1,), (5,), (15,), (25,), (35,), (113,)]
    assert evaluate(
        spark, ratios.cohort_size(col("n"), 0.1), "n long", populations
    ) == [0, 1, 1, 2, 2, 4, 11]
    with pytest.raises(ValueError, match="fraction"):
        ratios.cohort_size(col("n"), 10)


def test_parses_only_valid_timestamps_and_dates_in_exact_format(spark):
    bad_times = [
        "2021-02-30T08:00:00Z",
        "2021-01-01T24:00:00Z",
        "2021-01-01 08:00:00",
        "2021-01-01T08:00:00Z\n",
    ]
    bad_dates = ["2021-02-29", "2021-1-5", " 2021-01-05", "0000-01-01", "2021", "today"]
    assert set(
        evaluate_on_strings(spark, dates.parse_time, bad_times)
        + evaluate_on_strings(spark, dates.parse_date, bad_dates)
    ) == {None}
    assert evaluate_on_strings(spark, dates.parse_time, ["2020-02-29T23:59:59Z"]) == [
        datetime.datetime(2020, 2, 29, 23, 59, 59)
    ]


def test_date_parts_use_utc(spark):
    def format_date_parts(column):
        timestamp = dates.parse_time(column)
        return concat_ws(
            " ",
            dates.utc_day(timestamp),
            dates.utc_month(timestamp),
            dates.utc_year(timestamp),
        )

    inputs = ["2021-12-31T23:59:59Z", "1969-12-31T23:59:59Z"]
    assert evaluate_on_strings(spark, format_date_parts, inputs) == [
        "2021-12-31 2021-12 2021",
        "1969-12-31 1969-12 1969",
    ]


def test_service_year_returns_prefix_of_malformed_dates(spark):
    assert evaluate_on_strings(
        spark, dates.service_year, ["2021-02-30T08:00:00Z", "03/04/2021", None]
    ) == ["2021", "03/0", None]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (ages.age_elapsed, [17, 18, 0, None, None]),
        (ages.age_calendar_year, [18, 18, 0, 57, None]),
    ],
)
def test_elapsed_and_calendar_year_ages(spark, rule, expected):
    midnight = "2018-03-01T00:00:00Z"
    noon = "2018-03-01T12:00:00Z"
    rows = [
        ("2000-03-01", midnight),
        ("2000-03-01", noon),
        ("2018-09-01", noon),
        ("1961-00-00", noon),
        ("?", noon),
    ]
    assert (
        evaluate(spark, rule(col("born"), col("now")), "born string, now string", rows)
        == expected
    )


def test_age_band_handles_boundaries_and_nulls(spark):
    rows = [(age,) for age in (-1, 17, 18, 34, 35, 49, 50, 64, 65, None)]
    expected = [
        band for band in ("0-17", "18-34", "35-49", "50-64", "65+") for _ in range(2)
    ]
    assert evaluate(spark, ages.age_band(col("age")), "age long", rows) == expected


def test_classify_payer_prioritizes_uninsured_and_defaults_to_private(spark):
    rows = [
        ("NO_INSURANCE", "GOVERNMENT"),
        ("Plan", "GOVERNMENT"),
        ("no_insurance", "Government"),
        (None, None),
    ]
    classes = evaluate(
        spark,
        classify_payer(col("name"), col("owner")),
        "name string, owner string",
        rows,
    )
    assert classes == ["Uninsured", "Government", "Private", "Private"]


def test_name_cleaning_is_consistent_for_column_names_and_values(spark):
    expected = {
        "A B": "A_B",
        "c.d": "c_d",
        "fee (€)": "fee____",
        "año": "año",
        "x²\U0001f600": "x²_",
        "": "",
    }
    assert [text.clean_column_name(name) for name in expected] == list(
        expected.values()
    )
    assert evaluate_on_strings(spark, text.clean_name, expected) == list(
        expected.values()
    )


def parsed(body):
    return transform(csv_text.split_records(body), csv_text.split_fields)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a,"\r\n\\ é', max_size=5), min_size=2, max_size=4),
        max_size=12,
    ),
    st.booleans(),
)
def test_csv_text_round_trip(spark, records, quote_all):
    body = io.StringIO()
    csv.writer(
        body, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    assert evaluate_on_strings(
        spark, parsed, [body.getvalue(), body.getvalue()[:-2]]
    ) == [records, records]


def test_malformed_quoting_does_not_affect_preceding_records(spark):
    assert evaluate_on_strings(spark, parsed, ['a\n"b', 'a\n"b"c\n', "a\n\n"]) == [
        [["a"], None],
        [["a"], None],
        [["a"], [""]],
    ]


def test_has_field_count_requires_all_records_to_match(spark):
    valid = ["a,b", 'a,b\r\n"x\n,",\r\n', "a,b\n" * 100_000]
    invalid = ["a,b\n\n", "a,b\nc", "a,b\nc,d,e\n", 'a,b\nc,"d', 'a,b\nc,d"e\n']
    results = evaluate_on_strings(
        spark, lambda body: csv_text.has_field_count(body, lit(2)), valid + invalid
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_long_field_is_not_truncated(spark):
    field = 'a "quote",\n' * 50_000
    assert evaluate_on_strings(
        spark, parsed, ['"' + field.replace('"', '""') + '",x']
    ) == [[[field, "x"]]]
