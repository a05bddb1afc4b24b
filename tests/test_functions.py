"""Tests for column expressions and row-level transformers that derive a column."""

from __future__ import annotations

import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, flatten, lit, sequence

from foldwise.functions.arrays import round_elements, reshape_to_matrix
from foldwise.functions.csv_fields import parse_header, parse_as
from foldwise.functions.dates import utc_date
from foldwise.functions.text import TITLE_PATTERN
from foldwise.operators.derive import RegexExtract
from foldwise.plans.passengers import preparation as steps
from foldwise.runtime.session import session_settings
from tests.helpers import make_column_df, values

NAN = float("nan")
FARES = [-1, 0, 1, 1.01, 5, 7.25, 95, 95.01, 100, 512, None, NAN]
AGES = [-1, 0, 4, 4.5, 10, 22, 58, 58.5, 64, 80, None]
# The names are made up for the test.
NAMES = [
    "Vale, the Countess. of (Ann B. Lee)",
    "No separator",
    "A, Jr, Mr. B",
    "A,Mr. B",
    None,
]


@pytest.mark.parametrize(
    ("stage", "kind", "inputs", "expected"),
    [
        (
            steps.FARE_CUT,
            "double",
            FARES,
            [None, 0, 0, 1, 1, 2, 19, 20, 20, 20, None, None],
        ),
        (
            steps.FARE_STEP5,
            "double",
            FARES,
            [1, 0, 1, 1, 1, 2, 19, 20, 20, 21, None, None],
        ),
        (steps.AGE_CUT, "double", AGES, [None, 0, 0, 1, 1, 3, 9, 10, 10, 10, None]),
        (steps.AGE_STEP6, "double", AGES, [1, 1, 1, 2, 2, 4, 10, 11, 11, 12, None]),
        (steps.AGE_STEP12, "double", AGES, [1, 1, 1, 2, 2, 3, 6, 6, 6, 7, None]),
        (
            steps.FAMILY_TYPE,
            "int",
            [0, 1, 2, 4, 5],
            [None, "solo", "small", "small", "big"],
        ),
        (steps.TITLE, "string", NAMES, ["the Countess.", None, "Jr, Mr.", None, None]),
        (steps.SURNAME, "string", NAMES, ["Vale,", None, "A,", "A,", None]),
        (
            steps.DECK_OR_U,
            "string",
            ["C23 C25", "", None, " A", "𠮷1"],
            ["C", "U", "U", " ", "𠮷"],
        ),
    ],
)
def test_derived_columns_handle_edge_cases(spark, stage, kind, inputs, expected):
    df = make_column_df(spark, inputs, f"{stage.input_col} {kind}")
    assert values(stage.transform(df), stage.output_col) == expected


def test_strict_regex_extract_reports_unmatched_input(spark):
    extractor = RegexExtract("title", "name", TITLE_PATTERN, strict=True)
    with pytest.raises(PySparkException, match="no title in No separator"):
        extractor.transform(make_column_df(spark, NAMES[:2], "name string")).collect()


def test_reshape_is_row_major_and_round_trips(spark):
    matrix = reshape_to_matrix(sequence(lit(0), lit(783)), 28, 28)
    element, flattened = spark.range(1).select(matrix[1][3], flatten(matrix)).first()
    assert (element, flattened) == (31, list(range(784)))


def test_round_elements_rounds_half_to_even(spark):
    assert spark.range(1).select(round_elements(lit([0.125, 0.375]), 2)).first()[0] == [
        0.12,
        0.38,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = make_column_df(spark, timestamps, "at timestamp").withColumn(
            "day", utc_date("at")
        )
        assert values(df, "day") == [date(2024, 3, 1), date(1969, 12, 31)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ $é', max_size=5), min_size=2, max_size=5), min_size=20
    )
)
def test_parse_header_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = make_column_df(spark, buffer.getvalue().splitlines(), "line string")
    assert (
        values(lines_df.withColumn("fields", parse_header(col("line"))), "fields")
        == records
    )


@pytest.mark.parametrize(
    ("kind", "parsed"),
    [
        ("int", {"-07": -7, "2147483648": None, "1.0": None, " 1": None, "1 ": None}),
        ("double", {"5.": 5, "-.5": -0.5, "1e3": None, ".": None}),
        ("double", {"Infinity": None, "9" * 400: None}),
    ],
)
def test_parses_only_plain_decimal_numbers_in_range(spark, kind, parsed):
    text_df = make_column_df(spark, parsed, "text string")
    result_df = text_df.withColumn("number", parse_as(col("text"), kind))
    assert values(result_df, "number") == list(parsed.values())
