"""Test row-level column expressions against plain Python results."""

import csv
import io
import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, format_string, lit

from riskloom.functions import csv_text, json_text, numeric, scores
from tests.support import NAN, create_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, sql_type: str, values, expression) -> list:
    """Apply ``expression`` to each value and return the results in input order."""
    df = create_df(spark, f"x {sql_type}", ([value] for value in values))
    return [row[0] for row in df.select(expression(col("x"))).collect()]


def test_risk_bands_are_left_closed_and_score_bins_are_right_closed(spark):
    values = [0.0, 0.1, 0.4, 0.7, 0.9, 1.0, 1.5, -1.0, NAN, None]

    assert evaluate_expression(spark, "double", values, scores.score_bin) == [
        0,
        0,
        3,
        6,
        8,
        9,
        *[None] * 4,
    ]
    assert evaluate_expression(spark, "double", values, scores.risk_band) == (
        "Low Low Medium High Critical Critical Critical Low Low Low".split()
    )


def test_missing_score_defaults_to_approve(spark):
    actions = evaluate_expression(
        spark,
        "double",
        [0.75, 0.74, NAN, None],
        lambda x: scores.recommended_action(x, 0.75),
    )

    assert actions == ["review", "approve", "approve", "approve"]


def test_last_step_reached_is_exact_at_threshold_boundaries(spark):
    thresholds = [step * ((0.95 - 0.05) / 90) + 0.05 for step in range(91)]
    values = [
        math.nextafter(threshold, direction)
        for threshold in thresholds
        for direction in (0, threshold, 1)
    ]
    values += [-math.inf, 0.0, 7.0, math.inf]

    expected = [
        sum(value >= threshold for threshold in thresholds) - 1 for value in values
    ]
    assert (
        evaluate_expression(spark, "double", values, scores.last_step_reached)
        == expected
    )


def test_quantile_bins_match_rank_quantiles(spark):
    cases = [
        (rank, size) for size in (1, 2, 11, 13, 101) for rank in range(1, size + 1)
    ]
    bins_df = create_df(spark, "rank bigint, size bigint", cases).select(
        numeric.quantile_bin(col("rank"), col("size"))
    )

    def count_edges_below(rank: int, size: int) -> int:
        return sum(
            rank > 1 + Fraction(decile * (size - 1), 10) for decile in range(1, 10)
        )

    assert [row[0] for row in bins_df.collect()] == [
        count_edges_below(*case) for case in cases
    ]


def test_floor_div_handles_negative_and_large_values(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 + 3]

    assert evaluate_expression(
        spark, "bigint", values, lambda x: numeric.floor_div(x, 7)
    ) == [value // 7 for value in values]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(allow_nan=False), min_size=50))
def test_round_to_significant_bits_preserves_order(spark, values):
    rounded = evaluate_expression(
        spark,
        "double",
        sorted(values),
        lambda x: numeric.round_to_significant_bits(x, 10),
    )

    assert rounded == sorted(rounded)
    assert all(map(math.isfinite, rounded))


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.text('a ,"\\$é'), min_size=1, max_size=5), min_size=30))
def test_csv_round_trip_preserves_cells(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    assert (
        evaluate_expression(
            spark, "string", buffer.getvalue().splitlines(), csv_text.split_cells
        )
        == rows
    )


def test_only_quoted_cells_require_closing_quote(spark):
    long_cell = 'x""' * 50_000
    lines = ['1,"open', '"a"",b', '5" screen,b', f'"{long_cell}",2']

    assert evaluate_expression(spark, "string", lines, csv_text.split_cells) == [
        None,
        None,
        ['5" screen', "b"],
        ['x"' * 50_000, "2"],
    ]


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "double",
            {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0},
            [
                "inf",
                "Infinity",
                "1e999",
                "9" * 400,
                "1d",
                "0x1p3",
                "1,5",
                "1.2.3",
                "-",
                ".",
                " ",
            ],
        ),
        (
            "bigint",
            {
                "3": 3,
                "3.0": 3,
                " -4 ": -4,
                "1e3": 1000,
                "9223372036854775807.0": 2**63 - 1,
            },
            ["3.5", "1e-30", "9223372036854775808", "1e19", "3L", "1,000", "-"],
        ),
    ],
)
def test_numeric_parsing_is_strict_for_scalars_and_arrays(
    spark, sql_type, readable, unreadable
):
    cells = [*readable, *unreadable]
    expected = [readable.get(cell) for cell in cells]

    def parse_in_array(cell):
        return csv_text.parse_cells(array(cell, lit(None), lit("1")), sql_type)[0]

    assert (
        evaluate_expression(
            spark, "string", cells, lambda x: csv_text.parse_cell(x, sql_type)
        )
        == expected
    )
    assert evaluate_expression(spark, "string", cells, parse_in_array) == expected


def test_parse_object_requires_single_valid_json_object(spark):
    # All but the first two inputs are intentionally invalid.
    json_strings = [
        '{"a": 1}',
        " {}\n",
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": NaN}',
        "{'a': 1}",
        "[{}]",
        "",
    ]

    is_parsed = evaluate_expression(
        spark,
        "string",
        json_strings,
        lambda x: json_text.parse_object(x, ["a"]).isNotNull(),
    )
    assert is_parsed == [True, True, *[False] * 6]


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        ("bigint", [3, 3, 300, None, None, None, None, None, None]),
        ("double", [3.0, 3.0, 300.0, 3.5, 2.0**63, None, None, None, None]),
        ("string", [None, None, None, None, None, "3", None, None, None]),
    ],
)
def test_cast_json_value_returns_null_on_type_mismatch(spark, sql_type, expected):
    json_values = ["3", "3.0", "3e2", "3.5", str(2**63), '"3"', "true", "[3]", "null"]

    def parse_value(raw_value):
        document = json_text.parse_object(format_string('{"a": %s}', raw_value), ["a"])
        return json_text.cast_json_value(document["a"], sql_type)

    assert evaluate_expression(spark, "string", json_values, parse_value) == expected
