"""Tests that single-pass medians are exact regardless of the sample used to bracket them."""

from unittest.mock import patch

import pytest

from riskloom.operators.brackets import bracketed_medians
from riskloom.operators.quantiles import compute_column_medians
from tests.support import rows_of

COLUMN_EXPRESSIONS = {
    "smooth": "sin(id) * 1e6",
    "halves": "id % 2",
    "ties": "id % 7",
    "constant": "-0.0d",
    "sparse": "IF(id % 400 = 0, id, NULL)",
    "gaps": "IF(id % 3 = 0, NULL, sqrt(id))",
    "endless": "IF(id < 10, id, double('inf'))",
    "empty": "double(NULL)",
}


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(2000).selectExpr(
        "id", *(f"{sql} {name}" for name, sql in COLUMN_EXPRESSIONS.items())
    )


@pytest.mark.parametrize("guiding", ["id % 5 = 0", "id < 300 AND id % 2 = 0", "false"])
def test_medians_are_independent_of_sample(table, guiding):
    medians_df = bracketed_medians(
        table, list(COLUMN_EXPRESSIONS), table.filter(guiding)
    )

    assert rows_of(medians_df) == rows_of(
        compute_column_medians(table, list(COLUMN_EXPRESSIONS))
    )


def test_empty_table_returns_no_medians(table):
    assert bracketed_medians(table.limit(0), list(COLUMN_EXPRESSIONS), table).isEmpty()


def test_input_is_scanned_once_with_representative_sample(spark, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    bracketed_medians(
        table.mapInArrow(count_rows, table.schema), list(COLUMN_EXPRESSIONS), table
    ).collect()

    assert rows_read.value == 2000


def test_arrow_batch_width_is_independent_of_column_count(table):
    df_class = type(table)

    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as mock_map_in_arrow:
        for columns in (["gaps"], list(COLUMN_EXPRESSIONS)):
            bracketed_medians(table, columns, table)

    narrow_columns, wide_columns = (
        call.args[0].columns for call in mock_map_in_arrow.call_args_list
    )
    assert len(narrow_columns) == len(wide_columns)


def test_nulls_count_as_missing_and_nans_sort_last(either_spark):
    mixed_expr = (
        "CASE WHEN id < 4 THEN NULL WHEN id < 6 THEN double('nan') ELSE id END AS mixed"
    )
    df = either_spark.range(25, numPartitions=2).selectExpr("id", mixed_expr)

    medians_df = bracketed_medians(df, df.columns, df)

    assert rows_of(medians_df) == [(0, 25, 0, 12.0), (1, 21, 4, 16.0)]
