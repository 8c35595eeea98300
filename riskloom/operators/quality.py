"""Data quality checks for model inputs and outputs."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from riskloom.functions.columns import quoted, row_count
from riskloom.functions.numeric import DAY, floor_div
from riskloom.functions.scores import is_probability
from riskloom.operators.joins import materialize_lookup, join_lookup
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import (
    COLUMN_NO,
    column_name,
    unpivot_columns,
    create_column_names_df,
)
from riskloom.schema import (
    AMOUNT,
    DATASET,
    ID,
    MATCH_FLAGS,
    RECIPIENT_AGE,
    SENDER_HISTORY,
    TIME,
    VELOCITY_COUNTS,
)

# Allowed values, as defined in the data dictionary.
CURRENCY_BY_COUNTRY = {"KE": "KES", "NG": "NGN"}
ALLOWED_VALUES = {
    "country": tuple(CURRENCY_BY_COUNTRY),
    "currency": tuple(CURRENCY_BY_COUNTRY.values()),
    "channel": ("mobile_money", "p2p", "bank_transfer", "card", "airtime", "bill_pay"),
    "card_type": ("debit", "credit", "prepaid"),
}


def per_table(
    check: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a check on each table and union the results, adding a ``table_name`` column."""
    results = (
        check(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, results)


def column_health(rows: DataFrame) -> DataFrame:
    """Profile each column: row count, null count, exact distinct count, and numeric min and max.

    Columns of the same type share one scan. Types are kept separate so large IDs compare exactly.
    """
    columns_by_type: dict[str, list[str]] = {}
    for column, sql_type in rows.dtypes:
        target_type = {"int": "bigint", "bigint": "bigint", "double": "double"}.get(
            sql_type, "string"
        )
        columns_by_type.setdefault(target_type, []).append(column)

    def count_values(sql_type: str, columns: list[str]) -> DataFrame:
        numeric_value = lit(None) if sql_type == "string" else col("value")
        counts_df = (
            unpivot_columns(rows, columns, sql_type).groupBy(COLUMN_NO, "value").count()
        )
        return counts_df.select(
            column_name(columns).alias("column_name"),
            "count",
            isnull("value").alias("is_missing"),
            numeric_value.cast("double").alias("number"),
        )

    # Ensure every column gets an output row, even when the table is empty.
    column_names_df = create_column_names_df(
        rows.sparkSession, rows.columns, "column_name"
    )
    value_counts_df = reduce(
        DataFrame.union, (count_values(*item) for item in columns_by_type.items())
    )
    return (
        value_counts_df.unionByName(
            column_names_df.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_missing"), col("count")).otherwise(0)).alias(
                "missing_count"
            ),
            count_if(~col("is_missing")).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def preview(rows: DataFrame, length: int = 5) -> DataFrame:
    """Return the first rows by ID, breaking ties on the remaining columns.

    The lowest IDs are fetched first, so that the scan can skip most of the wide rows.
    """
    first_ids = rows.select(ID).filter(isnotnull(ID)).orderBy(ID).take(length)
    if len(first_ids) == length:
        rows = rows.filter(col(ID) <= first_ids[-1][ID])
    return rows.orderBy(*(asc_nulls_last(quoted(name)) for name in rows.columns)).limit(
        length
    )


def shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return rows.agg(
        count("*").alias("row_count"), lit(len(rows.columns)).alias("column_count")
    )


def find_rule_violations(combined_df: DataFrame) -> DataFrame:
    """Return one row per transaction and data dictionary rule that it violates."""
    allowed_checks = {
        column: col(column).isin(*values) for column, values in ALLOWED_VALUES.items()
    }
    currency_matches_country = concat("country", "currency").isin(
        *map("".join, CURRENCY_BY_COUNTRY.items())
    )
    rules = {
        **{column: ~is_allowed for column, is_allowed in allowed_checks.items()},
        "currency_mismatch": allowed_checks["country"]
        & allowed_checks["currency"]
        & ~currency_matches_country,
        "match_flag": row_count(MATCH_FLAGS, "NOT IN ('T', 'F')") > 0,
        "negative_count": row_count(
            [*VELOCITY_COUNTS, RECIPIENT_AGE, SENDER_HISTORY], "< 0"
        )
        > 0,
        "missing_core": row_count([TIME, AMOUNT, "country", "channel"], "IS NULL") > 0,
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    exploded_df = combined_df.select(
        DATASET, ID, explode(violations).alias("rule_name")
    )
    return exploded_df.dropna(subset=["rule_name"])


def get_latest_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score in [0, 1] per run and transaction, taking the highest on ties."""
    valid_df = scores.filter(is_probability(col("score")))
    latest_score = F.max(struct("scored_at", "score"))["score"]
    return valid_df.groupBy("run_id", ID).agg(latest_score.alias("score"))


def check_score_coverage(
    runs: DataFrame, scores: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Check that each run has exactly one valid score per transaction in its period, and no others."""
    periods = materialize_lookup(runs.select("run_id", "from_dt", "until_dt"))
    in_period = (col("from_dt") <= col(TIME)) & (col(TIME) < col("until_dt"))

    id_counts_df = scores.groupBy("run_id", ID).agg(
        count("*").alias("copies"),
        count_if(~is_probability(col("score"))).alias("invalid"),
    )
    actual_counts_df = (
        join_lookup(
            id_counts_df.join(transactions.select(ID, TIME), ID, "left"),
            periods,
            ["run_id"],
            "inner",
        )
        .groupBy("run_id")
        .agg(
            F.sum("copies").alias("score_rows"),
            count_if(col("copies") > 1).alias("repeated_ids"),
            count_if(in_period).alias("covered_ids"),
            (count("*") - count_if(in_period)).alias("unexpected_ids"),
            F.sum("invalid").alias("invalid_scores"),
        )
    )

    error_columns = ["repeated_ids", "missing_ids", "unexpected_ids", "invalid_scores"]
    return (
        periods.rows.select("run_id")
        .join(_count_expected_ids(periods.rows, transactions), "run_id", "left")
        .join(actual_counts_df, "run_id", "left")
        .fillna(0)
        .withColumn("missing_ids", col("expected_ids") - col("covered_ids"))
        .select("run_id", "expected_ids", "score_rows", *error_columns)
        .withColumn("passed", greatest(*error_columns) == 0)
    )


def _count_expected_ids(periods: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute ``expected_ids`` per run: transactions before its end minus those before its start.

    Periods may overlap, so a range join would duplicate each transaction once per run.
    """
    signed_bounds = expr(f"stack(2, from_dt, -1, until_dt, 1) AS ({TIME}, sign)")
    bounds_df = periods.filter("from_dt < until_dt").select("run_id", signed_bounds)
    counts_per_second_df = (
        transactions.filter(isnotnull(TIME))
        .select(TIME, lit(1).alias("n"))
        .union(bounds_df.select(TIME, lit(0)))
        .groupBy(TIME)
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("is_bound"))
    )
    cumulative_df = with_running_totals(
        counts_per_second_df, TIME, [], ["n"], floor_div(col(TIME), DAY)
    )
    return (
        bounds_df.join(cumulative_df.filter("is_bound"), TIME)
        .groupBy("run_id")
        .agg(expr("sum(sign * (n_through - n)) AS expected_ids"))
    )
