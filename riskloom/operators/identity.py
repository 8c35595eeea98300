"""Aggregation of device sessions into one row of identity features per transaction.

A transaction can have any number of sessions, and a retry storm can skew much of the feed onto one
id. Every metric is therefore a sum or a distinct count, which Spark aggregates map-side; no step
collects all the sessions of a hot key in one task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from riskloom.operators.joins import (
    Lookup,
    join_lookup_without_sort,
    is_in_oversized_group,
)
from riskloom.operators.reshape import COLUMN_NO, unpivot_columns
from riskloom.schema import (
    DATASET,
    DEVICE,
    DEVICE_COLUMNS,
    ID,
    present_columns,
    session_measures,
)

# Default rollup values for a transaction without sessions. The mean columns stay null.
NO_SESSION_DEFAULTS = {
    "session_count": 0,
    "devicetype_unique_count": 0,
    "devicetype_missing_rate": 1.0,
    "deviceinfo_unique_count": 0,
    "deviceinfo_missing_rate": 1.0,
    "id_numeric_missing_rate": 1.0,
    "id_numeric_present_count": 0.0,
}

_PROFILE_PREFIXES = {"devicetype": "device_type", "deviceinfo": "device_info"}


class _DistinctCount(NamedTuple):
    """A metric that counts the distinct non-null values in a column."""

    column: str


def aggregate_sessions(
    sessions: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute session and device counts, completeness and measure means per transaction id.

    Metrics are omitted for columns that are missing from the feed. ``extra_aggs`` maps output names
    to additional SQL aggregates, which precede the other metrics.
    """
    metrics = {**(extra_aggs or {}), "session_count": "count(*)"}
    for column in present_columns(sessions, DEVICE_COLUMNS):
        metrics[f"{column}_unique_count"] = _DistinctCount(column)
        metrics[f"{column}_missing_rate"] = _null_rate_sql([column])
    if measures := session_measures(sessions):
        metrics["id_numeric_missing_rate"] = _null_rate_sql(measures)
        metrics["id_numeric_present_count"] = (
            f"{_non_null_count_sql(measures)} / count(*)"
        )
        metrics |= {f"agg_{name}": f"avg({name})" for name in measures}
    return _aggregate_per_transaction(sessions, metrics)


def with_identity(
    transactions: DataFrame, rollup: DataFrame | Lookup, ids: DataFrame | None = None
) -> DataFrame:
    """Left-join the rollup and add two presence features, preserving the transaction row count.

    A ``Lookup`` rollup is joined without a sort and tolerates requests and files with heavily
    duplicated ids; ``ids`` is a cheaper DataFrame of the transaction ids, used to detect hot keys.
    For a rollup of unknown size, the join strategy is left to Spark.
    """
    if isinstance(rollup, Lookup):
        joined = join_lookup_without_sort(transactions, rollup, [ID], key_source=ids)
        rollup = rollup.rows
    else:
        joined = transactions.join(rollup, ID, "left")
    present_metrics = present_columns(rollup, NO_SESSION_DEFAULTS)
    defaults = {name: NO_SESSION_DEFAULTS[name] for name in present_metrics}
    has_measures = "id_numeric_missing_rate" in defaults
    completeness = 1 - col("id_numeric_missing_rate") if has_measures else lit(0.0)
    return joined.fillna(defaults).withColumns(
        {
            "has_identity_record": (col("session_count") > 0).cast("int"),
            "identity_table_completeness": completeness,
        }
    )


def profile_sessions(sessions: DataFrame) -> DataFrame:
    """Build the exploratory rollup, with a mean and a missing rate for every measure.

    Most ids have at most one device, so their distinct count follows from the non-null count. The
    distinct counts of the other ids are unioned into the same aggregation as extra rows, which
    avoids a join with its wide result.
    """
    device_cols = {
        _PROFILE_PREFIXES[name]: name
        for name in present_columns(sessions, DEVICE_COLUMNS)
    }
    metrics = {"identity_session_count": "count(*)"}
    for i, (prefix, name) in enumerate(device_cols.items()):
        max_rank_sql = f"max(IF({COLUMN_NO} = {i}, at_least, NULL))"
        metrics[f"{prefix}_nunique"] = (
            f"coalesce({max_rank_sql}, least({_non_null_count_sql([name])}, 1))"
        )
    metrics |= {
        f"{prefix}_missing_rate": _null_rate_sql([name])
        for prefix, name in device_cols.items()
    }
    for name in session_measures(sessions):
        metrics[f"{name}_mean"] = (
            f"try_divide(sum({name}), {_non_null_count_sql([name])})"
        )
        metrics[f"{name}_missing_rate"] = _null_rate_sql([name])

    distinct_counts = _rank_distinct_values(sessions, list(device_cols.values()))
    # The extra rows are null in every device and measure column, so only count(*) must exclude them.
    session_count_sql = f"count_if({COLUMN_NO} IS NULL)"
    return _aggregate_per_transaction(
        sessions.unionByName(distinct_counts, allowMissingColumns=True),
        {
            name: sql.replace("count(*)", session_count_sql)
            for name, sql in metrics.items()
        },
    )


def audit_feed(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row with the session feed's grain and each dataset's session coverage.

    Ids from all tables are unioned into one aggregation, which replaces a distinct and two joins.
    """
    dataset_col = col(DATASET)
    per_id = (
        transactions.select(ID, DATASET)
        .unionByName(sessions.select(ID, lit("sessions").alias(DATASET)))
        .groupBy(ID)
        .agg(
            *(
                count_if(dataset_col == name).alias(name)
                for name in ("sessions", "train", "test")
            )
        )
    )
    has_sessions = (col("sessions") > 0) & col(ID).isNotNull()
    session_rows = coalesce(F.sum("sessions"), lit(0))

    def coverage(dataset: str) -> Column:
        covered = F.sum(when(has_sessions, col(dataset)).otherwise(0))
        return try_divide(covered, F.sum(dataset)).alias(
            f"{dataset}_transactions_with_identity"
        )

    return per_id.agg(
        session_rows.alias("identity_rows"),
        count_if(has_sessions).alias("unique_transaction_ids"),
        (session_rows - count_if(has_sessions)).alias(
            "extra_rows_from_multiple_sessions"
        ),
        coverage("train"),
        coverage("test"),
    )


def with_session_counts(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add each transaction's ``session_count`` and ``device_count``, or 0 if it has no sessions."""
    session_counts = sessions.groupBy(ID).agg(
        count("*").alias("session_count"), count_distinct(DEVICE).alias("device_count")
    )
    return transactions.join(session_counts, ID, "left").fillna(
        0, ["session_count", "device_count"]
    )


def get_transaction_devices(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per transaction and distinct device in its sessions."""
    return transactions.join(sessions.select(ID, DEVICE).dropna().distinct(), ID)


def _non_null_count_sql(columns: Sequence[str]) -> str:
    return f"sum({' + '.join(f'IF({column} IS NULL, 0, 1)' for column in columns)})"


def _null_rate_sql(columns: Sequence[str]) -> str:
    cell_count = f"({len(columns)} * count(*))"
    return f"({cell_count} - {_non_null_count_sql(columns)}) / {cell_count}"


def _rank_distinct_values(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows per id and column with multiple distinct values; max ``at_least`` is their count.

    Values of non-skewed ids are ranked after a single shuffle of just these columns. A hot key would
    overload one task, so its values are deduplicated map-side and counted in parallel.
    """
    keyed_df = sessions.filter(isnotnull(ID))
    is_hot_key = is_in_oversized_group(keyed_df, ID)

    def unpivot_non_null(df: DataFrame) -> DataFrame:
        return unpivot_columns(df, columns, "string", keep=[ID]).filter(
            isnotnull("value")
        )

    rank = dense_rank().over(Window.partitionBy(ID, COLUMN_NO).orderBy("value"))
    ranked = unpivot_non_null(keyed_df.filter(~is_hot_key).repartition(ID)).withColumn(
        "at_least", rank
    )
    hot_key_values = unpivot_non_null(keyed_df.filter(is_hot_key)).distinct()
    hot_key_counts = hot_key_values.groupBy(ID, COLUMN_NO).agg(
        count("*").alias("at_least")
    )
    return hot_key_counts.unionByName(ranked.drop("value")).filter("at_least > 1")


def _aggregate_per_transaction(
    sessions: DataFrame, metrics: Mapping[str, str | _DistinctCount]
) -> DataFrame:
    """Compute ``metrics``, each a SQL aggregate or a distinct count, per non-null transaction id.

    Distinct counts run in a separate pass over just their columns. In the main aggregation, Spark
    would copy each session with all its measures once per counted column and shuffle the copies twice.
    """
    keyed_df = sessions.filter(isnotnull(ID))
    sql_aggs = {name: sql for name, sql in metrics.items() if isinstance(sql, str)}
    distinct_cols = {
        name: metric.column for name, metric in metrics.items() if name not in sql_aggs
    }
    result = keyed_df.groupBy(ID).agg(
        *(expr(f"{sql} AS {name}") for name, sql in sql_aggs.items())
    )
    if distinct_cols:
        unpivoted = unpivot_columns(
            keyed_df, list(distinct_cols.values()), "string", keep=[ID]
        )
        count_exprs = (
            f"count_if({COLUMN_NO} = {i}) AS {name}"
            for i, name in enumerate(distinct_cols)
        )
        distinct_values = unpivoted.filter(isnotnull("value")).distinct()
        per_id = distinct_values.groupBy(ID).agg(*map(expr, count_exprs))
        result = result.join(per_id, ID, "left").fillna(0, list(distinct_cols))
    return result.select(ID, *metrics)
