"""Row-wise expressions over multiple columns.

Expressions are built as SQL strings, which takes one call to Spark where chaining ``Column``
operators would take hundreds.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, lit, transform


def quoted(column: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), body)[0]


def row_sum(columns: Iterable[str], sql_type: str = "double") -> Column:
    """Sum the given columns row-wise, treating nulls as 0."""
    terms = [f"coalesce(CAST({quoted(column)} AS {sql_type}), 0)" for column in columns]
    return expr(" + ".join(terms) or f"CAST(0 AS {sql_type})")


def row_count(columns: Iterable[str], predicate: str) -> Column:
    """Count the columns in each row that satisfy a SQL predicate, such as ``IS NULL``."""
    terms = [f"IF({quoted(column)} {predicate}, 1, 0)" for column in columns]
    return expr(" + ".join(terms) or "0")


def to_array_column(columns: Iterable[str]) -> Column:
    """Combine columns into an array column, in the given order."""
    return expr(f"array({', '.join(map(quoted, columns))})")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, sent to Spark as a single literal regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
