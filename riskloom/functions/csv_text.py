"""Parsing of raw CSV lines: cell splitting, null markers and strict numeric casts.

``from_csv`` maps cells by position and silently repairs malformed quoting. Each input file has
its own header and malformed records must be reported, so lines are split with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Values that upstream systems use for null, matched against the whole cell.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches one cell and its trailing comma. A quote is special only at the start of a cell.
# Possessive quantifiers keep matching linear in the cell length.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_CELL_PATTERN = rf'\G((?:{_QUOTED_PATTERN}|(?!"))[^,]*+),'

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PLAIN_INTEGER_PATTERN = r"\A\s*+([+-]?\d++)(?:\.0*+)?\s*+\z"
# Cells for which Spark's built-in cast is as strict as ``parse_cell``. 300 digits cannot overflow.
_FAST_PATH_PATTERNS = {
    "int": r"-?\d++",
    "bigint": r"-?\d++",
    "double": r"[-.\d]{1,300}+",
}


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if it has an unterminated quote."""
    terminated_line = concat(line, lit(","))
    raw_cells = regexp_extract_all(terminated_line, lit(_CELL_PATTERN), 1)
    is_fully_matched = regexp_replace(terminated_line, _CELL_PATTERN, "") == ""
    return when(~line.contains('"'), split(line, ",")).when(
        is_fully_matched, transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    inner = regexp_replace(cell, rf"\A{_QUOTED_PATTERN}", "$1")
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(*NULL_MARKERS), cell)


def parse_cell(cell: Column, sql_type: str) -> Column:
    """Parse a cell as ``sql_type``, or return null if it is not a valid value of that type.

    Numbers must be finite and in decimal notation. Integer types accept ``3.0``.
    """
    if sql_type == "double":
        number = cell.try_cast("double")
        return when(
            cell.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if sql_type in ("bigint", "int"):
        return _parse_integer(cell, sql_type)
    return cell.try_cast(sql_type)


def parse_cells(cells: Column, sql_type: str) -> Column:
    """Apply ``parse_cell`` to an array of cells.

    Uses a single array cast when every cell matches the fast-path pattern, as on nearly all lines.
    """
    array_cast = cells.try_cast(f"array<{sql_type}>")
    if sql_type not in _FAST_PATH_PATTERNS:
        return array_cast
    use_fast_path = concat_ws(",", cells).rlike(
        rf"\A(?:{_FAST_PATH_PATTERNS[sql_type]}(?:,|\z))*+\z"
    )
    parsed_per_cell = transform(cells, lambda cell: parse_cell(cell, sql_type))
    return when(use_fast_path, array_cast).otherwise(parsed_per_cell)


def _parse_integer(cell: Column, sql_type: str) -> Column:
    """Parse an integer via string or decimal, because a double loses precision on long ids."""
    digits = regexp_extract(cell, _PLAIN_INTEGER_PATTERN, 1)
    truncated = cell.try_cast("decimal(38,19)").try_cast(sql_type)
    is_integral = _significant_digits(cell) == _significant_digits(
        truncated.cast("string")
    )
    return when(cell.rlike(_PLAIN_INTEGER_PATTERN), digits.try_cast(sql_type)).when(
        cell.rlike(_DECIMAL_PATTERN) & is_integral, truncated
    )


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
