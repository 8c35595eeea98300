"""Strict parsing of JSON documents stored in a string column.

Typed parsing discards what validation needs: absent versus null keys, numbers versus numeric
strings, and a number's exact digits. Every string, number and null is therefore first rewritten as
a type-tagged string: strings get a leading space, and numbers and nulls a trailing one. The
functions here accept and return tagged values, one nesting level at a time. For duplicate keys,
the last value is used.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)

from riskloom.functions.columns import let, quoted
from riskloom.functions.csv_text import parse_cell

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
# An unterminated string consumes the rest of the input, which keeps matching linear.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER_OR_NULL_PATTERN = (
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|null)(?!\s*+:)"
)
_NULL = "null "


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys into a struct, or return null unless the text is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing text, the document is
    wrapped in an array and followed by a sentinel object whose key the document cannot contain.
    """
    keys = list(keys)
    tagged = regexp_replace(
        text, f"(?s){_STRING_PATTERN}|{_NUMBER_OR_NULL_PATTERN}", '"$2 $1"'
    )
    envelope = from_json(
        concat(lit('{"items":['), tagged, lit(',{"end":true}]}')),
        f"items array<struct<{_build_schema_ddl(keys, ' ')}, end: boolean>>, _unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        document, sentinel = (get(parsed["items"], index) for index in (0, 1))
        fields = document.dropFields("end").cast(f"struct<{_build_schema_ddl(keys)}>")
        return when(parsed["_unparsed"].isNull() & sentinel["end"], fields)

    return let(envelope, unwrap_if_valid)


def extract_json_fields(value: Column, keys: Iterable[str]) -> Column:
    """Extract the given keys into a struct, with absent keys null. Return null for non-objects."""
    keys = list(keys)
    fields = from_json(
        when(value.startswith("{"), value), f"struct<{_build_schema_ddl(keys, ' ')}>"
    )
    return fields.cast(f"struct<{_build_schema_ddl(keys)}>")


def json_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return from_json(when(value.startswith("["), value), "array<string>")


def is_given(value: Column) -> Column:
    """Return whether a field is present and not JSON null."""
    return value.isNotNull() & (value != _NULL)


def cast_json_value(value: Column, sql_type: str) -> Column:
    """Cast to ``string``, ``double``, ``bigint`` or ``boolean``, returning null on a type mismatch.

    ``3.0`` is a valid bigint, but ``"3"`` is not a number and ``3`` is not a string.
    """
    if sql_type == "string":
        return when(value.startswith(" "), substr(value, lit(2)))
    converted = (
        parse_cell(value, sql_type)
        if sql_type == "bigint"
        else value.try_cast(sql_type)
    )
    return when(~value.startswith(" ") & (value != _NULL), converted)


def _build_schema_ddl(keys: Iterable[str], prefix: str = "") -> str:
    return ", ".join(f"{quoted(prefix + key)}: string" for key in keys)
