"""Find and replace text spans using built-in Spark functions.

A span is a struct of zero-based code point offsets, ``start`` (inclusive) and ``end`` (exclusive).
All expressions run in subquadratic time in both the text length and the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_size,
    array_sort,
    ceil,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.functions.columns import let

_BLOCK_CHARS = 256


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (Hillis-Steele) over an array of non-negative integers."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, _element_or_zero(acc, i - stride))
        )

    def scan(values: Column) -> Column:
        strides = expr(f"array({', '.join(str(2**power) for power in range(31))})")
        num_steps = ceil(log2(size(values) + 1)).cast("int")
        return aggregate(F.slice(strides, 1, num_steps), values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping, non-empty regex matches as spans with a ``value``."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        end_offsets = when(
            size(matches) > 0, prefix_scan(segment_lengths, operator.add)
        ).otherwise(array())
        return zip_with(matches, end_offsets, _span_ending_at)

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def split_into_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks, since indexing into a Spark string needs a linear scan."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from ``split_into_blocks`` output; empty if ``end`` precedes ``start``."""
    length = greatest(end - start, lit(0))
    first_block = (start / _BLOCK_CHARS).cast("int")
    num_blocks = (length / _BLOCK_CHARS).cast("int") + 2
    joined_blocks = array_join(F.slice(blocks, first_block + 1, num_blocks), "")
    return substring(joined_blocks, start % _BLOCK_CHARS + 1, length)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. The text is unchanged if ``spans`` is null.

    Spans may overlap: all covered text is removed, and a span nested inside another is ignored.
    """

    def rebuild_text(
        sorted_spans: Column, running_max_ends: Column, blocks: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = _element_or_zero(running_max_ends, index - 1)
            prefix = substring_from_blocks(blocks, prev_end, span["start"])
            return when(span["end"] > prev_end, concat(prefix, span["replacement"]))

        suffix = substr(text, array_max(running_max_ends) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda running_max_ends: let(
                split_into_blocks(text),
                lambda blocks: rebuild_text(sorted_spans, running_max_ends, blocks),
            ),
        )

    def compare_spans(a: Column, b: Column) -> Column:
        return when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        )

    replaced_text = let(array_sort(spans, compare_spans), apply_replacements)
    return when(array_size(spans) > 0, replaced_text).otherwise(text)


def _span_ending_at(value: Column, end: Column) -> Column:
    return struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _element_or_zero(numbers: Column, index: Column) -> Column:
    return coalesce(get(numbers, index), lit(0))
