"""Tests for exact deduplication, using hand-computed cases and a reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

from riskloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    DOCS_WITH_SOURCE_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows_of


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        normalised = re.sub(r"[\x20\x09-\x0d]+", " ", text or "")
        groups[sha256(normalised.encode()).hexdigest()].append((doc_id, text))
    return groups


def test_normalisation_collapses_whitespace_without_lowercasing_or_trimming(spark):
    texts = ["a b", "a \t\r\n b", "a\vb", " a b", "A b", "a b", None, ""]

    result = find_exact_duplicates(create_docs_df(spark, enumerate(texts)))

    assert [row[1] for row in rows_of(result, "doc_id", "keep_id")] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
    ]


def test_edge_cases_and_large_group_match_reference(either_spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n % 3 and n, 5)) for n in range(100, 700)),
    ]
    docs = create_docs_df(either_spark, rows)
    groups = reference_duplicate_groups(rows)

    assert_same_rows(
        find_exact_duplicates(docs).collect(),
        (
            (doc_id, members[0][0], len(members), index == 0, digest)
            for digest, members in groups.items()
            for index, (doc_id, _) in enumerate(members)
        ),
    )
    assert_same_rows(
        drop_exact_duplicates(docs).collect(), (group[0] for group in groups.values())
    )


def test_ties_on_id_and_text_are_broken_by_other_columns(spark):
    docs = create_docs_df(
        spark,
        [(1, "x", "wiki"), (1, "x", "books"), (2, "x", "art")],
        DOCS_WITH_SOURCE_SCHEMA,
    )

    assert rows_of(drop_exact_duplicates(docs)) == [(1, "x", "books")]
