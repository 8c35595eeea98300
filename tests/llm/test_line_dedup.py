"""Tests for line deduplication, using hand-computed cases and a reference implementation."""

from collections import defaultdict

import pytest

from riskloom.errors import ConfigurationError
from riskloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, rows_of


def reference_line_dedup(rows, min_chars, min_documents, select_keep_id):
    def normalise(line):
        return line.encode().strip().lower().decode()

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalise(line)]
        if len(normalise(line)) < min_chars or len(ids) < min_documents:
            return True
        return doc_id == select_keep_id(ids - {None})

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalise(line)].add(doc_id)
    for doc_id, lines in doc_lines:
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_shared_line_is_kept_only_in_first_document_including_its_repeats(spark):
    rows = [
        (1, "menu\nsign up\nSIGN UP"),
        (2, "  Sign Up\r\nbody\nmenu"),
        (3, "sign up\nsign up"),
        (4, "élan vital\nélan vital\nélan vital\nmenu\n"),
        (5, "Élan vital"),
        (6, "élan vital"),
    ]

    cleaned = remove_repeated_lines(
        create_docs_df(spark, rows), min_chars=5, min_documents=3
    )

    assert rows_of(cleaned) == [
        (1, "menu\nsign up\nSIGN UP", 3, 0),
        (2, "body\nmenu", 3, 1),
        (3, "", 2, 2),
        (4, rows[3][1], 5, 0),
        (5, "Élan vital", 1, 0),
        (6, "élan vital", 1, 0),
    ]


def test_edge_cases_and_high_frequency_line_match_reference(either_spark):
    pages = [
        (
            n,
            "\n".join(
                [
                    generate_text(1),
                    generate_text(n, 9),
                    generate_text(n % 70, 9),
                    generate_text(n % 2, 3),
                ]
            ),
        )
        for n in range(100, 400)
    ]
    rows = [*make_edge_case_rows(), *pages, (9, f"{generate_text(1)}\n" * 3000)]

    cleaned = remove_repeated_lines(create_docs_df(either_spark, rows), keep="last")

    assert_same_rows(cleaned.collect(), reference_line_dedup(rows, 40, 5, max))


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ConfigurationError):
        remove_repeated_lines(create_docs_df(spark, []), keep="middle")
