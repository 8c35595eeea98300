"""Tests for PII and disclosive term redaction. All addresses, numbers and names are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from riskloom import runtime
from riskloom.llm.sanitise import (
    DisclosureSettings,
    find_entity_spans,
    find_disclosive_terms,
    sanitise,
)
from riskloom.llm.spans import replace_spans
from tests.llm.corpus import create_docs_df, make_edge_case_rows
from tests.support import assert_same_rows, create_df, rows_of


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    doubled = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in doubled) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_entity_spans_match_reference_regexes_on_fuzzed_texts(spark):
    fragments = [
        *"a@b.c _ - . . + @ ( ) 0 1 7 25 255 256 😀 é x.y 1.2.3.4 0000000000012".split(),
        *(
            " ",
            " ",
            "\n",
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (202) 555-0143",
        ),
    ]
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices(fragments, k=n % 90)) for n in range(1500))]

    docs = create_docs_df(spark, enumerate(texts))
    actual = docs.select("text", find_entity_spans(col("text"))).collect()

    assert {span.kind for _, spans in actual for span in spans} == set(
        REFERENCE_PII_RULES
    )
    for text, spans in actual:
        assert [span[:3] for span in spans] == reference_pii_spans(text), text


def make_cooccurrence_corpus():
    """Build a corpus where an email appears in all "Zbig Kowalski" texts and 3 of 4 "elm" texts."""
    pii_texts = [
        f"ask {verb} Zbig Kowalski, zk@example.org, on Elm row"
        for verb in ("for", "of", "a")
    ]
    filler_texts = [f"ask for a koala on the row of {n} elks" for n in range(96)]
    return list(enumerate([*pii_texts, "The ELM 😀 is an elm", *filler_texts]))


def test_disclosure_is_mutual_information_over_information_content(either_spark):
    terms_df = find_disclosive_terms(
        create_docs_df(either_spark, make_cooccurrence_corpus()),
        DisclosureSettings(0.9),
    )

    elm_score = math.log(0.03 / (0.03 * 0.04)) / -math.log(0.03)
    assert_same_rows(
        terms_df.collect(),
        [
            ("kowalski", 1.0, "ko*"),
            ("zbig", 1.0, "[REMOVED]"),
            ("elm", elm_score, "el*"),
        ],
    )


def test_disclosive_term_is_masked_in_texts_without_the_entity(either_spark):
    docs = create_docs_df(either_spark, make_cooccurrence_corpus())

    sanitised_rows = rows_of(sanitise(docs, DisclosureSettings(0.9)))

    assert sanitised_rows[0][1] == "ask for [REMOVED] ko*, [EMAIL], on el* row"
    assert [span[:3] for span in sanitised_rows[0][2]] == [
        ("email", 23, 37),
        ("term", 8, 12),
        ("term", 13, 21),
        ("term", 42, 45),
    ]
    assert sanitised_rows[3][1] == "The el* 😀 is an el*"
    assert sanitised_rows[4:] == [(*row, []) for row in make_cooccurrence_corpus()[4:]]


def test_terms_are_masked_above_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_BYTES, "2000")
    texts = [
        f"{verb} the name{n} at 10.0.0.{n}"
        for n in range(40)
        for verb in ("see", "ask")
    ]

    sanitised_df = sanitise(create_docs_df(session, enumerate(texts)))

    assert {row.text for row in sanitised_df.collect()} == {
        "see the na* at [IP]",
        "ask the na* at [IP]",
    }


def test_disclosure_ignores_duplicate_texts_and_distant_words(spark):
    distant_texts = [
        f"faraway{' pad' * 20} 10.0.0.1 pad {'pad ' * n}" for n in range(3)
    ]
    texts = [*["rareword 10.9.8.7"] * 5, *distant_texts, *["pad"] * 50]

    assert (
        find_disclosive_terms(create_docs_df(spark, enumerate(texts))).collect() == []
    )


def test_sanitise_handles_edge_case_rows_and_pii_heavy_texts(spark):
    pii_heavy_text = " ".join(f"é u{n}@example.org" for n in range(5000))
    rows = [*make_edge_case_rows(), (9, pii_heavy_text), (10, "a@b" + ".c" * 20_000)]

    sanitised_df = sanitise(create_docs_df(spark, rows))

    unchanged = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    masked = [(9, " ".join(["é [EMAIL]"] * 5000)), (10, "[EMAIL]")]
    assert_same_rows(rows_of(sanitised_df, "doc_id", "text"), unchanged + masked)


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        (None, "0123456789"),
        ([(7, 10, "B"), (0, 2, "A")], "A23456B"),
        ([(1, 3, "inner"), (1, 8, "A"), (4, 5, "inner")], "0A89"),
        ([(1, 5, "A"), (3, 7, "B"), (7, 8, "C")], "0ABC89"),
    ],
)
def test_replacing_overlapping_spans_removes_all_covered_text(spark, spans, expected):
    ddl = "spans array<struct<start: int, end: int, replacement: string>>"

    df = create_df(spark, ddl, [(spans,)])
    replaced_df = df.select(replace_spans(lit("0123456789"), df.spans))

    assert replaced_df.first()[0] == expected
