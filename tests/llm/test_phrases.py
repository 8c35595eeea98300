"""Tests for locally consistent parsing: agreement with a reference parser and shift invariance."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit

from riskloom.llm import phrases
from riskloom.llm.batches import hash_segments
from tests.llm.corpus import create_docs_df, make_edge_case_rows, generate_text
from tests.support import create_df


def reference_coin_toss(labels):
    """Run one round of deterministic coin tossing, assuming the first symbol differs at bit 0."""
    diff_masks = [1, *(a ^ b for a, b in pairwise(labels))]
    lowest_bits = [(mask & -mask).bit_length() - 1 for mask in diff_masks]
    return [2 * bit + (label >> bit & 1) for label, bit in zip(labels, lowest_bits)]


def reference_phrases(text):
    """Return (hash, start, end) for every non-leaf node in the text's parse tree."""

    def merge_nodes(children):
        if len(children) == 1:
            return children[0]
        hashes = np.array([child[0] for child in children], dtype=np.uint64)
        nodes.add(
            phrase := (
                int(hash_segments(hashes, [0])[0]),
                children[0][1],
                children[-1][2],
            )
        )
        return phrase

    nodes, level = set(), [
        (ord(character), i, i + 1) for i, character in enumerate(text)
    ]
    while len(level) > 1:
        level = [
            merge_nodes(list(run))
            for _, run in groupby(level, key=lambda symbol: symbol[0])
        ]
        labels = reference_coin_toss(
            reference_coin_toss(
                reference_coin_toss(
                    reference_coin_toss([phrase_hash for phrase_hash, _, _ in level])
                )
            )
        )
        peaks = [
            i
            for i in range(2, len(level) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        segments = list(pairwise([0, *peaks, len(level)]))
        assert max(labels) < 6 and max(end - start for start, end in segments) <= 12
        level = [merge_nodes(level[start:end]) for start, end in segments]
    return nodes


def collect_phrases(spark, texts, min_chars):
    df = create_df(spark, "text string", zip(texts)).coalesce(1)
    return [
        row[0]
        for row in df.select(phrases.extract_phrases("text", min_chars)).collect()
    ]


def test_batch_parsing_matches_reference(spark):
    texts = [
        "ab",
        "",
        "bbbb",
        "abababababab" * 9,
        "é😀 x",
        *(generate_text(n, 7 * n) for n in range(30)),
    ]

    for text, actual in zip(
        texts, collect_phrases(spark, texts, min_chars=1), strict=True
    ):
        assert {
            (phrase_hash % 2**64, start, end) for phrase_hash, start, end in actual
        } == reference_phrases(text)


def test_passage_has_same_inner_phrases_at_any_offset(spark):
    passage = generate_text(1, 2000)
    prefixes = [generate_text(2, 50)[:length] for length in (0, 1, 2, 3, 77)]

    trees = collect_phrases(
        spark, [prefix + passage + prefix[::-1] for prefix in prefixes], min_chars=12
    )

    inner_phrases = [
        {
            (phrase_hash, start - len(prefix))
            for phrase_hash, start, end in tree
            if 2000 < start - len(prefix) < len(passage) - 2000 and end - start < 100
        }
        for prefix, tree in zip(prefixes, trees)
    ]
    assert len(inner_phrases[0]) > 300 and all(
        phrase_set == inner_phrases[0] for phrase_set in inner_phrases
    )


def test_edge_case_fingerprints_match_if_and_only_if_texts_match(either_spark):
    df = phrases.with_fingerprints(create_docs_df(either_spark, make_edge_case_rows()))

    fingerprint_hex = phrases.fingerprint_to_hex(col("fingerprint"))
    actual = df.select(coalesce("text", lit("")), fingerprint_hex).collect()

    assert (
        len(actual) == len(make_edge_case_rows())
        and dict(actual)[""] == "0000000000000000:"
    )
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))


def test_similarity_reflects_fraction_of_shared_text(spark):
    first, second, third = (generate_text(seed, 1500) for seed in (1, 2, 3))
    pairs = [
        (first, first, 1.0),
        (None, "", 1.0),
        ("", "x", 0.0),
        (first, f"New opening. {first}", pytest.approx(0.97, abs=0.03)),
        (first + second, first + third, pytest.approx(1 / 3, abs=0.1)),
        (first, second, pytest.approx(0, abs=0.02)),
    ]
    df = create_df(spark, "a string, b string", (pair[:2] for pair in pairs)).coalesce(
        1
    )

    result = df.select(
        phrases.fingerprint_similarity(
            phrases.fingerprint("a"), phrases.fingerprint("b")
        )
    )

    assert [row[0] for row in result.collect()] == [pair[2] for pair in pairs]
