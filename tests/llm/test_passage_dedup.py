"""Tests for content-defined chunking and passage deduplication."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np

from riskloom.llm.passage_dedup import chunks, gear_hashes, remove_repeated_passages
from tests.llm.corpus import create_docs_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, rows_of


def collect_chunks(spark, texts):
    df = create_df(spark, "text string", zip(texts)).coalesce(1)
    return [row[0] for row in df.select(chunks("text")).collect()]


def find_long_runs(doc_chunks, flags):
    groups = groupby(zip(doc_chunks, flags), lambda pair: pair[1])
    runs = ([chunk for chunk, _ in run] for flagged, run in groups if flagged)
    long_runs = (run for run in runs if run[-1].end_word - run[0].start_word >= 24)
    return [(run[0].start, run[-1].end) for run in long_runs]


def test_gear_hash_matches_bytewise_recurrence():
    data = np.frombuffer(generate_text(1).encode(), dtype=np.uint8)

    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_cover_text_contiguously_and_have_at_most_ten_words(spark):
    texts = [text for _, text in make_edge_case_rows() if text]

    for text, doc_chunks in zip(texts, collect_chunks(spark, texts)):
        assert (doc_chunks[0].start, doc_chunks[-1].end) == (0, len(text))
        assert all(a.end == b.start for a, b in pairwise(doc_chunks))
        assert all(1 <= chunk.end_word - chunk.start_word <= 10 for chunk in doc_chunks)


def test_insertion_changes_only_nearby_chunks_with_or_without_spaces(spark):
    for text in (generate_text(1, 2000), generate_text(1, 2000).replace(" ", "漢")):
        before, after = collect_chunks(
            spark, [text, f"{text[:5000]}inserted{text[5000:]}"]
        )

        assert len(before) > 200
        assert (
            len({chunk[:2] for chunk in before} - {chunk[:2] for chunk in after}) <= 6
        )


def test_51_word_passages_are_removed_from_all_but_first_document(spark):
    rng = random.Random(1)
    letter_passages = [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=51)) for _ in range(50)
    ]
    passages = [*letter_passages, *(generate_text(seed, 51) for seed in range(50))]
    texts = (
        f"{generate_text(1000 + n, n % 23)} {passages[n % 100]} {generate_text(2000 + n)}"
        for n in range(300)
    )
    rows = list(enumerate(texts))
    rows += [
        (
            n,
            f"{generate_text(1000 + n)} {generate_text(999, 20)} {generate_text(2000 + n)}",
        )
        for n in range(300, 320)
    ]

    cleaned = rows_of(remove_repeated_passages(create_docs_df(spark, rows)))

    for (doc_id, original), (_, text, repeated, removed) in zip(rows, cleaned):
        assert len(repeated) == (doc_id < 300) and len(removed) == (100 <= doc_id < 300)
        start, end = removed[0] if removed else (0, 0)
        assert text == original[:start] + original[end:]
        assert original[start:end].strip() in passages[doc_id % 100]


def test_edge_cases_and_duplicates_within_and_across_documents_match_reference(
    spark, either_spark
):
    duplicates = [
        (n, f"{generate_text(n % 2 * n, 30)} {generate_text(1)}")
        for n in range(100, 160)
    ]
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        (9, f"{generate_text(7)} and again {generate_text(7)}"),
    ]
    chunks_by_row = dict(zip(rows, collect_chunks(spark, [text for _, text in rows])))
    chunk_counts = Counter(chunk[:2] for row in rows for chunk in chunks_by_row[row])
    seen, expected = set(), {}
    for row in sorted(chunks_by_row, key=lambda row: (row[0] is None, row[0] or 0)):
        already_seen = [
            chunk[:2] in seen or bool(seen.add(chunk[:2]))
            for chunk in chunks_by_row[row]
        ]
        repeated = find_long_runs(
            chunks_by_row[row],
            [chunk_counts[chunk[:2]] > 1 for chunk in chunks_by_row[row]],
        )
        removed, text = find_long_runs(chunks_by_row[row], already_seen), row[1] or ""
        for start, end in reversed(removed):
            text = text[:start] + text[end:]
        expected[row] = row[0], text, repeated, removed

    cleaned = remove_repeated_passages(create_docs_df(either_spark, rows))

    assert_same_rows(cleaned.collect(), (expected[row] for row in rows))
