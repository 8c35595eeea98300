"""Tests for the corpus jobs and pipeline, using the smallest sample plus edge-case rows."""

import re
import runpy
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom import runtime
from riskloom.llm import jobs, jobs_sql
from riskloom.llm.documents import DOCUMENTS, LABELS, read_corpus
from riskloom.llm.simhash import find_near_duplicates
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.llm.test_sanitise import reference_pii_spans
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_feed_table,
    read_feed,
    rows_of,
    get_sample_data_dir,
    run_duckdb_query,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    sample_dir = get_sample_data_dir("sf0.001")
    edge_cases = create_feed_table(
        DOCUMENTS,
        ({"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()),
    )
    docs = pa.concat_tables([read_feed(sample_dir, DOCUMENTS), edge_cases])
    pq.write_table(docs, path / "documents.parquet")
    pq.write_table(read_feed(sample_dir, LABELS), path / "labels.parquet")
    return str(path)


def read_document_texts(folder):
    return [
        (row["doc_id"], row["text"] or "")
        for row in read_feed(folder, DOCUMENTS).to_pylist()
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.repeated_line_report, jobs_sql.REPEATED_LINE_REPORT),
    ],
    ids=["exact_duplicate_groups", "repeated_line_report"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_same_table(job(spark, folder).toArrow(), run_duckdb_query(sql, folder))


def test_personal_data_report_lists_pattern_spans_before_term_spans(spark, folder):
    def build_expected_row(doc_id, text):
        counts = Counter(kind for kind, _, _ in reference_pii_spans(text))
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        )
        kind_counts = (counts[kind] for kind in ("email", "ip", "card", "phone"))
        return (
            doc_id,
            *kind_counts,
            sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )

    report = jobs.personal_data_report(spark, folder).collect()

    without_terms = [(*row[:6], re.sub(",?term:.*", "", row.spans)) for row in report]
    assert_same_rows(
        without_terms, (build_expected_row(*row) for row in read_document_texts(folder))
    )


def test_shard_manifest_matches_written_texts(spark, folder, tmp_path):
    manifest = jobs.shard_manifest(spark, folder, str(tmp_path)).collect()

    encoded = [(doc_id, text.encode()) for doc_id, text in read_document_texts(folder)]
    expected = (
        (doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded
    )
    assert_same_rows((row[:4] for row in manifest), expected)
    assert all(
        row.shard in range(40) and row.grown_shard in (row.shard, 40)
        for row in manifest
    )


def test_source_mix_allocates_150_percent_of_word_count(spark, folder):
    plan = jobs.source_mix(spark, folder).collect()

    targets = {(row.source_size, row.target) for row in plan}
    assert sum(target for _, target in targets) == pytest.approx(
        1.5 * sum(r.size for r in plan)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan)


def test_passage_report_accounts_for_every_character(spark, folder):
    report = jobs.repeated_passage_report(spark, folder).collect()

    lengths = ((row.doc_id, len(row.text) + row.removed_chars) for row in report)
    assert_same_rows(
        lengths, ((doc_id, len(text)) for doc_id, text in read_document_texts(folder))
    )


def test_near_duplicate_groups_format_fingerprints_as_16_hex_digits(spark, folder):
    fingerprints = {
        row.fingerprint for row in jobs.near_duplicate_groups(spark, folder).collect()
    }

    assert "0" * 16 in fingerprints and all(
        re.fullmatch("[0-9a-f]{16}", text) for text in fingerprints
    )


def test_cli_writes_job_result(spark, folder, tmp_path, monkeypatch):
    options = [
        "document_fingerprints",
        "--data-dir",
        folder,
        "--result-dir",
        str(tmp_path),
    ]
    monkeypatch.setattr("sys.argv", ["riskloom.llm", *options])

    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("riskloom.llm", run_name="__main__")

    assert len(pq.read_table(tmp_path / "document_fingerprints")) == len(
        read_document_texts(folder)
    )


def test_each_pipeline_stage_transforms_previous_stage_output(spark, folder):
    results = [with_conflicting_columns(read_corpus(spark, folder))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(runtime.stage(stage(spark, results[-1], folder), name))

    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(rows_of(docs)) for docs in results[:-1]
    )
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    assert (
        raw > non_toxic > exact_deduped > near_deduped
        and near_deduped.total() > 0.7 * raw.total()
    )
    assert len({row[1] for row in exact_deduped}) == exact_deduped.total()
    assert find_near_duplicates(results[3]).filter("group_size > 1").isEmpty()
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}
    tokenised = rows_of(results[-1], "doc_id", "round_trip")
    assert_same_rows(tokenised, ((row[0], True) for row in mixed.elements()))
    files = sorted(results[-2].inputFiles())
    ids_in_mix_order = (
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    )
    assert rows_of(results[-1], "step", "doc_id") == list(enumerate(ids_in_mix_order))


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    for feed in (DOCUMENTS, LABELS):
        pq.write_table(create_feed_table(feed, []), tmp_path / f"{feed.name}.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
