"""Test reading tables, delivered files and requests, and writing score files.

File contents and payloads are synthetic, and most are intentionally malformed.
"""

import csv
import json
import os

import pytest

from riskloom.errors import MissingColumnsError, MissingInputError
from riskloom.plans import ingestion, quality
from riskloom.schema import (
    MODEL_INPUTS,
    REQUESTS,
    SCORES,
    SESSIONS,
    TRANSACTION_FILES,
    UNLABELLED,
)
from riskloom.sources import requests, tables
from riskloom.sources.delivered import IngestedLines
from riskloom.sources.sinks import OutputFolder
from tests.odd_rows import (
    BOM,
    MINIMAL_RECORD,
    MONDAY,
    SHORT_HEADER,
    make_file_records,
    make_request_payload,
)
from tests.support import (
    assert_same_table,
    write_feed_file,
    create_feed_df,
    create_feed_table,
    rows_of,
    get_sample_data_dir,
)


def parse_request_payloads(spark, payloads):
    request_rows = (
        {"request_id": i, "payload": payload} for i, payload in enumerate(payloads)
    )
    return requests.parse_requests(create_feed_df(spark, REQUESTS, request_rows))


@pytest.mark.parametrize("feed", MODEL_INPUTS, ids=lambda feed: feed.name)
def test_table_round_trips_through_csv_with_reordered_columns(spark, tmp_path, feed):
    # CSV cannot distinguish an empty string from a null.
    original = (
        tables.read_table(spark, get_sample_data_dir("sf0.001"), feed)
        .replace("", None)
        .toArrow()
    )
    with open(tmp_path / f"{feed.name}.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, sorted(feed.columns))
        writer.writerows([feed.source_names, *original.to_pylist()])

    assert_same_table(tables.read_table(spark, str(tmp_path), feed).toArrow(), original)


def test_trusted_csv_parses_null_markers_and_raises_on_invalid_number(spark, tmp_path):
    (tmp_path / "good.csv").write_text(f"{SHORT_HEADER},other\n1,NaN,N/A, p2p,3.0,,x\n")
    (tmp_path / "bad.csv").write_text(f"{SHORT_HEADER}\n1,ten,KE,p2p,3,4\n")

    valid_df, invalid_df = (
        tables.read_path(spark, str(tmp_path / name), UNLABELLED)
        for name in ("good.csv", "bad.csv")
    )

    assert rows_of(valid_df) == [(1, None, None, " p2p", None, 3)]
    with pytest.raises(
        Exception, match="TransactionAmt must be of type double, but holds: ten"
    ):
        invalid_df.collect()


def test_csv_uses_first_case_sensitive_header_match(spark, tmp_path):
    header = f"{BOM}v3,V3,{SHORT_HEADER},V3,country"
    (tmp_path / "file.csv").write_text(
        f"{header}\r\n7,8,1,5,KE,p2p,3,4,9,NG\r\n\r\n,,2\r\n"
    )

    df = tables.read_path(spark, str(tmp_path / "file.csv"), UNLABELLED)

    assert rows_of(df, "transactionid", "v3", "country") == [
        (1, 8.0, "KE"),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f'{SHORT_HEADER}\n2,5,"KE,p2p,1,1', "an unclosed quote"),
        (f"{SHORT_HEADER}\n2,5,KE,p2p,1,1,1", "surplus cells"),
        (f"{SHORT_HEADER}\nNA,5,KE,p2p,1,1", "TransactionID must be of type bigint"),
        (",".join(reversed(SHORT_HEADER.split(","))), "must be of type"),
    ],
)
def test_raises_on_malformed_line_or_header_mismatch(spark, tmp_path, text, complaint):
    (input_dir := tmp_path / "txn_test.csv").mkdir()
    (input_dir / "sound").write_text(SHORT_HEADER + "\n1,5,KE,p2p,1,1" * 3)
    (input_dir / "faulty").write_text(text)

    with pytest.raises(Exception, match=complaint):
        tables.read_table(spark, str(tmp_path), UNLABELLED)


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="txn_test.parquet"):
        tables.read_table(spark, str(tmp_path), UNLABELLED)

    (tmp_path / "txn_test.csv").write_text(SHORT_HEADER.replace("country", "Country"))
    with pytest.raises(MissingColumnsError, match="lacks required columns: country$"):
        tables.read_table(spark, str(tmp_path), UNLABELLED)


def test_invalid_input_is_quarantined_with_reason_and_raw_text(spark, tmp_path):
    reasons_by_line = {
        '2,"1': "unclosed_quote",
        "3,1,KE,p2p,1,1,1": "surplus_cells",
        "4,1e999": "unreadable_number",
        "NA,1": "missing_id",
    }
    files = make_file_records(
        None, "country\nKE", "\n".join([SHORT_HEADER, "1,5", "", *reasons_by_line])
    )
    lines = IngestedLines(spark, str(tmp_path), UNLABELLED)

    lines.load(create_feed_df(spark, TRANSACTION_FILES, files))

    assert rows_of(lines.accepted(), "file_id", "line_no", "transactionamt") == [
        (3, 2, 5.0)
    ]
    assert rows_of(
        lines.quarantine(), "file_id", "line_no", "rejected_text", "reason"
    ) == [
        (1, None, None, "empty_file"),
        (2, None, "country\nKE", "missing_required_column"),
        *(
            (3, line_no, *rejection)
            for line_no, rejection in enumerate(reasons_by_line.items(), start=4)
        ),
    ]


def test_directory_ingestion_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "txn_files"
    input_dir.mkdir()

    for day in (1, 2):
        (input_dir / f"day {day}.csv").write_text(f"{SHORT_HEADER}\n{day},5\n{day},5\n")
        result_df = ingestion.ingest_transaction_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    assert rows_of(result_df, "transactionid") == [(1,), (1,), (2,), (2,)]


def test_files_are_deduplicated_by_path_not_basename(spark, tmp_path):
    def write_session_file(day: int, value: int, mtime: int) -> None:
        file = tmp_path / "identity_files" / f"day {day}" / "sessions.csv"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"TransactionID,id_01\n1,{value}")
        os.utime(file, (mtime, mtime))

    def run_merge() -> list[tuple]:
        rollup_df = ingestion.merge_identity_rollup(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return rows_of(rollup_df, "new_sessions", "agg_id_01")

    write_feed_file(tmp_path, SESSIONS, create_feed_table(SESSIONS, []))
    for day in (1, 2, 3):
        write_session_file(day, value=day, mtime=1000)
    assert run_merge() == [(3, 2.0)]

    for day in (1, 2, 3):
        write_session_file(day, value=99, mtime=1001)
    assert run_merge() == [(3, 2.0)]


def test_request_gets_first_matching_status(spark):
    def make_payload_with(extra_fields: str) -> str:
        return make_request_payload(MINIMAL_RECORD).replace(
            "}]}", f", {extra_fields}}}]}}"
        )

    cases = [
        ('{"Records": []}', "malformed", None),
        ('{"records": null}', "malformed", None),
        ('{"records": {}}', "malformed", None),
        ('{"records": ""}', "malformed", None),
        (f"[{make_request_payload(MINIMAL_RECORD)}]", "malformed", None),
        (make_request_payload(MINIMAL_RECORD, None), "malformed", None),
        (make_request_payload(MINIMAL_RECORD, ""), "malformed", None),
        (make_request_payload([MINIMAL_RECORD]), "malformed", None),
        (make_payload_with('"V1": NaN'), "malformed", None),
        (make_request_payload({}, {}), "empty", 2),
        (make_request_payload({"note": {"nested": None}}), "missing_field", 1),
        (
            make_request_payload({key.upper(): 1 for key in MINIMAL_RECORD}),
            "missing_field",
            1,
        ),
        (make_request_payload(MINIMAL_RECORD, {}), "bad_value", 2),
        (make_payload_with('"TransactionID": null'), "bad_value", 1),
        (make_payload_with('"M1": true'), "bad_value", 1),
        (make_payload_with('"M1": {"a": "T"}'), "bad_value", 1),
        (make_payload_with('"V1": "1.5"'), "bad_value", 1),
        (make_payload_with('"V1": [1]'), "bad_value", 1),
        (make_payload_with('"C1": 1.5'), "bad_value", 1),
        (make_payload_with('"C1": false'), "bad_value", 1),
        (make_payload_with('"C1": {"a": 1, "a": 2}'), "bad_value", 1),
        (make_payload_with('"C1": 3.00000000000000000001'), "bad_value", 1),
        (make_payload_with('"C1": 1e-400'), "bad_value", 1),
        (make_payload_with('"C1": "3 "'), "bad_value", 1),
        (make_payload_with('"C1": 01'), "malformed", None),
        (make_payload_with("1: 2"), "malformed", None),
        (make_request_payload(MINIMAL_RECORD) + ', {"end": true}', "malformed", None),
        (make_request_payload(MINIMAL_RECORD) + ' "cut off', "malformed", None),
        (json.dumps({"records": json.dumps([MINIMAL_RECORD])}), "malformed", None),
        (
            make_request_payload(MINIMAL_RECORD).replace("{", '{"records": 5, ', 1),
            "ok",
            1,
        ),
        (
            make_request_payload(MINIMAL_RECORD).replace(
                "]}", '], "_end": "x", "end": 1}'
            ),
            "ok",
            1,
        ),
        (make_payload_with(f'"C1": {2**63}'), "bad_value", 1),
        (
            make_payload_with('"C1": "x", "C1": 2.0, "c2": "x", "country": null'),
            "ok",
            1,
        ),
        (
            make_payload_with(
                f'"V1": 1e-300, "V2": {10**30}, "V3": 0.{"3" * 30}, "C1": 1e2'
            ),
            "ok",
            1,
        ),
    ]

    parsed_df = parse_request_payloads(spark, [payload for payload, *_ in cases])

    expected = [(request_id, *case[1:]) for request_id, case in enumerate(cases)]
    assert rows_of(parsed_df, "request_id", "status", "record_count") == expected


def test_records_preserve_large_ids_float_precision_and_strings(spark):
    values = {"TransactionID": 2**63 - 1, "V1": 0.1 + 0.2, "M1": 'é"\n', "M2": "NA"}

    records_df = requests.request_records(
        parse_request_payloads(spark, [make_request_payload(MINIMAL_RECORD | values)])
    )

    assert rows_of(records_df, "transactionid", "v1", "m1", "m2", "m3") == [
        (2**63 - 1, 0.1 + 0.2, 'é"\n', "NA", None)
    ]


def test_integer_in_scientific_notation_preserves_precision(spark):
    payload = make_request_payload(MINIMAL_RECORD).replace(
        "}]}", ', "card1": 9.007199254740993e15}]}'
    )

    assert rows_of(
        requests.request_records(parse_request_payloads(spark, [payload])), "card1"
    ) == [(2**53 + 1,)]


def test_export_overwrites_previous_runs_and_preserves_precision(spark, tmp_path):
    for run_id in (1, 2):
        score = {
            "run_id": run_id,
            "transactionid": 7,
            "score": 1e-5 / 3,
            "scored_at": MONDAY,
        }
        write_feed_file(
            tmp_path / str(run_id), SCORES, create_feed_table(SCORES, [score])
        )
        exported_df = quality.export_score_files(
            spark, str(tmp_path / str(run_id)), str(tmp_path / "out"), "isFraud_prob"
        )

    [file] = (tmp_path / "out").rglob("*.csv")
    assert file.read_text().startswith("TransactionID,isFraud_prob\n7,")
    assert rows_of(exported_df) == [(2, 7, 1e-5 / 3)]


def test_missing_report_reads_as_empty(spark, tmp_path):
    scores_df = OutputFolder(spark, str(tmp_path)).read_scores()

    assert scores_df.columns == ["transactionid", "score"]
    assert scores_df.isEmpty()
