"""Test writing one score file per input file, as used for large numbers of input files."""

from pathlib import Path

from riskloom.sources.sinks import OutputFolder
from tests.support import create_df, rows_of

SCORES_SCHEMA = "file_id bigint, line_no int, transactionid bigint, score double"


def texts(output_dir: Path) -> dict[str, bytes]:
    return {
        file.parent.name: file.read_bytes()
        for file in output_dir.glob("scores/*/*.csv")
    }


def test_writes_one_file_per_partition_matching_spark_csv_output(spark, tmp_path):
    rows = [
        (1, 3, 7, 0.1 + 0.2),
        (1, 2, 2**62, 1e-9),
        (2, 2, 7, None),
        (None, 2, -1, 1.0),
    ]
    scores_df = create_df(spark, SCORES_SCHEMA, rows)
    actual_dir = tmp_path / "with space"
    expected_dir = tmp_path / "usual"
    sorted_df = scores_df.repartition(1).sortWithinPartitions("file_id", "line_no")
    OutputFolder(spark, str(expected_dir)).write_scores(sorted_df, "score", ["file_id"])

    OutputFolder(spark, str(actual_dir)).write_scores_per(
        "file_id", scores_df, "score", "line_no"
    )

    assert texts(actual_dir) == texts(expected_dir)
    assert len(list(actual_dir.glob("scores/*/*"))) == 3
    assert (actual_dir / "scores" / "_SUCCESS").exists()


def test_rerun_overwrites_existing_score_files(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))

    for rows in ([(1, 2, 7, 0.5), (2, 2, 8, 0.5)], [(2, 2, 9, 0.25)]):
        output.write_scores_per(
            "file_id", create_df(spark, SCORES_SCHEMA, rows), "score", "line_no"
        )

    assert rows_of(output.read_scores(["file_id"])) == [(9, 0.25, 2)]
