"""Test that user-declared columns propagate from input files to the bundle and all scoring paths."""

import pytest

from riskloom import cli
from riskloom.errors import ConfigurationError
from riskloom.model.bundle import load_bundle
from riskloom.plans import scoring
from riskloom.schema import REQUESTS, UNLABELLED
from riskloom.sources.tables import read_path
from tests.odd_rows import MINIMAL_RECORD, SHORT_HEADER, make_request_payload
from tests.support import write_feed_file, create_feed_table, read_csv_parts, rows_of

HEADER = f"{SHORT_HEADER},Shop Name,session_count,gift"
EXTRA_COLUMNS_SCHEMA = "`Shop Name` string, session_count int, gift boolean"
FEATURES = ("shop_name_freq", "extra_session_count", "gift_freq", "agg_id_12")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Train on data where only the shop name predicts fraud and return the run directory."""
    run_dir = tmp_path_factory.mktemp("extra-columns")
    shops = enumerate(["kiosk", "mall", "mall", "mall"] * 10)
    lines = (
        f"\n{i},5,KE,p2p,1,1,{shop},7,true,{i},{int(shop == 'kiosk')}"
        for i, shop in shops
    )
    csv_contents = {
        "labelled": f"{HEADER},TransactionDT,isFraud{''.join(lines)}",
        "unlabelled": f"{HEADER}\n50,5,KE,p2p,1,1,kiosk,3,True\n51,5,KE,p2p,1,1,mall,,false",
        "sessions": "TransactionID,id_01,id_12\n50,,4\n50,,6",
    }
    options = [
        "--extra-columns",
        EXTRA_COLUMNS_SCHEMA,
        "--extra-session-columns",
        "id_12 double",
    ]
    for name, text in csv_contents.items():
        (run_dir / f"{name}.csv").write_text(text)
        options += [f"--{name}-path", str(run_dir / f"{name}.csv")]
    options += ["--output-dir", str(run_dir), "--trees", "4"]
    assert cli.main(["train_from_files", *options]) == 0
    return run_dir


def test_saved_bundle_includes_extra_columns_as_features(spark, run):
    model = load_bundle(spark, str(run / "bundle"))

    features_df = model.features.transform(
        read_path(spark, str(run / "unlabelled.csv"), model.feed)
    )

    assert rows_of(
        features_df, "transactionid", *FEATURES, "id_numeric_missing_rate"
    ) == [
        (50, 0.25, 3.0, 1.0, 5.0, 0.5),
        (51, 0.75, None, 0.0, None, 1.0),
    ]
    ranked_features = read_csv_parts(run / "feature_importance").feature
    assert ranked_features.iloc[0] == "shop_name_freq" and set(FEATURES) < set(
        ranked_features
    )


def test_file_and_request_scoring_use_extra_columns_from_bundle(spark, run, tmp_path):
    bundle_dir = str(run / "bundle")
    payload = make_request_payload(
        *(MINIMAL_RECORD | {"Shop Name": shop} for shop in ("kiosk", "mall"))
    )
    write_feed_file(
        tmp_path,
        REQUESTS,
        create_feed_table(REQUESTS, [{"request_id": 1, "payload": payload}]),
    )

    scores_df = scoring.score_file(
        spark, str(run / "unlabelled.csv"), str(tmp_path), bundle_dir
    )
    response = scoring.answer_score_requests(
        spark, str(tmp_path), bundle_dir=bundle_dir
    ).first()

    (_, kiosk_score), (_, mall_score) = rows_of(scores_df)
    assert kiosk_score > 0.5 > mall_score
    assert (
        str(kiosk_score) in response.response_json
        and str(mall_score) in response.response_json
    )


def test_missing_extra_columns_are_imputed_with_training_medians(spark, run, tmp_path):
    (tmp_path / "plain.csv").write_text(f"{SHORT_HEADER}\n51,5,KE,p2p,1,1")

    scores_df = scoring.score_file(
        spark, f"{tmp_path}/plain.csv", str(tmp_path), f"{run}/bundle"
    )

    assert rows_of(scores_df) == [(51, read_csv_parts(run / "scores").isFraud.min())]


@pytest.mark.parametrize(
    "declaration", ["Country string", "seen date", "no type given"]
)
def test_rejects_invalid_column_declaration(spark, declaration):
    with pytest.raises(ConfigurationError):
        UNLABELLED.with_extras(declaration)
