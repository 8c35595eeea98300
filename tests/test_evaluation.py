"""Test metrics, calibration, screening and estimates against manual and brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import calibration, estimates, evaluation, screening
from riskloom.plans import estimates as estimate_jobs
from riskloom.plans import evaluation as evaluation_jobs
from riskloom.plans.evaluation_sql import RANKING_METRICS
from riskloom.schema import LABELLED, SCORES, SESSIONS, UNLABELLED
from tests.support import (
    assert_same_rows,
    create_df,
    read_feed,
    rows_of,
    get_sample_data_dir,
    run_duckdb_query,
)

SCORED_SCHEMA = "run_id bigint, score double, isfraud int"
SAMPLE_SCORES = [
    (1, 0.9, 1),
    (1, 0.8, 0),
    (1, 0.8, 1),
    (1, 0.4, 0),
    (1, 0.3, 1),
    (1, 0.1, 0),
]


@pytest.fixture(params=["odd rows", "enough rows to compress a sketch"])
def data_dir(request, odd_data) -> str:
    return (
        str(odd_data) if request.param == "odd rows" else get_sample_data_dir("sf0.1")
    )


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def reference_isotonic_regression(
    scored: list[tuple[float, int]],
) -> list[tuple[float, int, float]]:
    """Return (score, row count, fitted value) tuples using the isotonic min-max formula."""
    row_counts = Counter(score for score, _ in scored)
    fraud_counts = Counter(score for score, label in scored if label)
    distinct_scores = sorted(row_counts)
    cum_rows, cum_frauds = (
        np.cumsum([0, *(counts[score] for score in distinct_scores)])
        for counts in (row_counts, fraud_counts)
    )

    def fit_at(index: int) -> float:
        ends = slice(index + 1, None)
        return max(
            ((cum_frauds[ends] - cum_frauds[i]) / (cum_rows[ends] - cum_rows[i])).min()
            for i in range(index + 1)
        )

    return [
        (score, row_counts[score], fit_at(index))
        for index, score in enumerate(distinct_scores)
    ]


def test_ranking_metrics_are_stepwise_and_null_when_required_class_is_missing(spark):
    scored_df = create_df(
        spark, SCORED_SCHEMA, [*SAMPLE_SCORES, (2, 0.5, 0), (3, 0.5, 1)]
    )

    assert_same_rows(
        evaluation.compute_ranking_metrics(scored_df).collect(),
        [(1, 6, 3, 34 / 45, 13 / 18), (2, 1, 0, None, None), (3, 1, 1, 1.0, None)],
    )


def test_sweep_includes_thresholds_that_flag_no_rows_or_all_rows(spark):
    sweep_df = evaluation.sweep_thresholds(
        create_df(spark, SCORED_SCHEMA, [*SAMPLE_SCORES, (2, -1.0, 1), (3, 2.0, 1)])
    )

    assert rows_of(sweep_df.groupBy("run_id").count()) == [(1, 91), (2, 91), (3, 91)]
    assert rows_of(
        sweep_df.where("step_no = 70"), "run_id", "threshold", "tn", "fp", "fn", "tp"
    ) == [
        (1, 0.7499999999999999, 2, 1, 1, 2),
        (2, 0.7499999999999999, 0, 0, 1, 0),
        (3, 0.7499999999999999, 0, 0, 0, 1),
    ]


def test_calibration_matches_reference_isotonic_regression(either_spark):
    rng = random.Random(3)
    samples = [(round(rng.random(), 2), rng.random()) for _ in range(400)]
    runs = {
        1: [(score, int(draw < score)) for score, draw in samples],
        2: [(score, int(draw > score)) for score, draw in samples],
        3: [(0.0, 1)],
        4: [(0.5, 0), (0.5 + 1e-12, 1), (1.0, 1)],
    }
    rows = [(run_id, *row) for run_id, scored in runs.items() for row in scored]
    counts_df = calibration.count_by_score(
        create_df(either_spark, SCORED_SCHEMA, [*rows, (1, 1.5, 0)])
    )

    calibrated_df = calibration.apply_calibration(
        counts_df.drop("frauds"), calibration.fit_isotonic(counts_df)
    )

    expected = [
        (run_id, *row)
        for run_id, scored in runs.items()
        for row in reference_isotonic_regression(scored)
    ]
    assert_same_rows(calibrated_df.collect(), expected)


def test_saved_calibration_handles_unseen_scores(spark, odd_data, tmp_path):
    calibrated_df = evaluation_jobs.calibrate_scores(
        spark, str(odd_data), str(tmp_path)
    )

    scores_pdf, labelled_pdf = (
        read_feed(odd_data, feed).to_pandas() for feed in (SCORES, LABELLED)
    )
    joined_pdf = scores_pdf[scores_pdf.score.between(0, 1)].merge(
        labelled_pdf, on="transactionid"
    )
    expected = [
        (run_id, *row)
        for run_id, run_pdf in joined_pdf.groupby("run_id")
        for row in reference_isotonic_regression(
            list(zip(run_pdf.score, run_pdf.isfraud))
        )
    ]
    assert_same_rows(calibrated_df.collect(), expected)

    steps_df = spark.read.parquet(str(tmp_path / "calibration_steps"))
    unseen_df = create_df(
        spark, "run_id bigint, score double", [(104, i / 50) for i in range(51)]
    )
    probabilities = [
        row[2] for row in rows_of(calibration.apply_calibration(unseen_df, steps_df))
    ]
    assert len(probabilities) == 51
    assert probabilities == sorted(probabilities)


def test_univariate_screen_imputes_nulls_with_median(spark):
    input_pdf = pd.DataFrame(
        {
            "isfraud": [1, 0, 0, 1, 1, 0, 0],
            "median_is_a_value": [None, None, 1, 2, 2, 3, 4],
            "median_lies_between": [None, None, 1, None, 2, 3, 3],
            "constant": [5, 5, None, 5, 5, 5, 5],
            "low_is_risky": [1, 7, 8, 2, None, 9, 9],
        }
    )
    columns = list(input_pdf)[1:]
    labels = input_pdf.isfraud.to_numpy()
    expected = []
    for column in columns:
        imputed = input_pdf[column].fillna(input_pdf[column].median()).to_numpy()
        ap_high = average_precision(imputed, labels)
        ap_low = average_precision(-imputed, labels)
        profile = (
            100 * input_pdf[column].isna().mean(),
            *input_pdf.groupby("isfraud")[column].median(),
        )
        expected.append(
            (
                column,
                *profile,
                max(ap_high, ap_low),
                "high" if ap_high >= ap_low else "low",
            )
        )

    ddl = ", ".join(f"{column} double" for column in input_pdf)
    input_df = create_df(
        spark, ddl, input_pdf.astype(object).where(input_pdf.notna(), None).to_numpy()
    )
    ranked_df = screening.rank_by_average_precision(input_df, columns)
    assert_same_rows(ranked_df.drop("ap_rank").collect(), expected)


def test_correlations_use_pairwise_complete_rows_and_are_stable_with_large_offsets(
    either_spark,
):
    rng = random.Random(8)
    rows = [
        (1e9 + i, 1e9 - i + rng.random() if i % 3 else None, 0.1 if i % 3 else i, None)
        for i in range(90)
    ]
    expected = (
        pd.DataFrame(rows, columns=list("abcd"), dtype=float)
        .sub([1e9, 1e9, 0, 0])
        .corr()
    )

    input_df = create_df(either_spark, "a double, b double, c double, d double", rows)
    assert_same_rows(
        screening.compute_pairwise_correlations(input_df, list("abcd")).collect(),
        [
            ("a", "b", 60, expected.a.b),
            ("a", "c", 90, expected.a.c),
            ("b", "c", 60, None),
            *((column, "d", 0, None) for column in "abc"),
        ],
    )


def test_approx_medians_are_within_rank_error(spark, data_dir):
    labelled_pdf = read_feed(data_dir, LABELLED).to_pandas().assign(**{"global": "all"})

    actual = estimate_jobs.approx_reference_medians(spark, data_dir).collect()

    assert (
        len(actual)
        == 1 + labelled_pdf.country.nunique() + labelled_pdf.channel.nunique()
    )
    for scope, group, n, median in actual:
        amounts = labelled_pdf.transactionamt[labelled_pdf[scope] == group].dropna()
        assert n == len(amounts)
        if n == 0:
            assert median is None
        else:
            assert max((amounts < median).sum(), (amounts > median).sum()) <= 0.501 * n


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    numeric_pdf = read_feed(data_dir, LABELLED).to_pandas().select_dtypes("number")
    sorted_values = {
        column: sorted(numeric_pdf[column].dropna()) for column in numeric_pdf
    }

    actual = estimate_jobs.approx_feature_quantiles(spark, data_dir).collect()

    assert len(actual) == 46 * 11
    for column, pct, n, estimate in actual:
        lower_rank, upper_rank = (
            bisect_fn(sorted_values[column], estimate)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert n == len(sorted_values[column])
        assert lower_rank < upper_rank
        assert lower_rank <= (pct / 100 + 0.001) * n + 1
        assert upper_rank >= (pct / 100 - 0.001) * n - 1


def test_approx_ranking_metrics_are_within_tolerance(spark, data_dir):
    exact_metrics = (
        run_duckdb_query(RANKING_METRICS, data_dir).sort_by("run_id").to_pylist()
    )

    actual = rows_of(estimate_jobs.approx_ranking_metrics(spark, data_dir))

    for (run_id, n, frauds, precision, auc), expected in zip(
        actual, exact_metrics, strict=True
    ):
        assert (run_id, n, frauds) == (
            expected["run_id"],
            expected["n"],
            expected["frauds"],
        )
        assert precision == pytest.approx(expected["average_precision"], abs=0.01)
        assert auc == pytest.approx(expected["roc_auc"], abs=0.002)


def test_tightly_clustered_scores_fall_back_to_exact_metrics(spark):
    clustered_scores = [(2, 0.5 + i * 1e-9, int(i >= 90)) for i in range(100)]

    metrics_df = estimates.bounded_ranking_quality(
        create_df(spark, SCORED_SCHEMA, [*clustered_scores, (3, 0.5, 0)])
    )

    assert rows_of(metrics_df) == [(2, 100, 10, 1.0, 1.0), (3, 1, 0, None, None)]


def test_approx_entity_counts_are_within_five_percent(spark, data_dir):
    train_pdf, test_pdf, sessions_pdf = (
        read_feed(data_dir, feed).to_pandas()
        for feed in (LABELLED, UNLABELLED, SESSIONS)
    )
    columns = ["transactionid", "transactiondt", "card1", "r_emaildomain"]
    combined_pdf = pd.concat([train_pdf[columns], test_pdf[columns]])
    weekly_groups = combined_pdf.groupby(combined_pdf.transactiondt // 604_800)

    actual = rows_of(estimate_jobs.approx_entity_counts(spark, data_dir))

    for (week_no, transaction_count, *entity_counts), (week, week_pdf) in zip(
        actual, weekly_groups, strict=True
    ):
        assert (week_no, transaction_count) == (week, len(week_pdf))
        entities = (
            week_pdf.card1,
            week_pdf.r_emaildomain,
            week_pdf.merge(sessions_pdf).deviceinfo,
        )
        assert entity_counts == pytest.approx(
            [values.nunique() for values in entities], rel=0.05, abs=2
        )
