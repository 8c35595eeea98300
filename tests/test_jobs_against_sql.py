"""Test that every job with reference SQL matches the result of running that SQL in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrame

from riskloom import runtime
from riskloom.plans.catalog import Job, get_all_jobs
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.sinks import OutputFolder
from tests.support import assert_same_table, get_physical_plan, run_duckdb_query

JOBS = get_all_jobs()

# Jobs whose execution path depends on lookup or group size, or that may be time-zone sensitive.
SIZE_SENSITIVE_JOBS = (
    "account_takeover_signals",
    "amount_ranks",
    "build_feature_table",
    "channel_fraud_rates",
    "chronological_split",
    "class_conditional_profile",
    "compound_risk_grid",
    "entity_reputation",
    "fold_class_balance",
    "hops_to_known_fraud",
    "merge_identity_rollup",
    "merge_label_feedback",
    "numeric_feature_drift",
    "ranking_metrics",
    "recall_at_review_budget",
    "rolling_account_velocity",
    "shared_device_rings",
    "stream_daily_score_monitor",
    "univariate_screen",
    "upsert_transactions",
    "v_block_correlations",
    "validate_score_files",
    "weekly_score_drift",
)


def get_reference_sql(job: Job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


CASES = [
    *((name, "spark") for name, job in JOBS.items() if get_reference_sql(job)),
    *((name, "huge_spark") for name in SIZE_SENSITIVE_JOBS),
]


def assert_scalable_plan(df: DataFrame) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )


@pytest.fixture(scope="module", autouse=True)
def checked_intermediates():
    """Check the plan of each materialized DataFrame, since the job's final plan omits it."""

    def with_plan_check(write_fn):
        def wrapper(*args, **kwargs):
            assert_scalable_plan(
                next(arg for arg in args if isinstance(arg, DataFrame))
            )
            return write_fn(*args, **kwargs)

        return wrapper

    patch_targets = {
        runtime: ["checkpoint", "stage"],
        OutputFolder: ["write_table"],
        BatchTable: ["commit"],
    }
    with pytest.MonkeyPatch.context() as monkeypatch:
        for target, names in patch_targets.items():
            for name in names:
                monkeypatch.setattr(
                    target, name, with_plan_check(getattr(target, name))
                )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, huge_spark, odd_data):
    """Run the selected cases concurrently, since one job leaves cores idle on small tables."""
    sessions = {"spark": spark, "huge_spark": huge_spark}

    def run_job(name: str, session: str):
        result_df = JOBS[name](sessions[session], str(odd_data))
        return result_df, result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["session"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "session"), CASES)
def test_job_matches_reference_sql(name, session, outcomes, odd_data):
    result_df, arrow_table = outcomes[name, session].result()

    assert arrow_table.num_rows > 0
    assert_same_table(
        arrow_table, run_duckdb_query(get_reference_sql(JOBS[name]), odd_data)
    )
    assert_scalable_plan(result_df)
