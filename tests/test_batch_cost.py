"""Tests that scoring a large micro-batch runs each expensive step only once."""

import math
from unittest.mock import patch

from pyspark.sql.functions import col, transform

from riskloom import runtime
from riskloom.functions.numeric import all_finite, finite
from riskloom.model.bundle import load_bundle
from riskloom.operators import joins
from riskloom.plans import streams
from riskloom.schema import UNLABELLED
from riskloom.sources.tables import read_table
from tests.support import create_df, get_physical_plan, rows_of, get_sample_data_dir


def test_hot_key_detection_does_not_compute_features(huge_spark, training_run):
    batch_df = read_table(huge_spark, get_sample_data_dir("sf0.01"), UNLABELLED)
    builder = load_bundle(huge_spark, str(training_run / "bundle")).features.for_batch(
        batch_df
    )

    with patch.object(
        joins, "_pieces_per_key", return_value=None
    ) as mock_skew_detection:
        builder.transform(batch_df)

    [ids_df] = (
        call.args[0]
        for call in mock_skew_detection.call_args_list
        if call.args[1] == ["transactionid"]
    )
    assert "Join" not in get_physical_plan(ids_df)


def test_all_finite_matches_elementwise_finite(spark):
    arrays = [[1.0, -2.0], [math.inf, 0.0], [-1e300, None], [], None]
    df = create_df(spark, "cells array<double>", [(cells,) for cells in arrays])

    bounded_df = df.select(all_finite(col("cells")))

    assert rows_of(bounded_df) == rows_of(df.select(transform("cells", finite)))


def test_request_stream_does_not_sort_parsed_records(spark, training_run, tmp_path):
    directories = (
        get_sample_data_dir("sf0.001"),
        str(tmp_path),
        str(training_run / "bundle"),
    )
    original_checkpoint = runtime.checkpoint
    plans = []

    def capture_plan_and_checkpoint(df):
        if "records" in df.columns:
            plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(runtime, "checkpoint", capture_plan_and_checkpoint):
        streams.stream_score_requests(spark, *directories)

    [plan] = plans
    assert "Sort" not in plan
