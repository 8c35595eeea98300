"""Tests for the duplicate Bloom filter: false negatives, false positives and broadcast size."""

import numpy as np

from riskloom import runtime
from riskloom.llm.bloom import build_duplicate_filter

UNIQUE, REPEATED = 40_000, 2_000


def build_filter_and_hashes(spark):
    """Return a filter and its input hashes. The first ``REPEATED`` recur within or across tasks."""
    ids = spark.range(UNIQUE, numPartitions=5)
    with_local_duplicates = ids.selectExpr(
        f"explode(IF(id < {REPEATED // 2}, array(id, id), array(id))) id"
    )
    hashes_df = with_local_duplicates.union(
        spark.range(REPEATED // 2, REPEATED)
    ).selectExpr("xxhash64(id)")
    hashes = np.array(ids.selectExpr("xxhash64(id)").toArrow().column(0))
    return build_duplicate_filter(hashes_df, UNIQUE + REPEATED), hashes


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter, hashes = build_filter_and_hashes(spark)

    assert bloom_filter.holds(hashes[:REPEATED]).all()
    assert bloom_filter.holds(hashes[REPEATED:]).mean() < 0.02


def test_filter_shrunk_to_broadcast_limit_has_no_false_negatives(spark):
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_BYTES, "2000")

    bloom_filter, hashes = build_filter_and_hashes(session)

    assert bloom_filter.words.value.nbytes <= 2000
    assert bloom_filter.holds(hashes[:REPEATED]).all()
