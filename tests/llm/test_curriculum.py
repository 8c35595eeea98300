"""Tests for curriculum planning: source targets, sampled word counts and training positions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.llm.curriculum import (
    MixSettings,
    mix_sources,
    plan_curriculum,
    with_training_steps,
)
from riskloom.llm.jobs import build_cyclic_schedule
from tests.llm.corpus import (
    DOCS_WITH_SOURCE_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows_of


def create_schedule_df(spark, curves):
    return create_df(spark, "source string, weights array<double>", curves)


def reference_budget_allocation(capacities, weights, budget):
    """Allocate a budget by weight, redistributing the remainder when a source is exhausted."""
    budget_per_weight = budget / sum(weights[source] for source in capacities)
    exhausted = {
        source: n
        for source, n in capacities.items()
        if n < budget_per_weight * weights[source]
    }
    if not exhausted:
        return {source: budget_per_weight * weights[source] for source in capacities}
    remaining = {
        source: n for source, n in capacities.items() if source not in exhausted
    }
    return exhausted | reference_budget_allocation(
        remaining, weights, budget - sum(exhausted.values())
    )


def test_positions_invert_the_integral_of_the_schedule(spark):
    curves = {
        "flat": [1.0],
        "rising": [0.0, 2.0],
        "late": [0.0, 0.0, 4.0],
        "falling": [2.0, 0.0],
    }
    rows = [(n, "two words", source) for n, source in enumerate(curves)]

    plan = plan_curriculum(
        create_docs_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
        create_schedule_df(spark, curves.items()),
        MixSettings(budget=2),
    )

    # Each document is sampled twice, at 25% and 75% of its source's cumulative weight.
    assert {row.source: row.positions for row in plan.collect()} == {
        "flat": pytest.approx([0.25, 0.75]),
        "rising": pytest.approx([0.5, 0.75**0.5]),
        "late": pytest.approx([0.75, (1 + 0.75**0.5) / 2]),
        "falling": pytest.approx([1 - 0.75**0.5, 0.5]),
    }


def test_targets_are_redistributed_and_met_within_half_a_document(spark, huge_spark):
    sources = ["Z", "a", "a", "a", "a", "a", "b", "b", "￿", "😀", None, None]
    rows = [(n, generate_text(n, n % 41), sources[n % 12]) for n in range(100, 1000)]
    rows += [(*row, "a") for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    weights = {"Z": 3, "a": 1, "b": 2, "￿": 3, "😀": 1, None: 2}
    targets = reference_budget_allocation(
        {s: 2 * n for s, n in sizes.items()}, weights, 1.5 * sizes.total()
    )

    dfs = [
        create_docs_df(session, rows, DOCS_WITH_SOURCE_SCHEMA)
        for session in (spark, huge_spark)
    ]
    plan, large_scale_plan = (
        plan_curriculum(docs, build_cyclic_schedule(docs)).collect() for docs in dfs
    )

    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.size * len(row.positions)
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=30)
    assert max(len(row.positions) for row in plan) == 2
    assert_same_rows(plan, large_scale_plan)


def test_mix_follows_plan_and_shifts_between_sources_over_time(either_spark):
    rows = [(n, generate_text(n, 10), "web" if n % 2 else "books") for n in range(400)]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", "web"),
        (500, None, "web"),
        (501, "x", "unlisted"),
    ]
    docs = create_docs_df(either_spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    schedule = create_schedule_df(
        either_spark, [("web", [1.0, 0.0]), ("books", [0.0, 1.0])]
    )

    mixed = mix_sources(docs, schedule).collect()

    plan = plan_curriculum(docs, schedule).collect()
    samples = sorted(
        ((pos, row.doc_id) for row in plan for pos in row.positions), key=lambda x: x[0]
    )
    assert [row.doc_id for row in mixed] == [doc_id for _, doc_id in samples]
    assert set(map(tuple, mixed)) == set(rows[:-2])
    first_half = Counter(row.source for row in mixed[: len(mixed) // 2])
    assert first_half["web"] / first_half.total() == pytest.approx(0.75, abs=0.02)


def test_steps_follow_training_order_with_or_without_staging(huge_spark):
    rows = [
        (n, generate_text(n, 1 + n % 2 * 50), "web" if n % 2 else "books")
        for n in range(200)
    ]
    schedule = create_schedule_df(
        huge_spark, [("web", [0.0, 1.0]), ("books", [1.0, 0.0])]
    )
    mix = mix_sources(
        create_docs_df(huge_spark, rows, DOCS_WITH_SOURCE_SCHEMA), schedule
    )

    expected = list(enumerate(row.doc_id for row in mix.collect()))

    for df in (mix, runtime.stage(mix, "mix")):
        assert rows_of(with_training_steps(df), "step", "doc_id") == expected


def test_many_identical_rows_are_spread_across_partitions(huge_spark):
    rows = [(n, generate_text(n, 5), "web") for n in range(30)] + [
        (None, None, "web")
    ] * 300
    docs = create_docs_df(huge_spark, rows, DOCS_WITH_SOURCE_SCHEMA)

    plan = plan_curriculum(docs, create_schedule_df(huge_spark, [("web", [1.0])]))

    plan_rows = plan.withColumn("task", spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in plan_rows if row.doc_id is None)
    assert partition_counts.total() == 300 and max(partition_counts.values()) < 250


@pytest.mark.parametrize(
    "curves",
    [
        [("a", [-1.0, 3.0])],
        [("a", [])],
        [("a", [1.0, None])],
        [("a", [1.0]), ("a", [2.0])],
    ],
)
def test_rejects_invalid_schedule(spark, curves):
    with pytest.raises(ConfigurationError):
        plan_curriculum(
            create_docs_df(spark, [(1, "x", "a")], DOCS_WITH_SOURCE_SCHEMA),
            create_schedule_df(spark, curves),
        )
