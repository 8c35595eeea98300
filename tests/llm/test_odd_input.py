"""Contract tests for every operator: empty input, passthrough columns and scalable query plans."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import lit

from riskloom import runtime
from riskloom.llm import (
    curriculum,
    exact_dedup,
    jobs,
    line_dedup,
    passage_dedup,
    phrases,
    pieces,
    sanitise,
    sharding,
    simhash,
    toxicity,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_WITH_SOURCE_SCHEMA,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def _fit_toxicity_without_labels(docs):
    return toxicity.fit_toxicity(docs, docs.select("doc_id", lit(None).alias("toxic")))


OPERATORS = {
    "near_copies": simhash.drop_near_duplicates,
    "personal_data": sanitise.sanitise,
    "exact_copies": exact_dedup.drop_exact_duplicates,
    "mix": lambda docs: curriculum.mix_sources(docs, jobs.build_cyclic_schedule(docs)),
    "pieces": lambda docs: pieces.tokenize(docs, pieces.PieceModel.load()),
    "lines": line_dedup.remove_repeated_lines,
    "fingerprints": phrases.with_fingerprints,
    "passages": passage_dedup.remove_repeated_passages,
    "toxicity": lambda docs: toxicity.with_toxicity(
        docs, _fit_toxicity_without_labels(docs)
    ),
    "shards": lambda docs: sharding.assign_shards(
        docs, sharding.build_uniform_topology(9)
    ),
}
JVM_ONLY_OPERATORS = {"personal_data", "mix", "shards"}


def run_all_operators(docs) -> dict:
    """Return each operator's DataFrame and rows. Runs concurrently, as one leaves cores idle."""

    def run(operator):
        result = operator(docs)
        return result, result.collect()

    tasks = (partial(run, operator) for operator in OPERATORS.values())
    return dict(zip(OPERATORS, runtime.run_concurrently(docs.sparkSession, *tasks)))


@pytest.fixture(scope="module")
def of_nothing(spark):
    return run_all_operators(create_docs_df(spark, [], DOCS_WITH_SOURCE_SCHEMA))


@pytest.fixture(scope="module")
def of_foreign_columns(spark):
    rows = [
        (1, generate_text(1), "web"),
        (1, generate_text(1), "web"),
        (2, generate_text(2), None),
        (None, None, None),
    ]
    return run_all_operators(
        with_conflicting_columns(create_docs_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(of_nothing, name):
    assert of_nothing[name][1] == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_despite_name_conflicts(of_foreign_columns, name):
    result, rows = of_foreign_columns[name]

    passthrough_slice = slice(3, 3 + len(CONFLICTING_COLUMN_NAMES))
    assert result.columns[passthrough_slice] == CONFLICTING_COLUMN_NAMES
    assert {row[passthrough_slice] for row in rows} == {tuple(CONFLICTING_COLUMN_NAMES)}
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(result)
    )
    assert name not in JVM_ONLY_OPERATORS or not re.search(
        "Python|InArrow", get_physical_plan(result)
    )


def test_output_column_overwrites_input_column_with_same_name(spark):
    docs = create_docs_df(spark, [(1, "one\ntwo")]).withColumn("n_lines", lit("stale"))

    result = line_dedup.remove_repeated_lines(docs)

    assert result.first().asDict() == dict(
        doc_id=1, text="one\ntwo", n_lines=2, n_dropped=0
    )
