"""Tests for the subword toxicity classifier. The toxic texts are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import avg

from riskloom.llm import jobs
from riskloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    hash_subwords,
    with_toxicity,
)
from tests.llm.corpus import create_docs_df, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, create_df, rows_of, get_sample_data_dir

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, insults, length=150):
    """Generate text in which one word in fifty is an insult."""
    rng = random.Random(seed)
    tokens = words(seed, length)
    for index in rng.sample(range(length), length // 50):
        tokens[index] = rng.choice(insults)
    return " ".join(tokens)


def training_rows():
    return [
        (n, generate_toxic_text(n, INSULTS) if n % 5 == 0 else generate_text(n, 150))
        for n in range(100, 500)
    ]


def create_training_labels_df(spark):
    return create_df(
        spark, LABELS_SCHEMA, ((n, int(n % 5 == 0)) for n in range(100, 500))
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        create_docs_df(spark, training_rows()), create_training_labels_df(spark)
    )


def collect_toxicity_scores(spark, model, texts):
    return [
        row[2]
        for row in rows_of(
            with_toxicity(create_docs_df(spark, enumerate(texts)), model)
        )
    ]


def test_word_and_ngram_hashes_are_independent_of_context():
    text_indices, buckets = hash_subwords([b"word", b"", b"(WORD)!", b"a word"])

    # With boundary markers, <word> has four 3-grams, three 4-grams, two 5-grams and one 6-gram.
    plain, empty, punctuated, in_phrase = (
        set(buckets[text_indices == i]) for i in range(4)
    )
    assert len(plain) == 11 and not empty
    assert punctuated == plain and len(in_phrase - plain) == 2 and plain < in_phrase


def test_unseen_misspellings_score_higher_than_clean_text(spark, model):
    misspelt = [
        generate_toxic_text(n, ["blockhed", "nincompooop", "sc0undrel"])
        for n in range(1000, 1020)
    ]
    clean = [generate_text(n, 150) for n in range(1000, 1020)]

    assert min(collect_toxicity_scores(spark, model, misspelt)) > max(
        collect_toxicity_scores(spark, model, clean)
    )


def test_long_text_score_is_independent_of_toxic_content_position(spark, model):
    clean = generate_text(1, 30_000)
    toxic = generate_toxic_text(2, INSULTS, 60_000)

    suffix_score, prefix_score = collect_toxicity_scores(
        spark, model, [f"{clean} {toxic}", f"{toxic} {clean}"]
    )

    assert suffix_score == prefix_score > 0.5


def test_word_seen_only_in_clean_texts_does_not_mask_toxicity(spark):
    rows = [
        (n, text if n % 5 == 0 else f"{text} kindly") for n, text in training_rows()
    ]
    fitted_model = fit_toxicity(
        create_docs_df(spark, rows), create_training_labels_df(spark)
    )

    assert (
        collect_toxicity_scores(
            spark, fitted_model, [generate_toxic_text(1000, INSULTS) + " kindly" * 10]
        )[0]
        > 0.5
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [(n, generate_toxic_text(n, INSULTS)) for n in range(1000, 1020)]

    assert_same_rows(
        drop_toxic(
            create_docs_df(spark, make_edge_case_rows() + toxic_rows), model
        ).collect(),
        make_edge_case_rows(),
    )


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, huge_spark, model
):
    rows = [*make_edge_case_rows(), *training_rows()[::-1], *training_rows()[:50]]
    invalid_labels = create_df(
        huge_spark, LABELS_SCHEMA, [(None, 1), (5, None), (6, 2), (9999, 1), (100, 0)]
    )

    refitted_model = fit_toxicity(
        create_docs_df(huge_spark, rows),
        create_training_labels_df(huge_spark).union(invalid_labels),
    )

    assert refitted_model.buckets.tolist() == model.buckets.tolist()
    assert refitted_model.embeddings.tolist() == model.embeddings.tolist()


def test_training_respects_vocabulary_size_and_max_examples(spark):
    docs = create_docs_df(spark, training_rows())
    labels = create_training_labels_df(spark)

    small_vocab_model = fit_toxicity(docs, labels, ToxicitySettings(vocabulary_size=5))
    small_sample_model = fit_toxicity(docs, labels, ToxicitySettings(max_examples=4))

    assert small_vocab_model.embeddings.shape == (5, 16)
    assert len(small_sample_model.buckets) == 0


def test_model_without_labels_returns_default_score(spark):
    untrained_model = fit_toxicity(
        create_docs_df(spark, make_edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, []),
    )

    assert collect_toxicity_scores(
        spark, untrained_model, ["blockhead", None]
    ) == pytest.approx([0.1, 0.1])


def test_holdout_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = get_sample_data_dir("sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    holdout_df = (
        jobs.toxicity_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )

    positive_rate_by_label = dict(
        holdout_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
