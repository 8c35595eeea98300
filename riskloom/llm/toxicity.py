"""Toxicity scoring with a fastText-style bag-of-subwords model (Joulin et al., "Bag of tricks for
efficient text classification"; Bojanowski et al., "Enriching word vectors with subword information").

A text is represented by the mean embedding of its words and their character n-grams, which feeds a
linear softmax classifier. The embeddings and classifier are trained jointly. An unseen misspelling
shares n-grams, and therefore embeddings, with the correctly spelled word.

Spark samples the examples, selects the subwords most strongly associated with toxicity and encodes
each example as counts of those subwords. NumPy therefore trains on at most ``max_examples`` times
``vocabulary_size`` values, regardless of text length. Texts are not truncated for scoring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, lit, log, when, xxhash64

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.llm import documents
from riskloom.llm.batches import (
    to_code_points,
    hash_segments,
    to_list_array,
    map_texts,
    find_run_starts,
    mix_hash64,
    to_struct_array,
)
from riskloom.llm.documents import DOC_ID, TEXT
from riskloom.operators.cuts import sample_rows
from riskloom.operators.joins import join_lookup, build_bounded_lookup

LABEL = "toxic"
SCORE = "toxicity"
THRESHOLD = 0.3

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_BUCKET_BITS = 24
# Pad every mean with this many zero vectors so that one word cannot dominate a very short text.
_PADDING_SUBWORDS = 1000
# About one subword in a thousand is informative. This scale keeps their embeddings near 1.
_MEAN_SCALE = 1000
# A subword gets an embedding only if its G statistic is significant at p < 0.01.
_MIN_G_STATISTIC = 6.63


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the labelled documents, sampled by id hash."""

    max_examples: int = 20_000
    vocabulary_size: int = 1024
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.02
    weight_decay: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.max_examples, self.vocabulary_size, self.dimensions, self.steps)
            < 1
        ):
            raise ConfigurationError(
                "Examples, vocabulary, dimensions and steps must be positive"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted subword ``buckets``, their ``embeddings`` and a softmax over the mean embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability. Empty and null texts are scored on the biases alone."""

        def predict(texts: list[bytes]) -> pa.Array:
            bags = _Bags.of_texts(texts, self.buckets)
            logits = bags.mean_of(self.embeddings) @ self.weights + self.biases
            return pa.array(_softmax(logits)[:, 1])

        return map_texts(predict, text, "double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Text is the only input. Other labels and null ids are ignored, and texts are deduplicated.
    Conflicting labels resolve to toxic; duplicate ids resolve to the minimum text. With no
    examples every score is 0.1, and with a single class every score is close to that class.
    """
    examples = runtime.stage(
        _sample_training_examples(docs, labels, settings), "toxicity-examples"
    )
    buckets = _select_toxic_buckets(examples, settings.vocabulary_size)

    def encode_bags(texts: list[bytes]) -> pa.Array:
        return _Bags.of_texts(texts, buckets).to_arrow()

    bag = map_texts(
        encode_bags, TEXT, "array<struct<subword: int, share: float>>"
    ).alias("bag")
    table = examples.select("text_hash", LABEL, bag).toArrow().sort_by("text_hash")
    bags = _Bags.from_arrow(table["bag"].combine_chunks())
    return ToxicityModel(
        buckets, *_train(bags, table[LABEL].to_numpy(), len(buckets), settings)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score to each document, based only on its text. Requires no shuffle."""
    return documents.unpack_documents(
        documents.pack_documents(docs), toxicity=model.score(documents.field(TEXT))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.filter(model.score(TEXT) < threshold)


def hash_subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word and character n-gram in ``texts``.

    Words are lowercased alphanumeric runs. N-grams include word boundary markers.
    """
    padded_texts = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = to_code_points(padded_texts)
    in_word = np.strings.isalnum(code_points.view("<U1"))
    char_hashes = mix_hash64(code_points * in_word)
    char_text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded_texts]
    )

    starts = find_run_starts(in_word)
    text_ids = [char_text_ids[starts][in_word[starts]]]
    hashes = [hash_segments(char_hashes, starts)[in_word[starts]]]
    ngram_hashes = char_hashes
    within_word = np.ones(len(char_hashes), dtype=bool)
    for length in range(2, _LONGEST_GRAM + 1):
        ngram_hashes = ngram_hashes[:-1] * 31 + char_hashes[length - 1 :]
        if length >= _SHORTEST_GRAM:
            within_word = within_word[: len(ngram_hashes)] & in_word[length - 2 : -1]
            positions = np.flatnonzero(within_word)
            text_ids.append(char_text_ids[positions])
            hashes.append(ngram_hashes[positions])
    return np.concatenate(text_ids), (
        np.concatenate(hashes) >> 64 - _BUCKET_BITS
    ).astype(np.int32)


@dataclass(frozen=True)
class _Bags:
    """Sparse COO matrix of scaled frequencies (``share``) by ``text`` and known ``subword``."""

    count: int
    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    @classmethod
    def of_texts(cls, texts: list[bytes], buckets: np.ndarray) -> "_Bags":
        text_ids, hashes = hash_subwords(texts)
        in_vocab = np.isin(hashes, buckets, kind="table")
        packed_keys = text_ids[in_vocab].astype(np.int64) << 32 | np.searchsorted(
            buckets, hashes[in_vocab]
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        padded_sizes = np.bincount(text_ids, minlength=len(texts)) + _PADDING_SUBWORDS
        frequencies = (_MEAN_SCALE * counts / padded_sizes[packed_keys >> 32]).astype(
            np.float32
        )
        return cls(
            len(texts), packed_keys >> 32, packed_keys.astype(np.int32), frequencies
        )

    @classmethod
    def from_arrow(cls, bags: pa.ListArray) -> "_Bags":
        columns = bags.value_parent_indices(), *bags.flatten().flatten()
        return cls(len(bags), *(column.to_numpy() for column in columns))

    def to_arrow(self) -> pa.ListArray:
        entries = to_struct_array(subword=self.subword, share=self.share)
        return to_list_array(entries, np.bincount(self.text, minlength=self.count))

    def mean_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each text's mean subword vector. Out-of-vocabulary subwords count as zeros."""
        return _weighted_sums(vectors, self.subword, self.share, self.text, self.count)

    def back_to_subwords(
        self, gradients: np.ndarray, vocabulary_size: int
    ) -> np.ndarray:
        """Backpropagate each text's gradient to its subwords (the transpose of ``mean_of``)."""
        return _weighted_sums(
            gradients, self.text, self.share, self.subword, vocabulary_size
        )


def _weighted_sums(
    vectors: np.ndarray,
    source_ids: np.ndarray,
    weights: np.ndarray,
    target_ids: np.ndarray,
    num_targets: int,
) -> np.ndarray:
    sums = [
        np.bincount(target_ids, column[source_ids] * weights, num_targets)
        for column in vectors.T
    ]
    return np.column_stack(sums)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return at most ``max_examples`` distinct texts, with their ``text_hash`` and label."""
    doc_labels = runtime.checkpoint(
        labels.filter(col(LABEL).isin(0, 1))
        .groupBy(DOC_ID)
        .agg(F.max(LABEL).cast("int").alias(LABEL))
        .join(docs.select(DOC_ID).distinct(), DOC_ID)
    )
    if doc_labels.count() > settings.max_examples:
        doc_labels = sample_rows(
            doc_labels, DOC_ID, settings.max_examples, settings.seed
        )
    texts = docs.select(DOC_ID, documents.null_to_empty(TEXT).alias(TEXT))
    dedup_aggs = F.min(TEXT).alias(TEXT), F.max(LABEL).alias(LABEL)
    return (
        join_lookup(
            texts,
            build_bounded_lookup(doc_labels, settings.max_examples),
            [DOC_ID],
            "inner",
        )
        .groupBy(DOC_ID)
        .agg(*dedup_aggs)
        .groupBy(xxhash64(TEXT).alias("text_hash"))
        .agg(*dedup_aggs)
    )


def _select_toxic_buckets(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the subword buckets most overrepresented in toxic texts, using the G-test.

    Buckets associated with non-toxic texts are excluded so that benign words cannot offset an insult.
    """

    def get_distinct_buckets(texts: list[bytes]) -> pa.Array:
        text_ids, buckets = hash_subwords(texts)
        packed_keys = np.sort(text_ids.astype(np.int64) << 32 | buckets)
        packed_keys = packed_keys[find_run_starts(packed_keys)]
        return to_list_array(
            packed_keys.astype(np.int32),
            np.bincount(packed_keys >> 32, minlength=len(texts)),
        )

    def log_likelihood(positives: Column, total: Column) -> Column:
        terms = (
            when(n > 0, n * log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )
        return sum(terms)

    totals = examples.agg(count_if(col(LABEL) == 1), F.count("*")).first()
    total_toxic, total_docs = map(lit, totals)
    toxic_count = F.sum(LABEL)
    doc_count = F.count("*")
    g_statistic = 2 * (
        log_likelihood(toxic_count, doc_count)
        + log_likelihood(total_toxic - toxic_count, total_docs - doc_count)
        - log_likelihood(total_toxic, total_docs)
    )
    bucket = explode(map_texts(get_distinct_buckets, TEXT, "array<int>")).alias(
        "bucket"
    )
    top_buckets = (
        examples.select(LABEL, bucket)
        .groupBy("bucket")
        .agg(
            when(toxic_count * total_docs > doc_count * total_toxic, g_statistic).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "bucket")
        .limit(limit)
    )
    return np.sort(top_buckets.toArrow()["bucket"].to_numpy())


def _train(
    bags: _Bags, labels: np.ndarray, vocabulary_size: int, settings: ToxicitySettings
) -> list[np.ndarray]:
    """Fit embeddings, softmax weights and biases by minimising cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(settings.seed)
    embeddings = rng.normal(scale=0.01, size=(vocabulary_size, settings.dimensions))
    weights = rng.normal(scale=0.1, size=(settings.dimensions, 2))
    biases = np.log(np.bincount(labels, minlength=2) + [0.9, 0.1])
    parameters = [embeddings, weights, biases]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    one_hot_labels = np.eye(2)[labels]
    for step in range(1, settings.steps + 1):
        # Both layers are linear, so the softmax weights can be applied before mean pooling.
        errors = _softmax(bags.mean_of(embeddings @ weights) + biases) - one_hot_labels
        subword_gradients = bags.back_to_subwords(errors, vocabulary_size)
        gradients = (
            subword_gradients @ weights.T + settings.weight_decay * embeddings,
            embeddings.T @ subword_gradients + settings.weight_decay * weights,
            errors.sum(axis=0),
        )
        step_size = settings.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for parameter, (first_moment, second_moment), gradient in zip(
            parameters, moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters
