"""Tests for n-best segmentation, using brute-force enumeration, SentencePiece and round trips."""

import math
import os
from dataclasses import replace
from itertools import product
from pathlib import Path

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_prepend, col, explode
from sentencepiece import SentencePieceProcessor

from riskloom.errors import ConfigurationError
from riskloom.llm import pieces
from riskloom.llm.lattice import Lattice, VocabularyTrie
from tests.llm.corpus import create_docs_df, make_edge_case_rows, generate_text
from tests.support import create_df, rows_of

MODEL_FILE = Path(os.environ[pieces.TOKENIZER_DIR]) / pieces.DEFAULT_MODEL
# The default model's piece IDs, excluding its three special tokens and 256 byte tokens.
TEXT_PIECE_IDS = range(259, 32_000)


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load(str(MODEL_FILE))


def score_all_segmentations(text: bytes, scores: dict[bytes, float]) -> list[float]:
    """Return the score of every possible segmentation of ``text``."""
    if not text:
        return [0]
    prefixes = [text[:end] for end in range(1, len(text) + 1) if text[:end] in scores]
    return [
        scores[prefix] + suffix_score
        for prefix in prefixes
        for suffix_score in score_all_segmentations(text[len(prefix) :], scores)
    ]


@given(
    st.lists(st.text("aé", min_size=1, max_size=6), min_size=1, max_size=2),
    st.dictionaries(st.text("aé", min_size=1, max_size=4), st.integers(-4, -1)),
    st.integers(1, 12),
)
@settings(deadline=None)
def test_search_returns_best_scores_in_order_including_ties(texts, scores, n_best):
    units = [text.encode() for text in texts]
    scores = {
        piece.encode(): score for piece, score in ({"a": -2, "é": -2} | scores).items()
    }
    vocabulary = list(scores)
    ids = {piece: id_ for id_, piece in enumerate(vocabulary)}

    lattice = Lattice(units, VocabularyTrie(ids, [0] * 256, list(scores.values())))
    _, best_scores, margins = lattice.best_of_each()
    best_paths = list(lattice.best_paths(range(len(units)), n_best))

    unit_scores = [
        [*sorted(score_all_segmentations(unit, scores), reverse=True), -math.inf]
        for unit in units
    ]
    assert margins.tolist() == [ranked[0] - ranked[1] for ranked in unit_scores]
    totals = sorted(
        filter(math.isfinite, map(sum, product(*unit_scores))), reverse=True
    )[:n_best]
    assert [sum(best_scores) - loss for loss, _ in best_paths] == totals
    assert len({str(path) for _, path in best_paths}) == len(best_paths)
    for total, (_, path) in zip(totals, best_paths):
        assert [
            b"".join(vocabulary[id_] for id_ in piece_ids) for piece_ids in path
        ] == units
        assert (
            sum(scores[vocabulary[id_]] for piece_ids in path for id_ in piece_ids)
            == total
        )


def test_n_best_segmentations_of_full_texts_match_brute_force(spark, model):
    texts = ["a", "to be, or", "on on on on", "the  rain 42", "ré fé.", "unbelievable"]
    scores = {
        model.surfaces[id_].as_py(): model.vocabulary.scores[id_]
        for id_ in TEXT_PIECE_IDS
    }

    result = create_docs_df(spark, enumerate(texts)).select(
        "text", pieces.n_best_segmentations("text", model, 7)
    )

    for text, ranked in result.collect():
        expected = sorted(
            score_all_segmentations(f" {text}".encode(), scores), reverse=True
        )[:7]
        assert [entry.score for entry in ranked] == expected
        assert len({tuple(entry.ids) for entry in ranked}) == len(expected)


def test_unigram_model_search_matches_sentencepiece(spark, model, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    unigram = model_pb2.ModelProto.FromString(MODEL_FILE.read_bytes())
    unigram.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for id_ in TEXT_PIECE_IDS:
        unigram.pieces[id_].score = model.vocabulary.scores[id_]
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        "The quick brown fox\njumps over 12 lazy dogs 🦊.",
        *(generate_text(n, 12) for n in range(9)),
    ]

    loaded_model = pieces.PieceModel.load(str(tmp_path / "unigram.model"))
    result = create_docs_df(spark, enumerate(texts)).select(
        "text", pieces.n_best_segmentations("text", loaded_model, 5)
    )

    for text, ranked in result.collect():
        expected = processor.nbest_encode(text, nbest_size=5)
        assert ranked[0].ids == expected[0]
        assert [sorted(entry.ids) for entry in ranked] == [
            sorted(ids) for ids in expected
        ]


def test_every_edge_case_segmentation_decodes_to_original_text(either_spark, model):
    encoded = pieces.tokenize(
        create_docs_df(either_spark, make_edge_case_rows()), model, n_best=3
    )

    ids = explode(array_prepend(col("alternatives")["ids"], col("ids"))).alias("ids")
    decoded_text = pieces.decode("ids", model)
    decoded = encoded.select("text", ids).withColumn("decoded", decoded_text).collect()

    processor = SentencePieceProcessor(model_file=str(MODEL_FILE))
    assert {row.text for row in decoded} == {text for _, text in make_edge_case_rows()}
    assert all(row.decoded == (row.text or "") for row in decoded)
    assert all(processor.decode(row.ids) == row.text for row in decoded if row.text)


def test_round_trip_check_detects_incorrect_decoding(spark, model):
    faulty_model = replace(
        model, surfaces=pc.replace_substring(model.surfaces, "x", "y")
    )

    encoded = pieces.tokenize(
        create_docs_df(spark, [(1, "six"), (2, "seven"), (3, None)]), faulty_model
    )

    assert rows_of(encoded, "doc_id", "round_trip") == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_decode_skips_control_ids_and_preserves_nulls(spark, model):
    hello_id = model.surfaces.index(b" Hello").as_py()
    df = create_df(
        spark,
        "ids array<int>",
        [([1, hello_id, 2],), (None,), ([],), ([hello_id, hello_id],)],
    )

    decoded = df.coalesce(1).select(pieces.decode("ids", model)).collect()

    assert [row[0] for row in decoded] == ["Hello", None, "", "Hello Hello"]


def test_load_requires_model_path_or_tokenizer_dir(monkeypatch):
    monkeypatch.delenv(pieces.TOKENIZER_DIR)

    with pytest.raises(ConfigurationError):
        pieces.PieceModel.load()
