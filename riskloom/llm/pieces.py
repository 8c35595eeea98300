"""N-best SentencePiece encoding and decoding.

If no piece spans two adjacent bytes, every segmentation has a boundary between them. Texts are
split at these boundaries into pre-tokens (roughly words), and a forward Viterbi pass scores the
distinct pre-tokens of a whole batch at once. The n-th best segmentation can differ from the best
only in the n - 1 pre-tokens with the smallest margin between their top two paths, so the backward
A* search is restricted to those.

Texts are not normalised, and out-of-vocabulary characters use byte fallback, so decoding any
segmentation reproduces the input exactly.
"""

import math
import operator
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, when
from sentencepiece import SentencePieceProcessor

from riskloom.errors import ConfigurationError
from riskloom.llm import documents
from riskloom.llm.batches import to_list_array, map_texts, to_struct_array
from riskloom.llm.documents import TEXT
from riskloom.llm.lattice import Lattice, VocabularyTrie

TOKENIZER_DIR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and its penalty for unknown characters below the lowest piece score.
_SPACE_MARK, _UNKNOWN_PENALTY = "▁", 10
# Scores are quantised to multiples of this step so that floating-point sums are exact.
_SCORE_STEP = 2**-20
_CONTINUATION_BYTES = slice(0x80, 0xC0)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary, the surface bytes of each token id, and the ``prefix`` prepended to each text.

    ``joinable[a, b]`` is true if adjacent bytes a and b can belong to the same piece or character.
    """

    vocabulary: VocabularyTrie
    surfaces: pa.BinaryArray
    prefix: bytes
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.

        Unigram scores are already log-probabilities. BPE models only store ranks, which are not
        additive along a path, so their pieces get probabilities inversely proportional to rank.
        """
        if path is None and TOKENIZER_DIR not in os.environ:
            raise ConfigurationError(
                f"Name a SentencePiece model file, or set {TOKENIZER_DIR}"
            )
        path = path or os.path.join(os.environ[TOKENIZER_DIR], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ConfigurationError(
                f"{path} has no byte pieces, so it cannot spell every text"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            id_
            for id_ in range(model.piece_size())
            if not any(check(id_) for check in special_checks)
        ]
        pieces = {
            model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode(): id_
            for id_ in ids
        }
        scores = np.zeros(model.piece_size())
        scores[ids] = _quantise_scores([model.get_score(id_) for id_ in ids])
        scores[byte_ids] = scores.min() - _UNKNOWN_PENALTY
        scores[byte_ids[_CONTINUATION_BYTES]] = 0

        surfaces = [b""] * model.piece_size()
        joinable = np.zeros((256, 256), dtype=bool)
        for surface, id_ in chain(
            pieces.items(), zip(map(int.to_bytes, range(256)), byte_ids)
        ):
            surfaces[id_] = surface
            for pair in pairwise(surface):
                joinable[pair] = True
        joinable[:, _CONTINUATION_BYTES] = True
        prefix = b" " if model.normalize("a").startswith(_SPACE_MARK) else b""
        return cls(
            VocabularyTrie(pieces, byte_ids, scores),
            pa.array(surfaces),
            prefix,
            joinable,
        )


def n_best_segmentations(
    text: Column | str, model: PieceModel, n_best: int = 4
) -> Column:
    """Return up to ``n_best`` structs of ``ids`` and log-probability ``score``, best first.

    The array is shorter only if no more segmentations exist. Empty or null text yields a single
    segmentation with no ids.
    """
    return _encode_with_round_trip(text, model, n_best)["ranked"]


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text, preserving nulls. Control ids are skipped; unknown ids raise."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(_decode(model, batch), pa.binary())

    return when(isnotnull(ids), arrow_udf(decode_batch, "binary")(ids).cast("string"))


def tokenize(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Add each document's best token ``ids``, their ``score`` and the next best ``alternatives``.

    ``round_trip`` records whether decoding the best ids reproduces the text. Each row is encoded
    independently and in full, without a shuffle. Null text is treated as empty.
    """
    encoding = _encode_with_round_trip(documents.field(TEXT), model, n_best)
    ranked = col("encoding.ranked")
    return documents.unpack_documents(
        documents.pack_documents(docs).withColumn("encoding", encoding),
        ids=ranked[0]["ids"],
        score=ranked[0]["score"],
        alternatives=F.slice(ranked, 2, n_best - 1),
        round_trip=col("encoding.round_trip"),
    )


def _encode_with_round_trip(
    text: Column | str, model: PieceModel, n_best: int
) -> Column:
    if n_best < 1:
        raise ConfigurationError("n_best must be at least 1")

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ranked = _encode(model, n_best, texts)
        decoded = _decode(model, ranked.values.field("ids").take(ranked.offsets[:-1]))
        return to_struct_array(
            ranked=ranked, round_trip=pa.array(map(operator.eq, decoded, texts))
        )

    sql_type = "struct<ranked: array<struct<ids: array<int>, score: double>>, round_trip: boolean>"
    return map_texts(encode_and_decode, text, sql_type)


def _decode(model: PieceModel, ids: pa.ListArray) -> list[bytes]:
    parts = to_list_array(
        model.surfaces.take(ids.flatten()), ids.value_lengths().fill_null(0)
    )
    return [
        text.removeprefix(model.prefix)
        for text in pc.binary_join(parts, b"").to_pylist()
    ]


def _quantise_scores(scores: list[float]) -> np.ndarray:
    if all(score.is_integer() for score in scores):
        ranks = np.arange(1, len(scores) + 1)
        scores = -np.log(ranks * math.fsum(1 / ranks))
    return np.round(np.divide(scores, _SCORE_STEP)) * _SCORE_STEP


def _encode(model: PieceModel, n_best: int, texts: list[bytes]) -> pa.Array:
    pretokens, text_offsets = _pretokenize(
        [text and model.prefix + text for text in texts], model.joinable
    )
    lattice = Lattice(pretokens.dictionary.to_pylist(), model.vocabulary)
    dict_indices = pretokens.indices.to_numpy()
    best, scores, margins = (
        values.take(dict_indices) for values in lattice.best_of_each()
    )
    best_ids = best.flatten().to_numpy()
    id_offsets = best.offsets.to_numpy()

    def iter_segmentations(
        start_idx: int, end_idx: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        lowest_margin_idx = np.argsort(margins[start_idx:end_idx], kind="stable")[
            : n_best - 1
        ]
        candidates = sorted((start_idx + lowest_margin_idx).tolist())
        boundaries = [
            start_idx,
            *(idx + offset for idx in candidates for offset in (0, 1)),
            end_idx,
        ]
        # Odd indices hold the candidate pre-tokens; even indices hold the fixed ids around them.
        segments = [
            best_ids[start:end]
            for start, end in pairwise(id_offsets[boundaries].tolist())
        ]
        best_score = scores[start_idx:end_idx].sum()
        for loss, candidate_ids in lattice.best_paths(dict_indices[candidates], n_best):
            segments[1::2] = candidate_ids
            yield np.concatenate(segments, dtype=np.int32), best_score - loss

    segmentations = [
        list(iter_segmentations(*bounds)) for bounds in pairwise(text_offsets.tolist())
    ]
    id_lists, total_scores = zip(*chain.from_iterable(segmentations))
    ids = to_list_array(np.concatenate(id_lists), [len(ids) for ids in id_lists])
    return to_list_array(
        to_struct_array(ids=ids, score=np.array(total_scores)),
        [*map(len, segmentations)],
    )


def _pretokenize(
    texts: list[bytes], joinable: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts in order, and each text's offset into that array."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ~joinable[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pretokens.dictionary_encode(), np.searchsorted(boundaries, text_offsets)
