"""Batched Viterbi and n-best segmentation of short text units into vocabulary pieces."""

from bisect import insort
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.llm.batches import to_list_array, positions_within_runs

_NO_PIECE = -1


class VocabularyTrie:
    """A reversed trie of vocabulary pieces, traversed for all text positions at once.

    ``scores`` is indexed by piece id and should sum without rounding error, so that ties are exact.
    """

    def __init__(
        self, ids: Mapping[bytes, int], byte_ids: Sequence[int], scores: Sequence[float]
    ):
        suffixes = sorted(
            {piece[start:] for piece in ids for start in range(len(piece))}
        )
        node_ids = {suffix: index for index, suffix in enumerate([b"", *suffixes])}
        self._edges = pd.Index(
            [node_ids[suffix[1:]] << 8 | suffix[0] for suffix in suffixes]
        )
        self._ids = np.array(
            [ids.get(suffix, _NO_PIECE) for suffix in suffixes], dtype=np.int32
        )
        self._is_character = np.array(
            [s in ids and len(s.decode()) == 1 for s in suffixes]
        )
        self._byte_ids = np.array(byte_ids)
        self.scores = np.append(scores, -np.inf)

    def pieces_ending(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return piece ids indexed by ``[end_byte, length - 1]``, up to ``max_lengths`` per byte.

        Out-of-vocabulary characters fall back to byte pieces, so that a path always exists.
        """
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), dtype=np.int64)
        ids_by_length = []
        is_unknown = np.ones(len(data), dtype=bool)
        while len(ends) or not ids_by_length:
            length = len(ids_by_length) + 1
            edges = self._edges.get_indexer(nodes << 8 | data[ends - length + 1])
            ends, edges = ends[edges >= 0], edges[edges >= 0]
            ids_by_length.append(np.full(len(data), _NO_PIECE, dtype=np.int32))
            ids_by_length[-1][ends] = self._ids[edges]
            is_unknown[ends[self._is_character[edges], None] - np.arange(length)] = (
                False
            )
            can_extend = max_lengths[ends] > length
            ends = ends[can_extend]
            nodes = edges[can_extend] + 1
        ids_by_length[0][is_unknown] = self._byte_ids[data[is_unknown]]
        return np.stack(ids_by_length).T


class Lattice:
    """A segmentation lattice over non-empty text units, with the best score for every prefix."""

    def __init__(self, units: Sequence[bytes], vocabulary: VocabularyTrie):
        self._lengths = np.fromiter(map(len, units), dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        data = np.frombuffer(b"".join(units), dtype=np.uint8)
        self._pieces = vocabulary.pieces_ending(
            data, positions_within_runs(self._lengths) + 1
        )
        self._scores = vocabulary.scores
        # Per prefix: the best score, its margin over the runner-up, and the last piece's length.
        self._forward, self._lead = np.zeros((2, len(data)))
        self._last_length = np.zeros(len(data), dtype=np.int64)
        self._run_viterbi()

    def best_of_each(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each unit's best piece ids, their score and the margin over the second best."""
        on_path = np.zeros(len(self._forward), dtype=bool)
        starts = self._starts
        ends = unit_ends = starts + self._lengths - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._last_length[ends]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        ends = np.flatnonzero(on_path)
        offsets = np.searchsorted(ends, self._starts)
        ids = self._pieces[ends, self._last_length[ends] - 1]
        margins = np.minimum.reduceat(self._lead[ends], offsets)
        return (
            to_list_array(ids, np.diff(offsets, append=len(ends))),
            self._forward[unit_ends],
            margins,
        )

    def best_paths(
        self, units: Sequence[int], n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the n-best paths through the concatenated units as (loss, piece ids per unit).

        Uses backward A* search. A partial path is ranked by its own score plus the forward score
        of the remaining prefix, and its loss is the gap to the best score. The heuristic is exact,
        so the agenda can be pruned to the number of paths still to be yielded.
        """
        pieces, forward, unit_indices = [], [0.0], []
        for unit_index, unit in enumerate(units):
            byte_range = slice(
                self._starts[unit], self._starts[unit] + self._lengths[unit]
            )
            pieces += self._pieces[byte_range].tolist()
            forward += (self._forward[byte_range] + forward[-1]).tolist()
            unit_indices += [unit_index] * self._lengths[unit]

        agenda = [(forward[-1], len(pieces), None)]
        by_score = itemgetter(0)
        while agenda:
            score, end, tail = agenda.pop()
            if end == 0:
                yield forward[-1] - score, _group_ids_by_owner(tail, len(units))
                n_best -= 1
                continue
            for length, piece_id in enumerate(pieces[end - 1], start=1):
                if piece_id != _NO_PIECE:
                    loss = (
                        forward[end]
                        - forward[end - length]
                        - self._scores.item(piece_id)
                    )
                    # Break ties in LIFO order so that they do not widen the search.
                    hypothesis = (
                        score - loss,
                        end - length,
                        (unit_indices[end - 1], piece_id, tail),
                    )
                    insort(agenda, hypothesis, key=by_score)
            del agenda[:-n_best]

    def _run_viterbi(self) -> None:
        """Run the Viterbi forward pass over all units in parallel, one byte at a time."""
        starts, lengths = self._starts, self._lengths
        for pos in range(lengths.max(initial=0)):
            starts = starts[lengths > pos]
            lengths = lengths[lengths > pos]
            ends = starts + pos
            piece_lengths = np.arange(min(pos + 1, self._pieces.shape[1])) + 1
            path_scores = self._scores[self._pieces[ends, : len(piece_lengths)]]
            path_scores[:, :pos] += self._forward[ends[:, None] - piece_lengths[:pos]]
            best = np.arange(len(ends)), path_scores.argmax(axis=1)
            self._forward[ends], self._last_length[ends] = (
                path_scores[best],
                piece_lengths[best[1]],
            )
            path_scores[best] = -np.inf
            # No piece ends inside a character, so the margin there is undefined and never read.
            with np.errstate(invalid="ignore"):
                self._lead[ends] = self._forward[ends] - path_scores.max(axis=1)


def _group_ids_by_owner(tail: tuple | None, n_units: int) -> list[list[int]]:
    ids = [[] for _ in range(n_units)]
    while tail:
        unit_index, piece_id, tail = tail
        ids[unit_index].append(piece_id)
    return ids
