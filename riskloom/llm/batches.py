"""Arrow UDF helpers for processing whole texts with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, transform

from riskloom.llm.documents import null_to_empty

_CHUNK_BYTES = 2**18
# SplitMix64 constants: the increment and the two multipliers.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def map_texts(
    func: Callable[[list[bytes]], pa.Array], text: Column | str, sql_type: str
) -> Column:
    """Apply a batch function that returns one value per UTF-8 text. Nulls are passed as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, _iter_chunks(texts))

    return arrow_udf(run, sql_type)(_to_binary(text))


def map_text_arrays(
    func: Callable[[list[bytes]], pa.Array], texts: Column | str, sql_type: str
) -> Column:
    """Apply ``map_texts`` element-wise to a non-empty array, returning an array of results."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            values = pa.concat_arrays(list(map(func, _iter_chunks(arrays.flatten()))))
            yield to_list_array(values, arrays.value_lengths())

    return arrow_udf(run, f"array<{sql_type}>")(transform(texts, _to_binary))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_code_points(texts: list[str]) -> np.ndarray:
    """Concatenate the texts into one array of Unicode code points."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64. Distinct inputs produce distinct 64-bit hashes."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ mixed >> 30) * _MIX_1
    mixed = (mixed ^ mixed >> 27) * _MIX_2
    return mixed ^ mixed >> 31


def hash_segments(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each segment between consecutive starts, regardless of its position."""
    offsets = positions_within_runs(np.diff(starts, append=len(symbols))).astype(
        np.uint64
    )
    return np.add.reduceat(mix_hash64(symbols + offsets * _MIX_2), starts)


def _to_binary(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def _iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk_ids = np.cumsum(pc.binary_length(texts), dtype=np.int64) // _CHUNK_BYTES
    for start, end in pairwise([*find_run_starts(chunk_ids), len(texts)]):
        yield texts[start:end].to_pylist()
