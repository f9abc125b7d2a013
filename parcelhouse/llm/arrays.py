"""Helpers for string and list batches stored as flat NumPy arrays. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def lengths_to_bounds(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the number of parts per row, return each part's row index and its position within that row."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        np.zeros_like(counts), counts
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def batch_slices(column: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a string or list column at row boundaries into slices of about ``target_bytes`` bytes."""
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
        row_bytes = lengths * (column.nbytes // max(1, int(lengths.sum())))
    else:
        row_bytes = pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_starts(lengths_to_bounds(row_bytes)[:-1] // target_bytes)
    ).tolist() or [0]
    return [slice(*pair) for pair in pairwise([*starts, len(column)])]


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their row bounds. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and their row bounds. The input must not contain nulls."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(
        lists.value_lengths().to_numpy()
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row's values into a single binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def list_array(values, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def distinct_slices(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Dictionary-encode the rows, returning the distinct byte strings and each row's dictionary index."""
    encoded = binary_array(data, bounds).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch of texts: word ``codes`` indexing a ``vocabulary``, plus each word's byte span in its text."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, separators: bytes) -> WordBatch:
        """Lowercase A-Z and split on ``separators``, which must be ASCII and include the space character."""
        data, text_bounds = flatten_bytes(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators)).lower()
        )
        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        bounds = np.searchsorted(starts, text_bounds)
        text_offsets = np.repeat(text_bounds[:-1], np.diff(bounds))
        return cls(
            *distinct_slices(word_bytes, lengths_to_bounds(ends - starts)),
            starts - text_offsets,
            ends - text_offsets,
            bounds,
        )
