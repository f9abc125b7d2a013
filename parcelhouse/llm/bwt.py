"""Burrows-Wheeler transforms (BWTs) of sets of byte strings, and BWT merging by interleave refinement.

See Holt and McMillan, "Merging of multi-string BWTs with applications", 2014, and Egidi and Manzini, "Lightweight BWT
and LCP merging via the Gap algorithm", 2017. Those algorithms extend the sort depth by one symbol per pass. Here each
pass doubles the depth, so common prefixes of 400 bytes take 7 passes instead of 400.

A *row* is a suffix in a shard's sorted order. Symbol 0 is the string terminator, and byte b maps to symbol b + 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from parcelhouse.llm.arrays import lengths_to_bounds, run_starts

_SYMBOL_BITS = 9


@dataclass(frozen=True)
class BwtShard:
    """The BWT of a shard: the byte preceding each suffix, omitting ``whole_rows``, whose suffix is an entire string."""

    preceding: np.ndarray
    whole_rows: np.ndarray

    def symbols(self) -> np.ndarray:
        return np.insert(
            self.preceding.astype(np.uint16) + 1,
            self.whole_rows - np.arange(len(self.whole_rows)),
            0,
        )


def transform(data: np.ndarray, bounds: np.ndarray) -> tuple[BwtShard, np.ndarray]:
    """Return the BWT of the strings, and the string indices in the order of their terminators (the first BWT rows)."""
    symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
    suffix_array = _build_suffix_array(symbols)
    preceding = symbols[suffix_array - 1]
    terminators = bounds[1:] + np.arange(len(bounds) - 1)
    shard = BwtShard(
        (preceding[preceding > 0] - 1).astype(np.uint8), np.flatnonzero(preceding == 0)
    )
    return shard, np.searchsorted(terminators, suffix_array[: len(terminators)])


def _find_tie_blocks(
    positions: np.ndarray, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For ascending positions in a sorted order, return the start of each one's tie block and whether it is tied."""
    is_singleton = is_block_start & np.append(is_block_start[1:], True)
    return np.maximum.accumulate(positions * is_block_start), ~is_singleton


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index can be packed into one integer, a plain sort is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols) > 0)
    code_bits = int(codes[-1]).bit_length()
    depth = (63 - size.bit_length()) // code_bits
    padded = np.pad(codes[symbols], (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= code_bits
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    positions = tied = np.arange(size)
    while len(tied):
        keys, permutation = _sort_with_indices(keys)
        suffix_array[positions] = tied = tied[permutation]
        block_starts, is_tied = _find_tie_blocks(positions, run_starts(keys))
        rank[tied] = block_starts + 1
        unresolved = np.flatnonzero(is_tied)
        positions = positions[unresolved]
        tied = tied[unresolved]
        keys = rank[tied] * (size + 1) + rank[np.minimum(tied + depth, size)]
        depth *= 2
    return suffix_array


class MergedBwt:
    """The BWTs of several shards, merged by comparing the first ``depth`` symbols of their suffixes.

    Rows are numbered consecutively across shards. ``interval`` is the start position, in the merged order, of the
    suffixes that share a row's first ``depth`` symbols. ``common_prefix`` is the largest pass depth at which the row
    was still tied with another row; it equals ``depth`` if and only if the row's interval contains multiple rows.
    """

    def __init__(self, shards: Sequence[BwtShard], depth: int):
        self.depth = depth
        bwts = [shard.symbols() for shard in shards]
        offsets = lengths_to_bounds([len(bwt) for bwt in bwts])
        # Inverse LF mapping: the k-th row starting with a symbol maps to the k-th row preceded by that symbol.
        self._following = np.concatenate(
            [
                np.argsort(bwt, kind="stable") + start
                for bwt, start in zip(bwts, offsets)
            ]
        )
        self._first = np.concatenate(bwts)[self._following]
        self._ends = np.flatnonzero(self._first == 0)
        self.interval = np.zeros(offsets[-1], np.int64)
        self.common_prefix = np.zeros(offsets[-1], np.int32)
        self._refine()

    def _refine(self) -> None:
        size = len(self._first)
        successor = self._following.copy()
        successor[self._ends] = self._ends
        # Each pass depth is a binary prefix of the final depth, starting with as many symbols as fit in one key.
        doublings = max(0, self.depth.bit_length() - 3)
        keys = self._first.astype(np.int64)
        lookahead = successor
        for _ in range((self.depth >> doublings) - 1):
            keys = keys << _SYMBOL_BITS | self._first[lookahead]
            lookahead = successor[lookahead]
        rows, positions = self._interleave(
            np.arange(size), np.arange(size), keys, self.depth >> doublings, True
        )

        for depth in (self.depth >> shift for shift in reversed(range(doublings))):
            if not len(rows):
                break
            keys = self.interval[rows] * size + self.interval[lookahead[rows]]
            lookahead = lookahead[lookahead]
            if depth % 2:
                keys = keys << _SYMBOL_BITS | self._first[lookahead[rows]]
                lookahead = successor[lookahead]
            rows, positions = self._interleave(
                rows, positions, keys, depth, ends_in_symbol=depth % 2 == 1
            )

    def _interleave(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        keys: np.ndarray,
        depth: int,
        ends_in_symbol: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the tied ``rows`` into their ``positions`` in the merged order, and return those that are still tied.

        Keys are already sorted within each shard, so the stable sort only has to merge one run per shard.
        """
        interleave = np.argsort(keys, kind="stable")
        keys = keys[interleave]
        merged_rows = rows[interleave]
        is_block_start = run_starts(keys)
        if ends_in_symbol:
            # A terminator never compares equal to anything, including another terminator.
            is_block_start |= keys & ((1 << _SYMBOL_BITS) - 1) == 0
        self.interval[merged_rows], is_tied = _find_tie_blocks(
            positions, is_block_start
        )
        unresolved = np.flatnonzero(is_tied)
        self.common_prefix[merged_rows[unresolved]] = depth
        return np.flatnonzero(self.common_prefix == depth), positions[unresolved]

    def repeated_spans(
        self, lengths: np.ndarray, copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, start and end of each run of suffixes whose interval has at least two occurrences.

        ``lengths`` and ``copies`` describe the strings in shard order; a suffix occurs once per copy.
        """
        size = len(self._following)
        lf_mapping = np.empty(size, np.int64)
        lf_mapping[self._following] = np.arange(size)
        # Traverse all strings backwards at once: ``rows[n]`` holds the rows of their n-byte suffixes.
        rows = np.empty((lengths.max() + 2, len(lengths)), np.int64)
        rows[0] = self._ends
        for length in range(1, len(rows)):
            rows[length] = lf_mapping[rows[length - 1]]
        rows = rows[self.depth :].T
        in_bounds = (
            np.arange(self.depth, self.depth + rows.shape[1]) <= lengths[:, None]
        )
        is_repeated = in_bounds & (
            (self.common_prefix[rows] == self.depth) | (copies[:, None] > 1)
        )
        string_ids, edges = np.nonzero(np.diff(is_repeated, axis=1, prepend=False))
        string_ids = string_ids[::2]
        starts = edges[::2]
        stops = edges[1::2]
        return (
            string_ids,
            lengths[string_ids] - (stops - 1) - self.depth,
            lengths[string_ids] - starts,
        )
