"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window's *anchor* is the minimum hash of its fixed-length substrings, so it depends only on the window's
content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A *segment* is a run of windows sharing an anchor.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

from parcelhouse.llm.arrays import flatten_bytes, enumerate_parts, run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15


@lru_cache(maxsize=4)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its inverse, modulo 2^64."""
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def _find_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """For each anchor change, return the window offset, the anchor's position and hash, and whether it recurs immediately."""
    powers, inverse_powers = _compute_hash_powers(_WINDOWS_PER_BATCH + window)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
    hashes *= inverse_powers[: len(hashes)]
    # Pack the position into the low bits so the minimum also gives the argmin, with ties resolved to the leftmost.
    position_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + window).bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    hashes_per_window = window - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    window_offsets = np.flatnonzero(run_starts(minima))
    positions = (minima[window_offsets] & position_mask).astype(np.int64)
    changes = np.flatnonzero(run_starts(hashes[positions]))
    recurs = np.diff(changes, append=len(window_offsets)) > 1
    return (
        window_offsets[changes],
        positions[changes],
        hashes[positions[changes]].view(np.int64),
        recurs,
    )


def _stretches(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, end, anchor and recurrence flag for each run of a text's windows sharing an anchor."""
    batch_results = [(*np.zeros((3, 0), np.int64), np.zeros(0, bool))]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        window_offsets, positions, *rest = _find_anchors(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1],
            window,
            anchor_bytes,
        )
        batch_results.append((window_offsets + offset, positions + offset, *rest))
    window_offsets, positions, hashes, recurs = map(np.concatenate, zip(*batch_results))
    is_new = run_starts(positions) | recurs
    window_offsets = window_offsets[is_new]
    hashes = hashes[is_new]
    recurs = recurs[is_new]

    # Exclude windows that cross a text boundary.
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    split_points = np.unique(np.concatenate([window_offsets, bounds, limits]))
    row_indices = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < limits[row_indices]
    starts = split_points[:-1][in_bounds]
    anchor_indices = np.searchsorted(window_offsets, starts, "right") - 1
    return (
        row_indices[in_bounds],
        starts,
        split_points[1:][in_bounds],
        hashes[anchor_indices],
        recurs[anchor_indices],
    )


def cut_segments(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split ``(key, text, copies)`` rows into segments that together cover each ``window``-byte window exactly once.

    Each output row has the text's ``key`` and ``copies``, the segment's ``start`` and ``length`` within the text, a
    ``digest`` of its bytes, its ``anchor``, and whether the anchor ``recurs`` immediately, as in periodic text.
    """
    data, bounds = flatten_bytes(batch["text"])
    row_indices, run_offsets, run_ends, anchors, recurs = _stretches(
        data, bounds, window, anchor_bytes
    )
    # Periodic text can keep the same anchor indefinitely, so merge its runs and split them at fixed intervals.
    first_runs = np.flatnonzero(run_starts(row_indices) | run_starts(anchors))
    last_runs = np.append(first_runs, len(row_indices))[1:] - 1
    group_indices, part_indices = enumerate_parts(
        -(-(run_ends[last_runs] - run_offsets[first_runs]) // window)
    )
    starts = run_offsets[first_runs][group_indices] + part_indices * window
    stops = np.minimum(starts + window, run_ends[last_runs][group_indices]) + window - 1
    row_indices = row_indices[first_runs][group_indices]
    data_view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(data_view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "copies": batch["copies"].take(row_indices),
            "start": (starts - bounds[row_indices]).astype(np.int32),
            "length": (stops - starts).astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
            "anchor": anchors[first_runs][group_indices],
            "recurs": ((last_runs > first_runs) | recurs[first_runs])[group_indices],
        }
    )
