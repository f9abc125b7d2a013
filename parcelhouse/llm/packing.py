"""Best-fit packing of documents into fixed-length sequences, with little padding and no unnecessary truncation.

See Ding et al., "Fewer truncations improve language modeling", 2024.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from parcelhouse.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    enumerate_parts,
)
from parcelhouse.llm.runtime import group_round_robin, estimate_group_count, map_batches
from parcelhouse.llm.ties import with_tiebreak
from parcelhouse.llm.tokenizing import encoder_for, tokenizer_file

GROUP_BYTES = 32 << 20


class OpenBins:
    """Bins indexed by free space. A segment tree finds the best fit in ``O(log capacity)``."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        # Each node stores the maximum free space of any bin in its subtree, or 0 if there is none.
        self._greatest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return ``(bin_id, free_space)``, or None if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset in that bin. Lengths must be positive; ties keep their input order."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer: str | None = None,
    special_as_text: bool = False,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``end_id`` to each document, and pack into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; every piece but the first is full length. Returns one row per
    piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``, ``ids`` (little-endian
    uint32), ``sequence_id`` (not consecutive) and the ``offset`` in that sequence.

    Texts are tokenized once and the ids shuffled once: pieces are hash-partitioned by id and piece index into groups
    of about ``group_bytes`` of text, and each group is packed independently. Duplicate texts, duplicate rows and long
    documents therefore cause no skew, and the result does not depend on the input partitioning.

    A null or empty text produces only ``end_id``. Rows with a null or duplicate ``doc_id`` are packed normally.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer = tokenizer or tokenizer_file()

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encoder_for(tokenizer, special_as_text).encode(
            batch["text"], end_id
        )
        token_counts = np.diff(bounds)
        row_indices, piece_indices = enumerate_parts(-(-token_counts // capacity))
        lengths = np.where(
            piece_indices == 0, (token_counts[row_indices] - 1) % capacity + 1, capacity
        )
        piece_bounds = lengths_to_bounds(lengths)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_bounds[:-1] - bounds[row_indices],
                "length": lengths,
                "ids": binary_array(ids, piece_bounds),
                "tiebreak": batch["tiebreak"].take(row_indices),
            }
        )

    def pack_group(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.drop_columns("group").sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        )
        lengths = pieces["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        # Token ids are shuffled in the narrowest integer type that fits, so widen them to uint32 here.
        data, _ = flatten_bytes(pieces["ids"])
        ids = binary_array(
            data.view(f"<u{len(data) // lengths.sum()}").astype("<u4"),
            lengths_to_bounds(lengths),
        )
        columns = {
            name: pieces[name] for name in ("doc_id", "piece", "start", "length")
        }
        packed = pa.table(
            {
                **columns,
                "ids": ids,
                "sequence_id": (key[0].as_py() << 32) + bins,
                "offset": offsets,
            }
        )
        return pa.Table.from_batches(packed.to_batches(max(1, (1 << 20) // capacity)))

    texts = documents.select(col("doc_id").cast("long"), "text")
    piece_schema = "doc_id long, piece int, start long, length long, ids binary"
    num_groups = estimate_group_count(texts, group_bytes)
    pieces = map_batches(
        with_tiebreak(texts, "doc_id"),
        tokenize_and_split,
        f"{piece_schema}, tiebreak long",
    )
    group_id = pmod(xxhash64("doc_id", "piece", "ids", "tiebreak"), num_groups).cast(
        "int"
    )
    grouped = group_round_robin(
        pieces.withColumn("group", group_id).drop("tiebreak"), "group", num_groups
    )
    return grouped.applyInArrow(
        pack_group, f"{piece_schema}, sequence_id long, offset long"
    )
