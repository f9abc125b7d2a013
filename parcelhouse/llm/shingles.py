"""Represent documents as sets of word shingles, globally ordered with the rarest first.

A shingle is a 58-bit hash. In an ordered set, the higher bits store its *rarity*: floor(log2(document frequency)).
Sorting the values therefore puts rare shingles first, and rarity 0 means the shingle is unique to one document.

Computing document frequencies takes one shuffle round trip. Documents are hash-partitioned into blocks, each block
sends its partial counts to the buckets that own the shingles, and each bucket responds with one byte per shingle, in
request order. This shuffles about five bytes per shingle, and even a shingle that occurs in every document is sent
only once per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from parcelhouse.llm.arrays import (
    WordBatch,
    as_list,
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    splitmix64,
    concat_ranges,
    run_starts,
)
from parcelhouse.llm.runtime import (
    group_round_robin,
    estimate_group_count,
    ship_library,
)

HASH_BITS = 58
BLOCK_BYTES = 4 << 20
_MAX_RARITY = 31
_WHITESPACE = b" \t\n\v\f\r"


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes and bounds. Fewer than ``width`` words form one shingle."""
    words = WordBatch.of(texts, _WHITESPACE)
    counts = np.diff(words.bounds)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(words.vocabulary)),
        np.uint64,
        len(words.vocabulary),
    )
    # Zero padding after each text stops shingles from crossing into the next and completes a short text's only shingle.
    offsets = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes[words.codes]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = splitmix64(hashes + padded[shift : shift + len(hashes)])
    counts = np.maximum(counts - width + 1, counts > 0)
    hashes = (hashes[concat_ranges(offsets[:-1], counts)] >> (64 - HASH_BITS)).view(
        np.int64
    )
    bounds = lengths_to_bounds(counts)
    _sort_rows(hashes, bounds)
    is_first = run_starts(hashes)
    is_first[bounds[:-1][counts > 0]] = True
    return hashes[is_first], lengths_to_bounds(is_first)[bounds]


def _sort_rows(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()


def _bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key per shingle, with its bucket in the high bits and a 32-bit fingerprint in the low bits.

    The few shingles whose keys collide are counted together. This overestimates their frequency consistently across
    documents, which slightly weakens pruning but never misses a matching pair.
    """
    return (hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF


def build_ordered_sets(
    df: DataFrame, width: int, percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each ``with_unique_key`` row's ``key`` and the ``size``, ``digest`` and ``shared`` part of its shingles.

    ``shared`` holds the shingles that also occur in other documents, rarest first; unique shingles precede them in the
    global order. It is empty, and ``digest`` is null, if too few are shared to reach ``percent`` Jaccard similarity.
    """
    ship_library(df.sparkSession)
    texts = df.select("key", "row.text")
    num_buckets = estimate_group_count(texts, block_bytes)

    def count_shingles(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _bucket_keys(shingle_sets(block["text"], width)[0], num_buckets),
            return_counts=True,
        )
        bucket_starts = np.flatnonzero(run_starts(keys >> 32))
        bounds = np.append(bucket_starts, len(keys))
        # Nearly all counts are 1, so encode only the others, as (position in request, count) pairs.
        repeated_indices = np.flatnonzero(counts > 1)
        positions = (
            repeated_indices
            - bucket_starts[
                np.searchsorted(bucket_starts, repeated_indices, "right") - 1
            ]
        )
        pairs = (
            np.column_stack([positions, counts[repeated_indices]]).astype("<u4").ravel()
        )
        return pa.table(
            {
                "bucket": (keys[bucket_starts] >> 32).astype(np.int32),
                "block": np.full(
                    len(bucket_starts), block["block"][0].as_py(), np.int32
                ),
                "shingles": binary_array(keys.astype("<u4"), bounds),
                "counts": binary_array(
                    pairs, 2 * np.searchsorted(repeated_indices, bounds)
                ),
            }
        )

    def compute_rarities(bucket: pa.Table) -> pa.Table:
        (shingles, bounds), (pairs, pair_bounds) = flatten_bytes(
            bucket["shingles"]
        ), flatten_bytes(bucket["counts"])
        shingles = shingles.view("<u4")
        bounds = bounds // 4
        positions, repeated_counts = pairs.view("<u4").reshape(-1, 2).T
        counts = np.ones(len(shingles))
        counts[positions + np.repeat(bounds[:-1], np.diff(pair_bounds) // 8)] = (
            repeated_counts
        )
        codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
        rarities = np.minimum(
            np.frexp(np.bincount(codes, counts))[1] - 1, _MAX_RARITY
        ).astype(np.uint8)
        return bucket.select(["block", "bucket"]).append_column(
            "rarities", binary_array(rarities[codes], bounds)
        )

    def order_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, bounds = shingle_sets(block["text"], width)
        _, request_indices = np.unique(
            _bucket_keys(hashes, num_buckets), return_inverse=True
        )
        rarities = flatten_bytes(responses.sort_by("bucket")["rarities"])[0][
            request_indices
        ]
        sizes = np.diff(bounds)
        shared_sizes = np.diff(lengths_to_bounds(rarities > 0)[bounds])
        is_candidate = (sizes > 0) & (100 * shared_sizes >= percent * sizes)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) if needs_digest else None
            for start, end, needs_digest in zip(bounds[:-1], bounds[1:], is_candidate)
        ]
        shared_mask = (rarities > 0) & np.repeat(is_candidate, sizes)
        shared = (
            rarities[shared_mask].astype(np.int64) << HASH_BITS | hashes[shared_mask]
        )
        shared_bounds = lengths_to_bounds(shared_sizes * is_candidate)
        _sort_rows(shared, shared_bounds)
        columns = {
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": list_array(shared, shared_bounds),
        }
        return pa.table({"key": block["key"], **columns})

    with_block = texts.withColumn(
        "block", pmod(xxhash64("key"), num_buckets).cast("int")
    )
    blocks = group_round_robin(with_block, "block", num_buckets)
    requests = blocks.applyInArrow(
        count_shingles, "bucket int, block int, shingles binary, counts binary"
    )
    by_bucket = group_round_robin(requests, "bucket", num_buckets)
    responses = by_bucket.applyInArrow(
        compute_rarities, "block int, bucket int, rarities binary"
    )
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("size long, digest binary, shared array<long>"),
        ]
    )
    return blocks.cogroup(
        group_round_robin(responses, "block", num_buckets)
    ).applyInArrow(order_shingles, schema)
