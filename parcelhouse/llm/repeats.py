"""Suffix-array deduplication: remove every long string that the corpus holds more than once.

The goal is that of Lee et al., "Deduplicating training data makes language models better", 2022. One suffix order
over a whole corpus would need a shuffle of all bytes per refinement pass, so the suffixes are partitioned first:

1. Texts are cut into segments such that equal windows have equal anchors (``anchors``). A segment whose anchor
   occurs nowhere else cannot hold a repeat, and equal segments become one string with a count.
2. The strings are dealt into buckets by anchor and, within a bucket, into shards. Each shard is suffix-sorted into
   a Burrows-Wheeler transform.
3. The transforms of a bucket are shuffled together and merged by interleave refinement (``bwt``). The intervals of
   suffixes with a long enough common prefix are the repeats, and are carried back to every occurrence.

An anchor with more text than a bucket should hold, as at the edge of a very common passage, is split by cutting its
segments again with longer anchors. An anchor as long as the window has a single string, so that always ends.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from parcelhouse.llm import bwt, spans
from parcelhouse.llm.anchors import cut_segments
from parcelhouse.llm.arrays import lengths_to_bounds, flatten_bytes, list_array
from parcelhouse.llm.runtime import map_batches, unpack_row, store
from parcelhouse.llm.ties import with_unique_key
from parcelhouse.operators.joins import SkewedKey, lookup
from parcelhouse.sizing import get_shuffle_partitions
from parcelhouse.storage.files import temporary_steps

BUCKET_BYTES = 128 << 10
_SHARDS_PER_BUCKET = 2
_SHARD_SCHEMA = (
    "bucket long, preceding binary, whole_rows array<long>, "
    "digests array<binary>, lengths array<int>, copies array<long>"
)


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``text`` that is at least ``min_bytes`` bytes long and occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Matches are computed on the
    original input and never cross document boundaries. Adds ``spans`` (the maximal removed UTF-8 byte ranges),
    ``kept_bytes`` (the bytes outside them) and ``kept_text``, which also drops any partially removed character.

    Null, empty and short texts have no spans; null gives empty ``kept_bytes`` and a null ``kept_text``. Long texts
    are never truncated. Duplicate rows count as occurrences and are distributed across tasks, and ``doc_id`` may be
    null. Output columns replace existing columns of the same name, and all others pass through unchanged. Empty
    input returns an empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed = with_unique_key(documents)
    texts = keyed.select(
        "key",
        col("row.text").cast("binary").alias("text"),
        lit(1).cast("long").alias("copies"),
    )
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 12, min_bytes}
    )
    with temporary_steps(documents.sparkSession):
        repeats = store(
            _find_repeated_spans(texts, min_bytes, anchor_sizes, bucket_bytes),
            "repeats",
            "spans",
            is_result=True,
        )
    with_spans = lookup(keyed, "key", repeats.for_join(), "key", spans="spans")

    text = col("row.text")
    removed_spans = coalesce("spans", array().cast(spans.SPANS_TYPE))
    return unpack_row(
        with_spans,
        removed_spans.alias("spans"),
        spans.remaining_bytes(text, removed_spans).alias("kept_bytes"),
        spans.remaining_text(text, removed_spans).alias("kept_text"),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: list[int], bucket_bytes: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated windows for each ``key`` in ``(key, text, copies)`` that has any."""
    occurrences = _shared_segments(texts, window, anchor_sizes[0])
    strings = _deduplicate_segments(occurrences, texts)
    is_skewed = (col("anchor_load") > bucket_bytes) & lit(len(anchor_sizes) > 1)
    bytes_by_skew = dict(strings.groupBy(is_skewed).agg(F.sum("length")).collect())

    runs = _merge_buckets(
        strings.where(~is_skewed),
        window,
        bytes_by_skew.get(False, 0) // bucket_bytes + 1,
    )
    repeats = runs.groupBy("digest").agg(
        spans.joined(collect_list(struct("start", "end"))).alias("spans")
    )
    if True in bytes_by_skew:
        skewed = strings.where(is_skewed).select(
            col("digest").alias("key"), "text", "copies"
        )
        repeats = repeats.union(
            _find_repeated_spans(skewed, window, anchor_sizes[1:], bucket_bytes)
        )
    shifted_spans = expr(
        "transform(spans, span -> struct(start + span.start AS start, start + span.end AS end))"
    )
    with_spans = _salted_lookup(occurrences, "digest", repeats, spans="spans")
    merged_spans = spans.joined(flatten(collect_set(shifted_spans)))
    return (
        with_spans.where("spans IS NOT NULL")
        .groupBy("key")
        .agg(merged_spans.alias("spans"))
    )


def _salted_lookup(
    segments: DataFrame, on: str, source: DataFrame, /, **columns: str
) -> DataFrame:
    """Join columns to segments on anchor or digest, with salting because heavy duplication skews either key."""
    return lookup(
        segments,
        SkewedKey(segments, on, spread_by="key, start", at_any_size=True),
        source,
        on,
        **columns,
    )


def _shared_segments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Where the segments lie whose anchor occurs more than once."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, copies long, start int, length int, digest binary, anchor long, recurs boolean"
    segment_batch = partial(cut_segments, window=window, anchor_bytes=anchor_bytes)
    segments = store(map_batches(texts, segment_batch, schema), "segments").rows
    counts = segments.groupBy("anchor").agg(
        expr("sum(copies + int(recurs)) AS occurrences")
    )
    flagged = _salted_lookup(
        segments, "anchor", counts.where("occurrences > 1"), shared="anchor"
    )
    return store(
        flagged.where("shared IS NOT NULL").drop("recurs", "shared"), "shared-segments"
    ).rows


def _deduplicate_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its ``text``, its ``copies``, and the total bytes of its anchor's strings."""
    counts = occurrences.groupBy("anchor", "digest", "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("first")
    )
    distinct = store(
        counts.select("anchor", "digest", "length", "copies", "first.*"),
        "distinct-segments",
    ).rows
    anchor_loads = distinct.groupBy("anchor").agg(F.sum("length").alias("load"))
    segments = _salted_lookup(distinct, "anchor", anchor_loads, anchor_load="load")
    segments = segments.groupBy("key").agg(
        collect_list(struct(*segments.drop("key").columns)).alias("wanted")
    )
    with_text = transform(
        "wanted",
        lambda seg: seg.withField("text", substring("text", seg.start + 1, seg.length)),
    )
    return store(
        texts.join(segments, "key").select(inline(with_text)).drop("start"), "strings"
    ).rows


def _merge_buckets(strings: DataFrame, window: int, num_buckets: int) -> DataFrame:
    """Return the ``digest``, ``start`` and ``end`` of each run of repeated windows in ``strings``."""
    num_partitions = min(num_buckets, get_shuffle_partitions(strings))
    # Strings with the same anchor are very similar. They sort faster in separate shards; the merge finds their overlap.
    row_number = F.row_number().over(
        Window.partitionBy("bucket").orderBy("anchor", "digest")
    )
    partitioned = (
        strings.select(
            pmod(xxhash64("anchor"), num_buckets).alias("bucket"),
            "anchor",
            "digest",
            "copies",
            "text",
        )
        .repartition(num_partitions, "bucket")
        .select(
            "bucket",
            (row_number % _SHARDS_PER_BUCKET).alias("shard"),
            "digest",
            "copies",
            "text",
        )
    )
    shards = partitioned.groupBy("bucket", "shard").applyInArrow(
        _build_bwt_shard, _SHARD_SCHEMA
    )

    def merge_shards(bucket: pa.Table) -> pa.Table:
        transforms = [
            bwt.BwtShard(
                np.frombuffer(preceding.as_buffer(), np.uint8),
                whole_rows.values.to_numpy(),
            )
            for preceding, whole_rows in zip(bucket["preceding"], bucket["whole_rows"])
        ]
        digests, lengths, copies = (
            pc.list_flatten(bucket[name]) for name in ("digests", "lengths", "copies")
        )
        indices, starts, ends = bwt.MergedBwt(transforms, window).repeated_spans(
            lengths.to_numpy(), copies.to_numpy()
        )
        return pa.table({"digest": digests.take(indices), "start": starts, "end": ends})

    by_bucket = shards.repartition(num_partitions, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(merge_shards, "digest binary, start long, end long")


def _build_bwt_shard(strings: pa.Table) -> pa.Table:
    data, bounds = flatten_bytes(strings["text"])
    shard, order = bwt.transform(data, bounds)
    list_cols = {
        "whole_rows": shard.whole_rows,
        "digests": strings["digest"].take(order).combine_chunks(),
        "lengths": np.diff(bounds).astype(np.int32)[order],
        "copies": strings["copies"].to_numpy()[order],
    }
    list_cols = {
        name: list_array(values, lengths_to_bounds([len(order)]))
        for name, values in list_cols.items()
    }
    return pa.table(
        {
            "bucket": strings["bucket"][:1],
            "preceding": [shard.preceding.tobytes()],
            **list_cols,
        }
    )
