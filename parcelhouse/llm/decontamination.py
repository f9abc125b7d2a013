"""Benchmark decontamination: find and remove passages of training text that also appear in test items."""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    octet_length,
    struct,
)

from parcelhouse.llm.arrays import WordBatch
from parcelhouse.llm.automaton import SuffixAutomaton
from parcelhouse.llm.offsets import seeded_fraction, with_offsets
from parcelhouse.llm.runtime import batch_function, unpack_row, store, pack_row
from parcelhouse.llm.spans import remaining_text
from parcelhouse.llm.ties import with_unique_key
from parcelhouse.operators.joins import lookup, union_all
from parcelhouse.storage.files import temporary_steps

BLOCK_BYTES = 4 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)
_MATCH_SCHEMA = (
    "struct<n_words: long, longest_match: long, item_ids: array<string>, "
    "spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


class ItemMatcher:
    """A suffix automaton over test items that marks the states where a sliding window (n-gram) of an item ends."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = WordBatch.of(items["text"], _SEPARATORS)
        encoded_items = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = words.vocabulary
        self._automaton = automaton = SuffixAutomaton(encoded_items)
        bigrams = {
            left * len(self._vocabulary) + right
            for item in encoded_items
            for left, right in pairwise(item)
        }
        self._pairs = pa.array(sorted(bigrams), pa.int64())

        windows = set()
        for item_index, item in enumerate(encoded_items):
            size = max(1, min(min_words, math.ceil(round(min_coverage * len(item), 9))))
            end_states = (
                state
                for state, match_len in automaton.matches(item)
                if match_len >= size
            )
            windows.update(
                (automaton.state_of_suffix(state, size), size, item_index)
                for state in end_states
            )
        windows = sorted(windows)
        self._states, self._sizes, self._items = (
            array("i", (window[k] for window in windows)) for k in range(3)
        )
        self._shortest = min(self._sizes, default=1)
        # Map each state to the nearest state on its suffix-link chain, including itself, where a window ends.
        self._marked = array("i", [0]) * len(automaton.link)
        for state in self._states:
            self._marked[state] = state
        for state in np.argsort(automaton.length)[1:].tolist():
            self._marked[state] = (
                self._marked[state] or self._marked[automaton.link[state]]
            )

    def _stretches(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the row, start and end of each candidate word segment to run through the automaton.

        The automaton restarts at any bigram that occurs in no item, so the input splits into independent segments.
        Segments shorter than the shortest window cannot contain a match and are skipped.
        """
        in_vocab = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        bigrams = (
            codes[in_vocab].astype(np.int64) * len(self._vocabulary)
            + codes[in_vocab + 1]
        )
        is_split = np.ones(len(codes) + 1, bool)
        is_split[in_vocab + 1] = ~pc.is_in(bigrams, self._pairs).to_numpy(
            zero_copy_only=False
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        candidates = np.flatnonzero(
            (np.diff(splits) >= self._shortest) & (codes[splits[:-1]] >= 0)
        )
        rows = np.searchsorted(bounds, splits[candidates], "right") - 1
        return zip(
            rows.tolist(), splits[candidates].tolist(), splits[candidates + 1].tolist()
        )

    def _windows(self, state: int, match_len: int) -> Iterator[tuple[int, int]]:
        """Yield the size and item index of each window that is a suffix of a ``match_len``-word match at ``state``."""
        while state := self._marked[state]:
            for window in range(
                bisect_left(self._states, state), bisect_left(self._states, state + 1)
            ):
                if self._sizes[window] > match_len:
                    break
                yield self._sizes[window], self._items[window]
            state = self._automaton.link[state]

    def scan(self, texts: pa.Array, prior_results: pa.StructArray) -> pa.StructArray:
        """Match the texts against these items and merge the matches with ``prior_results`` from earlier blocks."""
        words = WordBatch.of(texts, _SEPARATORS)
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        results = [
            prior or {"longest_match": 0, "item_ids": [], "spans": []}
            for prior in prior_results.to_pylist()
        ]
        for row, start, end in self._stretches(codes, words.bounds):
            result, row_offset, matched_items = (
                results[row],
                int(words.bounds[row]),
                set(),
            )
            for stop, (state, match_len) in enumerate(
                self._automaton.matches(codes[start:end].tolist()), start + 1
            ):
                if match_len >= self._shortest and (
                    windows := list(self._windows(state, match_len))
                ):
                    first = stop - max(windows)[0]
                    span = (
                        first - row_offset,
                        stop - row_offset,
                        words.starts[first],
                        words.ends[stop - 1],
                    )
                    result["spans"][-1:] = _merge_spans(
                        [*result["spans"][-1:], dict(zip(_SPAN_FIELDS, span))]
                    )
                    result["longest_match"] = max(result["longest_match"], match_len)
                    matched_items.update(item for _, item in windows)
            result["item_ids"] += [self._item_ids[item] for item in matched_items]
        for result, count in zip(results, np.diff(words.bounds).tolist()):
            result.update(
                n_words=count,
                item_ids=sorted(set(result["item_ids"])),
                spans=_merge_spans(result["spans"]),
            )
        return pa.array(results, _MATCH_TYPE)


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=lambda span: span["first_word"]):
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1].update(end_word=span["end_word"], end=span["end"])
    return merged


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from each ``(doc_id, text)`` document the word sequences it shares with an ``(item_id, text)`` test item.

    Both sides are normalised by lowercasing A-Z and splitting on non-alphanumeric ASCII. A match is removed if it has
    at least ``min_words`` words or covers at least ``min_coverage`` of the item. Adds ``n_words``, ``longest_match``
    (the longest removed match, 0 if none), ``item_ids`` (sorted strings), ``spans`` (maximal, in word and byte
    offsets), ``n_hit`` (the number of words in the spans) and ``clean_text`` (the text without the spans).

    The items are split into blocks of at most ``block_bytes`` plus one item. Each block's automaton is broadcast for
    one pass over the documents. Earlier passes materialize only their hits, which a single join feeds to the last pass.
    The documents are therefore shuffled at most once, and not at all if there is only one block or there are few hits.

    A null or empty text has no words: such a document is unchanged, and such an item matches nothing. Long texts are
    scanned in full. Items with the same id count once, and a null id becomes the empty string. Each row is processed
    independently. Input columns with the same name as an added column are overwritten; all others pass through
    unchanged. If there are no items, nothing is removed.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    spark = documents.sparkSession
    items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    items = (
        items.where("text IS NOT NULL")
        .distinct()
        .withColumn("draw", seeded_fraction(0, "item_id", "text"))
    )
    items = with_offsets(
        items,
        ["draw", "item_id", "text"],
        octet_length("item_id") + octet_length("text") + 1,
    )
    items = store(
        items.selectExpr("item_id", "text", f"offset div {block_bytes} AS block"),
        "test-items",
    ).rows
    *prior_blocks, last_block = sorted(
        row.block for row in items.select("block").distinct().collect()
    ) or [0]

    def make_scanner(block: int) -> Callable[..., Column]:
        matcher = ItemMatcher(
            items.where(col("block") == block).toArrow(), min_words, min_coverage
        )
        broadcast_matcher = spark.sparkContext.broadcast(matcher)
        return batch_function(
            spark,
            lambda texts, prior: broadcast_matcher.value.scan(texts, prior),
            _MATCH_SCHEMA,
        )

    df = with_unique_key(documents) if prior_blocks else documents.select(pack_row())
    df = df.withColumn("found", lit(None).cast(_MATCH_SCHEMA))
    if prior_blocks:
        df = lookup(
            df.drop("found"),
            "key",
            _find_matches(df, map(make_scanner, prior_blocks)),
            "key",
            found="found",
        )
    df = df.select("row", make_scanner(last_block)("row.text", "found").alias("found"))

    hit_word_count = expr(
        "aggregate(found.spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    clean_text = remaining_text(col("row.text"), col("found.spans"))
    return unpack_row(
        df, "found.*", hit_word_count.alias("n_hit"), clean_text.alias("clean_text")
    )


def _find_matches(
    df: DataFrame, scanners: Iterable[Callable[..., Column]]
) -> DataFrame:
    """Run each scanner in a separate pass and aggregate the matches into ``found`` for every ``key`` with a hit."""
    merged_matches = struct(
        *[F.max(f"found.{name}").alias(name) for name in ("n_words", "longest_match")],
        *[
            flatten(collect_set(f"found.{name}")).alias(name)
            for name in ("item_ids", "spans")
        ],
    )
    with temporary_steps(df.sparkSession):
        scan_results = (
            df.select("key", scan("row.text", "found").alias("found"))
            for scan in scanners
        )
        hits = union_all(
            store(result.where("size(found.spans) > 0"), "block-hits").rows
            for result in scan_results
        )
        return store(
            hits.groupBy("key").agg(merged_matches.alias("found")),
            "hits",
            is_result=True,
        ).rows
