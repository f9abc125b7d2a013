"""An exact Jaccard self-join on word shingles, using prefix filtering with length, positional and suffix filters.

See Xiao et al., "Efficient similarity joins for near duplicate detection", 2008. Two similar sets must share one of
their rarest shingles, the *prefix*. Only prefix *entries* are therefore joined, three filters prune most candidate
pairs, and each remaining pair is verified once.

A large cluster of near-duplicates has too many pairs to enumerate, and few are needed to find its connected components.
A first pass generates two candidates per entry, which connects such clusters, and the full join then only pairs entries
still in different components. Every pair is either evaluated or already connected, so the components are exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lag,
    pmod,
    struct,
    xxhash64,
)

from parcelhouse.llm.arrays import flatten_values, enumerate_parts
from parcelhouse.llm.components import components
from parcelhouse.llm.runtime import MaterializedRows, map_batches, store
from parcelhouse.llm.shingles import BLOCK_BYTES, HASH_BITS, build_ordered_sets
from parcelhouse.llm.ties import with_unique_key
from parcelhouse.operators.joins import SkewedKey, join_on_keys, lookup
from parcelhouse.storage.files import temporary_steps

TILE_ENTRIES = 256
# A suffix is hashed into 64 buckets per parity word, with one bit per bucket recording whether its size is odd.
_PARITY_WORDS = [f"parity_{i}" for i in range(8)]
_SUFFIX_FILTER_DEPTH = 2


def near_duplicate_classes(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each ``(doc_id, text)`` row.

    Each document becomes a set of ``width``-word shingles, after lowercasing A-Z and splitting on ASCII whitespace.
    Two documents are linked if their Jaccard similarity is at least ``percent`` percent. Each connected component is
    identified by its smallest ``doc_id``. Identical sets are deduplicated before the join, so they add no join cost.

    A text with fewer than ``width`` words is a single shingle. A null or blank text has no shingles and no links. Long
    texts are not truncated. Rows are compared by text only, so repeated rows count as duplicates and each appears in
    the result; a component whose ids are all null has a null id. Other columns are ignored, and empty input produces
    empty output.
    """
    with temporary_steps(documents.sparkSession):
        join = _PrefixJoin(
            with_unique_key(documents.select("doc_id", "text")),
            width,
            percent,
            block_bytes,
        )
        clustered = store(join.classed_members(), "classes", is_result=True).rows
    return clustered.selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def remove_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest id per ``near_duplicate_classes`` component, preserving all columns."""
    rows = with_unique_key(documents)
    with temporary_steps(documents.sparkSession):
        clustered = _PrefixJoin(rows, width, percent, BLOCK_BYTES).classed_members()
        duplicates = store(
            clustered.where("key != first").select("key"),
            "near-duplicates",
            is_result=True,
        )
    return join_on_keys(rows, duplicates.for_join(), ["key"], "left_anti").select(
        "row.*"
    )


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the mapping from documents to sets.

    Links are ``(a, b, overlap, similarity)`` rows, where ``a`` and ``b`` reference ``digest`` in the
    ``(doc_id, digest)`` mapping. Documents that cannot have a link may be omitted from the mapping. See
    ``near_duplicate_classes`` for definitions.
    """
    with temporary_steps(documents.sparkSession):
        join = _PrefixJoin(
            with_unique_key(documents.select("doc_id", "text")),
            width,
            percent,
            block_bytes,
        )
        pairs = join.verified(
            join.all_pairs(join.entries.withColumn("component", col("digest")))
        ).rows
        members = join.members.where("digest IS NOT NULL").select(
            "key.doc_id", "digest"
        )
        links = pairs.where("is_link").drop("is_link")
        return (
            store(links, "links", is_result=True).rows,
            store(members, "members", is_result=True).rows,
        )


class _PrefixJoin:
    """Holds the distinct candidate sets and their prefix entries, and generates and verifies candidate pairs."""

    def __init__(self, rows: DataFrame, width: int, percent: int, block_bytes: int):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        self._percent = percent
        shingle_sets = store(
            build_ordered_sets(rows, width, percent, block_bytes), "shingle-sets"
        ).rows
        self.members = shingle_sets.drop("shared")
        self._sets = store(
            shingle_sets.where("digest IS NOT NULL")
            .drop("key")
            .dropDuplicates(["digest"]),
            "sets",
        ).rows
        parity_fields = ", ".join(f"{name} long" for name in _PARITY_WORDS)
        schema = (
            f"shingle long, digest binary, size long, position long, {parity_fields}"
        )
        entries = map_batches(
            self._sets,
            partial(_build_prefix_entries, percent=percent),
            schema,
            sized_by="shared",
        )
        self.entries = store(entries, "prefixes").rows

    def classed_members(self) -> DataFrame:
        """Return each document's ``key`` and ``size``, with its component's ``first`` key and ``component_size``."""
        linkable = self.members.where("digest IS NOT NULL")
        linkable = lookup(
            linkable,
            SkewedKey(linkable, "digest", "key"),
            self._components().rows,
            "node",
            to="component",
        )
        linkable = store(
            linkable.selectExpr("key", "size", "coalesce(to, digest) AS label"),
            "labels",
        ).rows
        min_key = expr("min((key.doc_id IS NULL, key)) AS least")
        component_stats = linkable.groupBy("label").agg(min_key, count("*").alias("n"))
        join_key = SkewedKey(linkable, "label", spread_by="key")
        clustered = lookup(
            linkable,
            join_key,
            component_stats,
            "label",
            first="least.key",
            component_size="n",
        )
        singletons = self.members.where("digest IS NULL").selectExpr(
            "key", "size", "key", "1L"
        )
        return clustered.select("key", "size", "first", "component_size").union(
            singletons
        )

    def _components(self) -> MaterializedRows:
        initial = self.verified(self._likely_pairs())
        initial_components = components(initial.rows.where("is_link"), initial.count)
        entries = self.entries.join(
            initial_components.for_join(), expr("digest = node"), "left"
        )
        entries = entries.withColumn("component", coalesce("component", "digest")).drop(
            "node"
        )
        remaining = self.verified(
            self.all_pairs(entries).join(initial.rows, ["a", "b"], "left_anti")
        )
        if remaining.rows.where("is_link").isEmpty():
            return initial_components
        return components(
            initial.rows.union(remaining.rows).where("is_link"),
            initial.count + remaining.count,
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each entry with its predecessor and the most central entry in a bounded salt bucket of its shingle."""
        doc_frequency = expr(f"shiftleft(1L, int(shiftright(shingle, {HASH_BITS})))")
        salt = pmod(xxhash64("shingle", "digest"), ceil(doc_frequency / TILE_ENTRIES))
        window = Window.partitionBy("shingle", "salt").orderBy(
            "one.position", "one.size", "one.digest"
        )
        entries = self.entries.select(
            "shingle", salt.alias("salt"), _entry_struct().alias("one")
        )
        central_entry = first("one").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        neighbours = entries.select(
            "one", array(lag("one").over(window), central_entry).alias("others")
        )
        candidates = neighbours.select("one", explode("others").alias("other")).where(
            "one.digest != other.digest"
        )
        return _distinct_pairs(candidates.where(self._passes_filters()))

    def all_pairs(self, entries: DataFrame) -> DataFrame:
        """Return all pairs that share a prefix shingle, differ in ``component`` and pass the filters.

        Entries outside their shingle's largest component are joined with all of the shingle's entries. Both sides
        are hashed into buckets, and each pair of buckets is a separate join key.
        """
        component_sizes = (
            entries.groupBy("shingle", "component").count().groupBy("shingle")
        )
        shingle_stats = component_sizes.agg(
            expr("sum(count) AS total"), expr("max((count, component)) AS main")
        )
        multi_component = shingle_stats.where("total > main.count").selectExpr(
            "shingle",
            "main.component AS main",
            f"ceil((total - main.count) / {TILE_ENTRIES}) AS rows",
            f"ceil(total / {TILE_ENTRIES}) AS columns",
        )
        entries = join_on_keys(
            entries,
            store(multi_component, "contested").for_join(),
            ["shingle"],
            "inner",
        )
        entry = _entry_struct("component", expr("component = main AS is_main"))
        non_main_entries = entries.where("component != main").select(
            "shingle",
            expr("pmod(xxhash64(digest), rows) AS row"),
            expr("explode(sequence(0, columns - 1)) AS column"),
            entry.alias("one"),
        )
        all_entries = entries.select(
            "shingle",
            expr("explode(sequence(0, rows - 1)) AS row"),
            expr("pmod(xxhash64(digest), columns) AS column"),
            entry.alias("other"),
        )
        candidates = non_main_entries.join(all_entries, ["shingle", "row", "column"])
        is_canonical_pair = expr("other.is_main OR one.component < other.component")
        return _distinct_pairs(
            candidates.where(is_canonical_pair & self._passes_filters())
        )

    def _passes_filters(self) -> Column:
        """Test whether entries ``one`` and ``other`` could be linked, assuming this is their first shared shingle.

        A true link always passes at its first shared shingle, so failing at a later one is harmless.
        """
        percent = self._percent
        min_overlap = f"(({percent} * (one.size + other.size) + {99 + percent}) div {100 + percent})"
        parity_distance = " + ".join(
            f"bit_count(one.{name} ^ other.{name})" for name in _PARITY_WORDS
        )
        length_filter = f"100 * least(one.size, other.size) >= {percent} * greatest(one.size, other.size)"
        position_filter = f"least(one.size - one.position, other.size - other.position) >= {min_overlap}"
        suffix_filter = f"one.position + other.position + {parity_distance} <= one.size + other.size - 2 * {min_overlap}"
        return expr(f"{length_filter} AND {position_filter} AND {suffix_filter}")

    def verified(self, pairs: DataFrame) -> MaterializedRows:
        """Verify each pair and add ``is_link``. ``overlap`` and ``similarity`` are only reliable for links."""
        joined = lookup(
            pairs, "a", self._sets, "digest", a_size="size", a_shared="shared"
        )
        joined = lookup(
            joined, "b", self._sets, "digest", b_size="size", b_shared="shared"
        )
        schema = "a binary, b binary, overlap long, similarity double, is_link boolean"
        return store(
            map_batches(
                joined,
                partial(_verify_pairs, percent=self._percent),
                schema,
                sized_by="a_shared",
            ),
            "pairs",
        )


def _entry_struct(*extra_cols: Column | str) -> Column:
    return struct("digest", "size", "position", *_PARITY_WORDS, *extra_cols)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(one.digest, other.digest) AS a",
        "greatest(one.digest, other.digest) AS b",
    ).distinct()


def _build_prefix_entries(sets: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Return each prefix's shared shingles, with their ``position`` in the set and the suffix parities from there."""
    shared, bounds = flatten_values(sets["shared"])
    sizes = sets["size"].to_numpy()
    rows, positions = enumerate_parts(
        np.diff(bounds) - (percent * sizes + 99) // 100 + 1
    )
    flat_indices = bounds[rows] + positions
    columns = {
        "shingle": shared[flat_indices],
        "digest": sets["digest"].take(rows),
        "size": sizes[rows],
    }
    columns["position"] = (sizes - np.diff(bounds))[rows] + positions
    bits = 1 << (shared & 63)
    word_indices = (shared >> 6) % len(_PARITY_WORDS)
    for i, name in enumerate(_PARITY_WORDS):
        cumulative_xor = np.append(
            0, np.bitwise_xor.accumulate(bits * (word_indices == i))
        )
        columns[name] = cumulative_xor[bounds[rows + 1]] ^ cumulative_xor[flat_indices]
    return pa.record_batch(columns)


def hamming_lower_bound(
    one: np.ndarray, other: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted arrays, using recursive median splits."""
    if not depth or not len(one) or not len(other):
        return abs(len(one) - len(other))
    middle = len(one) // 2
    split = int(other.searchsorted(one[middle]))
    found = int(split < len(other) and other[split] == one[middle])
    left_bound = hamming_lower_bound(one[:middle], other[:split], depth - 1)
    return (
        left_bound
        + 1
        - found
        + hamming_lower_bound(one[middle + 1 :], other[split + found :], depth - 1)
    )


def _verify_pairs(pairs: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    (a_values, a_bounds), (b_values, b_bounds) = flatten_values(
        pairs["a_shared"]
    ), flatten_values(pairs["b_shared"])
    totals = pairs["a_size"].to_numpy() + pairs["b_size"].to_numpy()
    min_overlaps = -(-percent * totals // (100 + percent))
    overlaps = np.zeros(len(pairs), np.int64)
    for row in range(len(pairs)):
        a = a_values[a_bounds[row] : a_bounds[row + 1]]
        b = b_values[b_bounds[row] : b_bounds[row + 1]]
        # Parity bits give a weak bound for long suffixes, so also apply the suffix filter to the shingles themselves.
        if hamming_lower_bound(a, b) <= len(a) + len(b) - 2 * min_overlaps[row]:
            overlaps[row] = np.count_nonzero(
                b.take(b.searchsorted(a), mode="clip") == a
            )
    results = {
        "overlap": overlaps,
        "similarity": overlaps / (totals - overlaps),
        "is_link": overlaps >= min_overlaps,
    }
    return pa.record_batch({"a": pairs["a"], "b": pairs["b"], **results})
