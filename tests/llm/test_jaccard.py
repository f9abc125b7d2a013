import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from parcelhouse.llm import components, jaccard
from parcelhouse.llm.queries import near_duplicate_components
from parcelhouse.llm.queries_sql import NEAR_DUPLICATE_COMPONENTS
from parcelhouse.llm.shingles import HASH_BITS, build_ordered_sets
from parcelhouse.llm.ties import with_unique_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
)
from tests.support import assert_matches_sql, assert_rows, sample_folder


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links(shingle_sets, percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]


def expected_clusters(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in links(shingle_sets, percent):
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        ]
        yield doc_id, len(shingle_set), min(
            (id_ for id_ in member_ids if id_ is not None), default=None
        ), len(member_ids)


def generate_near_duplicates(seed, count=150):
    """Generate documents by making small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_prose(seed + i, num_words).split()
        for i, num_words in enumerate((12, 40, 90))
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["x", "Y", "z"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    *[(30, "ONE"), (31, "one two"), (32, "One\ttwo\n"), (33, "É"), (34, "é")],
    *[
        (40, generate_prose(0, 30_000)),
        (41, generate_prose(0, 29_000)),
        (42, generate_prose(0, 10_000)),
    ],
    *[
        (None, generate_prose(1, 50)),
        (50, generate_prose(1, 50)),
        (None, generate_prose(2, 50)),
        (None, generate_prose(3, 50)),
        (None, generate_prose(3, 51)),
    ],
    *[
        (60, generate_prose(4, 50)),
        (60, generate_prose(4, 50)),
        (60, generate_prose(5, 50)),
    ],
]


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 7))
def test_suffix_filter_never_overestimates_hamming_distance(left, right, depth):
    bound = jaccard.hamming_lower_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    )
    assert bound == len(left ^ right) if depth == 7 else bound <= len(left ^ right)


def test_shingles_are_ordered_by_global_frequency(spark):
    rows = [
        (doc_id, f"all own{doc_id} half{doc_id % 2} pair{doc_id // 2}")
        for doc_id in range(16)
    ]
    for row in build_ordered_sets(
        with_unique_key(frame(spark, rows)), 1, 50, block_bytes=300
    ).collect():
        assert row.size == 4 and [
            2 ** (shingle >> HASH_BITS) for shingle in row.shared
        ] == [2, 8, 16]


def test_sample_components_match_reference_sql(spark):
    folder = sample_folder("sf0.01")
    assert_matches_sql(
        near_duplicate_components(spark, folder), folder, NEAR_DUPLICATE_COMPONENTS
    )


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_clusters_match_brute_force_across_blocks_tiles_and_partitions(
    spark, width, percent
):
    rows = generate_near_duplicates(width)
    with patch.object(jaccard, "TILE_ENTRIES", 4), patch.object(
        components, "EDGES_PER_TASK", 60
    ):
        clusters_df = jaccard.near_duplicate_classes(
            frame(spark, rows), width, percent, block_bytes=5000
        )
    assert_rows(clusters_df, expected_clusters(rows, width, percent))


def test_finds_all_similar_pairs_with_inclusive_threshold(spark):
    rows = [
        *generate_near_duplicates(7),
        (-1, "a b c d e f g h i j"),
        (-2, "a b c d e f g h"),
        (-3, "d e f g h i j"),
    ]
    pairs_df, members_df = jaccard.find_similar_pairs(frame(spark, rows), 1, 80)
    sets = [shingles(text, 1) for _, text in rows]
    digest_by_doc_id = dict(members_df.collect())
    digests = [digest_by_doc_id.get(doc_id) for doc_id, _ in rows]
    expected = {
        (*sorted([digests[a], digests[b]]), len(sets[a] & sets[b]))
        for a, b in links(sets, 80)
        if sets[a] != sets[b]
    }
    assert (*sorted([digest_by_doc_id[-1], digest_by_doc_id[-2]]), 8) in expected
    assert_rows(pairs_df.select("a", "b", "overlap"), expected)


def test_large_near_duplicate_cluster_verifies_few_pairs_without_repeats(spark):
    words = generate_prose(0, 150).split()
    verification_counts = Counter()
    rows = [
        (n, " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]]))
        for n in range(1500)
    ]
    original_verified = jaccard._PrefixJoin.verified

    def verify_and_count(prefix_join, pairs):
        result = original_verified(prefix_join, pairs)
        verification_counts.update(result.rows.select("a", "b").collect())
        return result

    with patch.object(jaccard._PrefixJoin, "verified", verify_and_count):
        clusters_df = jaccard.near_duplicate_classes(frame(spark, rows), 3, 90)
    assert_rows(
        clusters_df.select("component_id", "component_size").distinct(), [(0, 1500)]
    )
    assert len(verification_counts) < 30 * len(rows) and set(
        verification_counts.values()
    ) == {1}


def test_handles_edge_case_rows(spark):
    assert_rows(
        jaccard.near_duplicate_classes(frame(spark, EDGE_CASE_ROWS)),
        expected_clusters(EDGE_CASE_ROWS, 5, 80),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated_rows = jaccard.remove_near_duplicates(
        frame(spark, EDGE_CASE_ROWS)
    ).collect()
    expected = [*range(14), 31, 33, 34, 40, 42, 50, None, None, 60, 60]
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(expected)
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_produces_no_clusters(spark):
    assert jaccard.near_duplicate_classes(frame(spark, [])).collect() == []
