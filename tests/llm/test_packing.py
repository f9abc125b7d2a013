import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelhouse.llm.packing import best_fit_decreasing, pack_documents
from parcelhouse.llm.queries import packed_pieces
from parcelhouse.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_prose, sample_rows
from tests.support import collect_sorted_rows, sample_folder


def brute_force_bin_sizes(lengths, capacity):
    """Return the sorted bin sizes from best-fit decreasing, using a linear scan over all bins."""
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, size in enumerate(bin_sizes) if size + length <= capacity
        ]
        if candidate_bins:
            bin_sizes[max(candidate_bins, key=bin_sizes.__getitem__)] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def contiguous_bin_sizes(pieces):
    bin_sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == bin_sizes[piece.sequence_id]
        bin_sizes[piece.sequence_id] += piece.length
    return sorted(bin_sizes.values())


@given(
    st.integers(1, 40).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), max_size=60))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bins, lengths)) == brute_force_bin_sizes(
        lengths, capacity
    )


def test_sample_packing_matches_brute_force(spark):
    pieces = packed_pieces(spark, sample_folder("sf0.001")).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(sample_rows(), 1024)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert contiguous_bin_sizes(pieces) == brute_force_bin_sizes(
        [piece.length for piece in pieces], 1024
    )


def test_multi_group_packing_preserves_edge_case_tokens_regardless_of_partitioning(
    spark,
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_prose(0, 20_000)),
        *[(60, generate_prose(1, 9))] * 40,
    ]
    packed_dfs = [
        pack_documents(frame(spark, rows, partitions), 64, 2, group_bytes=20_000)
        for partitions in (1, 5)
    ]
    pieces = packed_dfs[0].collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(expected_pieces(rows, 64))
    assert (
        max(contiguous_bin_sizes(pieces)) == 64
        and len({piece.sequence_id >> 32 for piece in pieces}) > 4
    )
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = pack_documents(
        frame(spark, [(1, " a" * 7), (2, " a" * 8)]), 8, 2
    ).select("doc_id", "start", "length")
    assert collect_sorted_rows(pieces_df) == [(1, 0, 8), (2, 0, 1), (2, 1, 8)]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(frame(spark, []), 8, 2).collect() == []
