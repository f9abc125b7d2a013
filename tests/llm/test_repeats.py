import hashlib
import random
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelhouse.llm import bwt, repeats
from parcelhouse.llm.anchors import cut_segments
from parcelhouse.llm.arrays import flatten_bytes
from parcelhouse.llm.queries import repeat_removal_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
    sample_rows,
)
from tests.support import assert_rows, sample_folder

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"aaaaaaaa"]), max_size=25
).map(b"".join)


def sliding_windows(data, size):
    return [data[start : start + size] for start in range(len(data) - size + 1)]


def expected_removal_mask(strings, size):
    """Yield a boolean mask per string, marking bytes covered by a window that occurs more than once."""
    counts = Counter(
        window for data in strings for window in sliding_windows(data, size)
    )
    for data in strings:
        mask = np.zeros(len(data), bool)
        for start, window in enumerate(sliding_windows(data, size)):
            if counts[window] > 1:
                mask[start : start + size] = True
        yield mask


def kept_bytes(data, flags):
    return np.frombuffer(data, np.uint8)[~flags].tobytes()


def runs(flags):
    return [
        tuple(run)
        for run in np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(
            -1, 2
        )
    ]


def assert_matches_brute_force(spark, rows, size, **options):
    actual = repeats.remove_repeats(
        frame(spark, rows).selectExpr("*", "0 AS spans"), size, **options
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    strings = [(row.text or "").encode() for row in actual]
    for row, data, mask in zip(actual, strings, expected_removal_mask(strings, size)):
        assert row.spans == runs(mask) and row.kept_bytes == kept_bytes(data, mask)
        expected_text = "".join(
            data[start:end].decode(errors="ignore") for start, end in runs(~mask)
        )
        assert row.kept_text == (None if row.text is None else expected_text)
    assert_extra_columns_preserved(actual)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 27),
)
def test_merged_bwt_intervals_match_global_suffix_sort(shards, depth):
    transforms = [
        bwt.transform(*flatten_bytes(pa.array(strings, pa.binary())))
        for strings in shards
    ]
    strings = [
        shard_strings[index]
        for shard_strings, (_, order) in zip(shards, transforms)
        for index in order
    ]
    merged = bwt.MergedBwt([shard for shard, _ in transforms], depth)

    expected = []
    for prefix, group in groupby(
        sorted(
            data[pos : pos + depth] for data in strings for pos in range(len(data) + 1)
        )
    ):
        count, rank = len(list(group)), len(expected)
        expected += (
            [rank] * count if len(prefix) == depth else range(rank, rank + count)
        )
    assert sorted(merged.interval) == expected

    masks = [np.zeros(len(data), bool) for data in strings]
    for index, start, end in zip(
        *merged.repeated_spans(np.array(list(map(len, strings))), np.ones(len(strings)))
    ):
        masks[index][start:end] = True
    assert list(map(runs, masks)) == list(
        map(runs, expected_removal_mask(strings, depth))
    )


@settings(deadline=None)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=5), st.integers(1, 6), st.integers(0, 8)
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    strings, anchor_bytes, extra_bytes
):
    size = anchor_bytes + extra_bytes
    columns = {
        "key": range(len(strings)),
        "text": pa.array(strings, pa.binary()),
        "copies": [1] * len(strings),
    }
    seen_windows, anchor_by_window = [], {}
    for segment in cut_segments(
        pa.record_batch(columns), size, anchor_bytes
    ).to_pylist():
        for window in sliding_windows(
            strings[segment["key"]][segment["start"] :][: segment["length"]], size
        ):
            seen_windows.append(window)
            assert (
                anchor_by_window.setdefault(window, segment["anchor"])
                == segment["anchor"]
            )
    assert seen_windows == [
        window for data in strings for window in sliding_windows(data, size)
    ]


def test_sample_report_matches_brute_force(spark):
    doc_ids, strings = zip(*[(doc_id, text.encode()) for doc_id, text in sample_rows()])
    expected = [
        (
            doc_id,
            len(data),
            int(mask.sum()),
            len(runs(mask)),
            hashlib.sha256(kept_bytes(data, mask)).hexdigest(),
        )
        for doc_id, data, mask in zip(
            doc_ids, strings, expected_removal_mask(strings, 400)
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(repeat_removal_report(spark, sample_folder("sf0.001")), expected)


def test_edge_cases_and_boundary_repeats_match_brute_force(spark):
    at_threshold = "0123456789" * 4
    below_threshold = "ABCDEFGHIJKLM" * 3
    split_text = generate_prose(3, 6)[:30] + generate_prose(4, 6)[:30]
    long_text = generate_prose(0, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (20, f"<{at_threshold}>"),
            (21, f"({at_threshold})"),
            (22, f"<{below_threshold}>"),
            (23, f"({below_threshold})"),
        ],
        *[(24, split_text[:30]), (25, split_text[30:]), (26, split_text)],
        *[(27, f"é{generate_prose(5, 20)}中"), (28, f"©{generate_prose(5, 20)}丮")],
        *[
            (29, long_text),
            (30, long_text[32_000:34_000]),
            (31, "z" * 40),
            (32, "y" * 41),
            (33, "uv" * 21),
        ],
        *[
            (None, generate_prose(6, 30)),
            (None, generate_prose(6, 15)),
            (40, generate_prose(7, 30)),
            (40, generate_prose(7, 30)),
            (40, generate_prose(8, 30)),
        ],
    ]
    assert_matches_brute_force(spark, rows, 40)


def test_frequent_passage_is_resegmented_with_longer_anchors(spark):
    rng = random.Random(1)
    passages = [generate_prose(0, 40)[:length] for length in (30, 57, 59, 150)]
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 8)
            + rng.choice(passages)
            + generate_prose(-doc_id - 999, 8),
        )
        for doc_id in range(1, 300)
    ]
    with patch.object(
        repeats, "_shared_segments", wraps=repeats._shared_segments
    ) as segments_spy:
        assert_matches_brute_force(spark, rows, 60, bucket_bytes=4000)
    assert [call.args[2] for call in segments_spy.call_args_list] == [15, 55, 60]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_full_window_is_unchanged(spark, rows):
    assert_rows(
        repeats.remove_repeats(frame(spark, rows)).select("doc_id", "kept_text"), rows
    )


@pytest.mark.parametrize("start", [100, 32_760, 32_767, 32_768, 32_769])
def test_self_overlapping_repeat_is_detected_at_any_offset(start):
    data = (
        random.Random(0).randbytes(start) + b"a" * 41 + random.Random(1).randbytes(100)
    )
    segments = cut_segments(
        pa.record_batch({"key": [0], "text": [data], "copies": [1]}), 40, 10
    ).to_pylist()
    matching_segments = [
        segment
        for segment in segments
        if b"a" * 40 in data[segment["start"] :][: segment["length"]]
    ]
    assert sum(1 + segment["recurs"] for segment in matching_segments) > 1
