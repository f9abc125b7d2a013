import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelhouse.llm.automaton import SuffixAutomaton
from parcelhouse.llm.decontamination import ItemMatcher, decontaminate
from parcelhouse.llm.queries import contamination_report
from parcelhouse.llm.queries_sql import CONTAMINATION_REPORT
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
)
from tests.support import assert_matches_sql, assert_rows, sample_folder

LETTERS = st.text("abc", max_size=14)
TEXTS = st.lists(st.text("abcd"), min_size=1)


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_hits(text, items, min_words, min_coverage):
    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        ngram_size = min(min_words, math.ceil(min_coverage * len(item_words)))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_item_ids)


def hits_in(result):
    hit_positions = [
        pos
        for span in result["spans"]
        for pos in range(span["first_word"], span["end_word"])
    ]
    return result["n_words"], hit_positions, result["item_ids"]


def make_items_df(spark, items):
    return frame(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.lists(LETTERS, max_size=5), st.text("abcd", max_size=30))
def test_automaton_finds_longest_match_at_each_position(items, text):
    match_lengths = [
        length
        for _, length in SuffixAutomaton(item.encode() for item in items).matches(
            text.encode()
        )
    ]
    for end, length in enumerate(match_lengths, 1):
        assert length == max(
            end - start
            for start in range(end + 1)
            if text[start:end] in " ".join(items)
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(LETTERS, max_size=5), TEXTS, st.integers(1, 6), st.sampled_from([0.5, 1])
)
def test_ngram_hits_match_brute_force(items, texts, min_words, min_coverage):
    items, texts = [(str(n), " ".join(item)) for n, item in enumerate(items)], [
        " ".join(text) for text in texts
    ]
    table = pa.table(
        [pa.array([item[k] for item in items], pa.string()) for k in (0, 1)],
        names=["item_id", "text"],
    )
    actual = (
        ItemMatcher(table, min_words, min_coverage)
        .scan(pa.array(texts), pa.nulls(len(texts)))
        .to_pylist()
    )
    assert list(map(hits_in, actual)) == [
        reference_hits(text, items, min_words, min_coverage) for text in texts
    ]


def test_sample_report_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    report_df = contamination_report(spark, folder)
    assert_matches_sql(report_df, folder, CONTAMINATION_REPORT)
    assert 0 < report_df.where("contaminated").count() < 200


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_handles_edge_case_rows_and_items_across_block_sizes(spark, block_bytes):
    passage = generate_prose(1, 40).split()
    items = [
        (2, " ".join(passage[:25])),
        (10, " ".join(passage[15:])),
        (10, "ONE"),
        (10, "ONE"),
    ]
    items += [(None, "中文 没有"), (3, None), (4, " ?! "), (5, generate_prose(2, 30))]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(passage[:9])),
        *[(20, ",\n".join(passage[3:13]))] * 2,
    ]
    rows += [(21, f"{generate_prose(0, 30_000)} {' '.join(passage)}")]
    documents_df = frame(spark, rows).selectExpr("*", "'old' AS n_hit")
    actual = decontaminate(
        documents_df, make_items_df(spark, items), block_bytes=block_bytes
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert hits_in(row) == reference_hits(
            row.text, items, 10, 1
        ) and row.n_hit == len(hits_in(row)[1])
        assert row.n_hit or row.clean_text == row.text
    assert_extra_columns_preserved(actual)


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    items_df = make_items_df(spark, [(1, "a b c d e f g h i j k l"), (2, "w x y z")])
    documents_df = frame(
        spark, [(1, "Déjà: B, c; D e f - then (w x y)."), (2, "b c d and w x")]
    )
    result_df = decontaminate(documents_df, items_df, min_words=4, min_coverage=0.75)
    expected = [(1, 5, "Déjà:  - then ()."), (2, 0, "b c d and w x")]
    assert_rows(result_df.select("doc_id", "longest_match", "clean_text"), expected)


def test_empty_tables(spark):
    rows = [(1, "some words")]
    assert_rows(
        decontaminate(frame(spark, rows), make_items_df(spark, [])).select(
            "doc_id", "clean_text"
        ),
        rows,
    )
    assert decontaminate(frame(spark, []), make_items_df(spark, rows)).collect() == []
