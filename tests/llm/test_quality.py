import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from parcelhouse.llm.quality import COUNTS, STOP_WORDS, QualityRule, apply_rules
from parcelhouse.llm.queries import quality_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
    sample_rows,
)
from tests.support import assert_rows, get_physical_plan, sample_folder

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        sum(
            word.lower() in STOP_WORDS and word in (word.lower(), word.capitalize())
            for word in words
        ),
        len(lines),
        sum(line.lstrip(" ")[0] in "-*•‣◦" for line in lines),
        sum(line.rstrip(" \t\r").endswith(("...", "…")) for line in lines),
    )


def test_sample_report_matches_reference_counts_and_keeps_high_quality_documents(spark):
    data_dir = sample_folder("sf0.01")
    texts = dict(sample_rows("sf0.01"))
    report = {row.doc_id: row for row in quality_report(spark, data_dir).collect()}
    for doc_id, text in texts.items():
        row = report[doc_id]
        assert row[1:6] == reference_counts(text)[:5]
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    high_quality_rows = [
        report[label["doc_id"]] for label in labels if label["quality"]
    ]
    assert sum(row.kept or row.base_failed for row in high_quality_rows) > 0.97 * len(
        high_quality_rows
    )


def test_edge_case_counts_match_reference(spark):
    multiline_text = (
        "- a b c\n\n \n- a b c\n- a b c\r\n  • and so on... \nThe end…\n \n"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, multiline_text),
        (20, "a a a"),
        (20, "a a a"),
        (21, "a a a a"),
    ]
    rows += [(22, generate_prose(0, 200_000)), (23, "la " * 50_000)]
    actual = apply_rules(
        frame(spark, rows).selectExpr("*", "'old' AS kept", "'old' AS N_WORDS")
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert (
            tuple(row[name] for name in COUNTS) == reference_counts(row.text)
            and row.kept is False
        )
    assert_extra_columns_preserved(actual)


def test_each_default_rule_rejects_violating_text(spark):
    text_by_rule = {
        "": generate_prose(0, 50),
        "too_short": generate_prose(0, 49),
        "too_long": generate_prose(0, 100_001),
        "odd_word_length": generate_prose(0, 60) + " " + "x" * 400,
        "many_symbols": generate_prose(0, 60) + "#*$%&|<>",
        "few_stop_words": " ".join(f"word{i}" for i in range(60)),
        "repeated_words": f"{generate_prose(0, 20)} {generate_prose(1, 39)} {generate_prose(0, 20)}",
        "repeated_lines": generate_prose(0, 60) + "\nmenu" * 3,
        "mostly_bullets": "\n".join(
            f"- {generate_prose(line, 20)}" for line in range(4)
        ),
        "many_ellipses": "\n".join(
            f"{generate_prose(line, 20)}..." for line in range(4)
        ),
    }
    result_df = apply_rules(frame(spark, enumerate(text_by_rule.values()))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_rows(
        result_df,
        [(doc_id, name.split(), not name) for doc_id, name in enumerate(text_by_rule)],
    )


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    documents_df = frame(spark, [(1, "foo bar"), (2, "foo bar baz"), (3, "Foo")])
    rules = [QualityRule("even", "stop_word_ratio", least=0.5, most=0.5)]
    assert_rows(
        apply_rules(documents_df, rules, ["foo"]).select("doc_id", "kept"),
        [(1, True), (2, False), (3, False)],
    )
    assert apply_rules(documents_df, []).where("kept").count() == 3
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("typo", "n_wrods")


def test_filtering_is_single_pass_without_shuffle_or_python_udfs(spark):
    documents_df = spark.read.parquet(f"{sample_folder('sf0.001')}/documents.parquet")
    plan = get_physical_plan(apply_rules(documents_df).where("kept"))
    assert plan.count("regexp_extract_all(coalesce(text") == 2 and not re.search(
        "Exchange|Python", plan
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(frame(spark, [])).collect() == []
