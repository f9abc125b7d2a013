"""Corpus pipeline tests. The injected documents and benchmark items are synthetic."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from parcelhouse.llm.tokenizing import tokenizer_file
from parcelhouse.workspace import shared_root
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
)
from tests.support import sample_folder


def write_folder(spark, folder, rows, benchmark_items):
    documents_df = frame(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "1 AS kept", "2 AS spans"
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    frame(spark, benchmark_items).withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = generate_prose(100, 51)
    benchmark_text = generate_prose(101, 15)
    expected = {doc_id: generate_prose(doc_id, 200) for doc_id in (20, 21, 22)} | {
        None: generate_prose(23, 60),
        24: generate_prose(24, 30_000),
    }
    expected |= {30: expected[20], 31: expected[21] + " more", 42: "(" + passage}
    expected |= {
        40: f"{generate_prose(40, 99)}({passage})",
        41: f"[{passage}]{generate_prose(41, 99)}",
        50: f"{generate_prose(50, 80)} {benchmark_text}.",
    }
    rows = [*enumerate(EDGE_CASE_TEXTS), *expected.items(), (22, expected[22])]
    documents_df = write_folder(spark, tmp_path, rows, [(1, benchmark_text), (2, None)])
    expected_changes = [
        {},
        {30: None, 31: None},
        {40: f"{generate_prose(40, 99)})", 41: f"[]{generate_prose(41, 99)}", 42: None},
    ]
    expected_changes.append({50: f"{generate_prose(50, 80)} ."})

    for (name, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        stage(spark, documents_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_dtypes = documents_df.dtypes
        documents_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text for doc_id, text in (expected | stage_changes).items() if text
        }
        actual = documents_df.collect()
        assert (
            documents_df.dtypes == input_dtypes
            and {row.doc_id: row.text for row in actual} == expected
        )
        assert len(actual) == len(expected) + (name == "quality_rules")
        assert all(
            (row.n_chars, row.kept, row.spans) == (len(row.text), 1, 2)
            for row in actual
        )
        assert_extra_columns_preserved(actual)

    token_ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.STAGES[-1][1](spark, documents_df, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_retains_most_sample_documents_and_deletes_intermediate_output(spark):
    root = Path(urlsplit(shared_root(spark)).path)
    existing_paths = set(root.rglob("*"))
    chunks_df = corpus_pipeline.run(spark, sample_folder("sf0.001"))
    assert 120 < chunks_df.select("doc_id").distinct().count() < 200
    assert [
        name
        for name, _ in corpus_pipeline.STAGES
        if set(root.rglob(f"{name}-*")) - existing_paths
    ] == ["best_fit_packing"]


def test_empty_input_produces_no_chunks(spark, tmp_path):
    write_folder(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
