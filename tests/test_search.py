import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from parcelhouse.operators.finding import find_by_example, ranked_search, top_terms
from parcelhouse.plans import search
from parcelhouse.sources.feeds_sql import table_changes_sql
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.search_index import DOCUMENT_NUMBER_COLUMNS, SearchIndexes
from tests.support import (
    assert_rows,
    make_freight_message,
    make_message_df,
    get_physical_plan,
    run_sql,
    sample_folder,
)


def test_find_by_example_ignores_unset_fields(spark):
    df = spark.createDataFrame(
        [(1, 0, "a"), (2, 5, "a"), (3, None, "A")], "id int, size int, name string"
    )
    assert_rows(
        find_by_example(df, {"id": -1, "size": 0, "name": "a"}).select("id"),
        [(1,), (2,)],
    )
    assert_rows(
        find_by_example(df, {"id": None, "size": 5, "name": ""}).select("id"), [(2,)]
    )
    assert find_by_example(df, {}, limit=2).count() == 2


def test_top_terms_break_ties_by_code_point_and_apply_limit_before_shuffle(spark):
    df = spark.createDataFrame(
        [(name,) for name in ["📦", "￮", "", "b", "b", None, None, None]], "name string"
    )
    result_df = top_terms(df, ["name"], size=3)
    assert_rows(
        result_df,
        [("name", "b", 2, 1, 8), ("name", "", 1, 2, 8), ("name", "￮", 1, 3, 8)],
    )
    assert "row_number(), 3, Partial" in get_physical_plan(result_df)


def test_search_matches_whole_terms_case_insensitively_and_at_end_of_long_text(spark):
    texts = [
        (1, "North GATE", "放在门卫处"),
        (2, "gateway", None),
        (3, None, "x " * 5000 + "gate"),
        (4, None, None),
    ]
    hits_df = ranked_search(
        spark.createDataFrame(texts, "id long, addr string, remark string"),
        ["addr", "remark"],
        "gate, 门卫!",
    )
    assert_rows(
        hits_df.drop("score"),
        [
            (1, 1, "North <em>GATE</em> … 放在<em>门卫</em>处", 2),
            (2, 3, "x " * 10 + "<em>gate</em>", 2),
        ],
    )


def test_search_rejects_query_without_terms_and_returns_no_hits_for_empty_input(spark):
    empty_df = spark.createDataFrame([], "id long, remark string")
    assert ranked_search(empty_df, ["remark"], "gate").isEmpty()
    with pytest.raises(ValueError, match="nothing to search"):
        ranked_search(empty_df, ["remark"], " ?! ")


def test_ranking_matches_reference_bm25(spark):
    def tokenize(text):
        return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())

    folder = sample_folder("sf0.01")
    query = "Zémira plaza 门卫"
    waybills = pq.read_table(f"{folder}/tbl_waybill.parquet").to_pylist()
    documents = {
        row["id"]: tokenize(
            " ".join(row[field] or "" for field in search.SEARCHED_FIELDS)
        )
        for row in waybills
    }
    mean_length = sum(map(len, documents.values())) / len(documents)
    scores = {}
    for term in tokenize(query):
        matching_docs = {
            doc_id: tokens for doc_id, tokens in documents.items() if term in tokens
        }
        idf = math.log(
            1 + (len(documents) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for doc_id, tokens in matching_docs.items():
            term_freq = tokens.count(term)
            scores[doc_id] = scores.get(doc_id, 0) + idf * 2.2 * term_freq / (
                term_freq + 0.3 + 0.9 * len(tokens) / mean_length
            )
    top_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:15]
    hits_df = search.waybill_ranked_search(spark, folder, query, size=15)
    assert_rows(
        hits_df.drop("highlight"),
        [
            (rank, doc_id, scores[doc_id], len(scores))
            for rank, doc_id in enumerate(top_ids, 1)
        ],
    )


def test_documents_contain_exactly_the_non_null_columns_of_non_deleted_rows(
    spark, dirty_folder
):
    expected = {}
    for table in DOCUMENT_NUMBER_COLUMNS:
        deleted_ids_sql = (
            f"SELECT id FROM {table_changes_sql(table)} WHERE is_last AND op = 'delete'"
        )
        active_rows = run_sql(
            dirty_folder, f"SELECT * FROM {table} WHERE id NOT IN ({deleted_ids_sql})"
        )
        for values in active_rows.fetchall():
            expected[table, values[0]] = {
                name: value
                for name, value in zip(active_rows.columns, values)
                if value is not None
            }
    indexed_rows = search.search_index_bulk_load(spark, dirty_folder).collect()
    assert {
        (row.index_name, row.id): json.loads(row.document) for row in indexed_rows
    } == expected
    assert [row.field_count for row in indexed_rows] == [
        len(expected[row.index_name, row.id]) for row in indexed_rows
    ]
    assert len(indexed_rows) == len(expected)


def test_reload_replaces_documents_and_index_can_be_dropped(
    spark, tmp_path, dirty_folder
):
    indexes = SearchIndexes(spark, str(tmp_path))
    bills_df = Snapshot(spark, dirty_folder).table("tbl_express_bill")
    indexes.load("tbl_express_bill", bills_df)
    assert indexes.remove("tbl_express_bill", spark.range(2)) == 2
    indexes.load("tbl_express_bill", bills_df.fillna("filled"))
    assert_rows(indexes.table("tbl_express_bill"), bills_df.fillna("filled").collect())
    indexes.drop("tbl_express_bill")
    with pytest.raises(FileNotFoundError):
        indexes.documents("tbl_express_bill")


def test_highlight_includes_all_matches_unless_fragments_are_limited(spark):
    df = spark.createDataFrame(
        [(1, ("gate " + "x " * 50) * 9 + "gate " * 9)], "id long, remark string"
    )
    assert (
        ranked_search(df, ["remark"], "gate").first().highlight.count("<em>gate</em>")
        == 18
    )
    assert (
        ranked_search(df, ["remark"], "gate", fragments=2)
        .first()
        .highlight.count("<em>")
        == 2
    )


def make_waybill_message(op, commit_second, waybill_id, **fields):
    return make_freight_message(
        "tbl_waybill", op, commit_second, {"id": waybill_id, **fields}
    )


def test_index_search_returns_hits_facets_and_total_for_latest_documents(
    spark, tmp_path
):
    indexes = SearchIndexes(spark, str(tmp_path))
    first_batch = [
        make_waybill_message("I", 1, 1, remark="gate", pkg_number="gone"),
        make_waybill_message("I", 1, 2, remark="gate", pkg_number="b"),
    ]
    second_batch = [
        make_waybill_message("U", 2, 1, remark="door", pkg_number="b"),
        first_batch[1],
        make_waybill_message("I", 1, 5, remark="gate"),
    ]
    second_batch += [
        make_waybill_message("D", 1, 3, remark="Gate", pkg_number="B"),
        make_waybill_message("I", 1, 4, remark="a gate", pkg_number="b"),
    ]
    for batch_index, messages in enumerate([first_batch, second_batch]):
        indexes.apply(make_message_df(spark, messages, 10 * batch_index))
    result_df = indexes.search("tbl_waybill", ["remark"], "gate", ["pkg_number"])
    short_doc_score, long_doc_score = (
        math.log(1 + 1.5 / 4.5) * 2.2 / (1.3 + 0.9 * doc_length / 1.2)
        for doc_length in (1, 2)
    )
    expected = [
        ("hits", rank, *hit, None, None)
        for rank, hit in enumerate(
            [(2, short_doc_score), (3, short_doc_score), (5, short_doc_score)], 1
        )
    ]
    expected += [
        ("pkg_number", 1, None, None, "b", 2),
        ("pkg_number", 2, None, None, "B", 1),
    ]
    assert_rows(
        result_df,
        [
            *expected,
            ("hits", 4, 4, long_doc_score, None, None),
            ("total", 1, None, None, None, 4),
        ],
    )
    assert indexes.count("tbl_waybill", ["remark"], "door") == 1
    assert_rows(
        indexes.search("tbl_waybill", ["remark"], "roof", ["cid"]),
        [("total", 1, None, None, None, 0)],
    )


def test_patch_and_update_where_modify_documents_in_place_idempotently(spark, tmp_path):
    indexes = SearchIndexes(spark, str(tmp_path))
    indexes.apply(
        make_message_df(
            spark,
            [
                make_waybill_message("I", 5, waybill_id, cid=waybill_id, remark="old")
                for waybill_id in (1, 2, 3)
            ],
        )
    )
    patch_df = spark.createDataFrame(
        [(1, 7, 10), (2, None, None), (9, 7, 90)], "id long, dock long, cid long"
    )
    for _ in range(2):
        assert indexes.patch("tbl_waybill", patch_df) == (2, 1)
        assert (
            indexes.update_where(
                "tbl_waybill", col("dock") == 7, {"remark": "hurry", "eid": 4}
            )
            == 1
        )
    indexes.apply(
        make_message_df(
            spark,
            [
                make_waybill_message("U", 4, 1, remark="too late"),
                make_waybill_message("U", 6, 3, remark="new"),
            ],
            10,
        )
    )
    stored_df = (
        indexes.stored["tbl_waybill"]
        .read()
        .select("id", "cid", "dock", "eid", "remark")
    )
    assert_rows(
        stored_df,
        [
            (1, 10, 7, 4, "hurry"),
            (2, None, None, None, "old"),
            (3, None, None, None, "new"),
        ],
    )
    with pytest.raises(ValueError, match="key"):
        indexes.update_where("tbl_waybill", lit(True), {"id": 1})
