"""Tests for skewed corpora where one ID or duplicate row makes up a third of all rows. All texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from parcelhouse.llm.decontamination import decontaminate
from parcelhouse.llm.jaccard import near_duplicate_classes, remove_near_duplicates
from parcelhouse.llm.packing import pack_documents
from parcelhouse.llm.repeats import remove_repeats
from parcelhouse.llm.sharding import assign_shards
from parcelhouse.llm.shingles import build_ordered_sets
from parcelhouse.llm.ties import with_unique_key, with_tiebreak
from parcelhouse.llm.token_shards import write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    frame,
    generate_prose,
)
from tests.support import get_physical_plan, settings

HOT_ID, COPIES = 1000, 200
ROWS = [
    *((doc_id, generate_prose(doc_id, 30)) for doc_id in range(2 * COPIES)),
    *[(HOT_ID, generate_prose(HOT_ID, 30))] * COPIES,
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def shuffled_joins(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing to simulate the plan for a large corpus."""
    monkeypatch.setattr("parcelhouse.llm.runtime.MOST_BROADCAST_ROWS", 0)
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def collect_and_assert_no_skew(df):
    """Collect the rows, asserting that every partition holds less than a quarter of them."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    assert_extra_columns_preserved(rows)
    return rows


def test_tiebreak_preserves_rows_and_makes_keys_unique_regardless_of_partitioning(
    spark,
):
    rows = [
        *ROWS,
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
        *((-n, "again") for n in range(2, 11) for _ in range(n)),
    ]
    actual, repartitioned = (
        with_tiebreak(frame(spark, rows, partitions), "doc_id").collect()
        for partitions in (1, 5)
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.tiebreak) for row in actual}) == len(rows)
    assert {row.doc_id for row in actual if row.tiebreak is None} == set(
        range(2 * COPIES)
    )
    assert set(actual) == set(repartitioned)
    assert_extra_columns_preserved(actual)


def test_nearly_identical_rows_are_not_treated_as_duplicates(spark):
    input_df = spark.range(16).selectExpr(
        "1 AS doc_id",
        "timestamp_micros(id % 2) AS seen",
        "TIMESTAMP_NTZ '2024-01-01' + (id div 2 % 2) * INTERVAL 1 MICROSECOND AS stamped",
        "map('a', id div 4 % 2) AS tags",
        "IF(id < 8, NULL, 'null') AS note",
    )
    result_df = with_tiebreak(input_df, "doc_id").drop("tiebreak")
    assert sorted(map(str, result_df.collect())) == sorted(map(str, input_df.collect()))


def test_unique_keys_and_empty_input_avoid_shuffle(spark):
    for count in (0, 100):
        result_df = with_tiebreak(spark.range(count), "id")
        assert (
            "Exchange" not in get_physical_plan(result_df)
            and result_df.count() == count
        )


def test_null_ids_are_distributed_deterministically_across_all_shards(spark):
    input_df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "string(id % 450) AS text", "1 AS source"
    )
    actual = assign_shards(input_df, 6).collect()
    assert set(actual) == set(
        assign_shards(input_df.repartition(5, "text"), 6).collect()
    )
    assert sorted(row[3:] for row in actual) == [
        (shard, slot) for shard in range(6) for slot in range(100)
    ]
    null_ids_per_shard = Counter(row.shard for row in actual if row.doc_id is None)
    assert len(null_ids_per_shard) == 6 and max(null_ids_per_shard.values()) < 50


def test_packing_distributes_duplicate_rows_across_groups(spark):
    pieces = (
        pack_documents(frame(spark, ROWS), 1024, 2, group_bytes=20_000)
        .where(f"doc_id = {HOT_ID}")
        .collect()
    )
    pieces_per_group = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert (
        pieces_per_group.total() == COPIES
        and max(pieces_per_group.values()) < COPIES / 3
    )


def test_duplicate_rows_are_shingled_across_partitions_and_form_one_class(spark):
    with settings(spark, NO_COALESCE_CONF):
        shingle_sets_df = build_ordered_sets(
            with_unique_key(frame(spark, ROWS)), 5, 80, block_bytes=20_000
        )
        shingle_sets_df = shingle_sets_df.withColumn("task", spark_partition_id())
        rows_per_partition = Counter(
            row.task for row in shingle_sets_df.collect() if row.key.doc_id == HOT_ID
        )
    assert (
        rows_per_partition.total() == COPIES
        and max(rows_per_partition.values()) < COPIES / 3
    )
    classes = near_duplicate_classes(frame(spark, ROWS), block_bytes=20_000).collect()
    expected = [
        (doc_id, 26, doc_id, COPIES if doc_id == HOT_ID else 1) for doc_id, _ in ROWS
    ]
    assert sorted(map(tuple, classes)) == expected


def test_remove_repeats_clears_duplicate_text_without_skew(spark, shuffled_joins):
    actual = collect_and_assert_no_skew(remove_repeats(frame(spark, ROWS), 40))
    expected = [(doc_id, "" if doc_id == HOT_ID else text) for doc_id, text in ROWS]
    assert sorted((row.doc_id, row.kept_text) for row in actual) == expected


def test_decontaminate_merges_duplicate_row_hits_across_blocks_without_skew(
    spark, shuffled_joins
):
    words = generate_prose(HOT_ID, 30).split()
    items_df = spark.createDataFrame(
        [("a", " ".join(words[:10])), ("b", " ".join(words[20:]))], ["item_id", "text"]
    )
    actual = collect_and_assert_no_skew(
        decontaminate(frame(spark, ROWS), items_df, block_bytes=20)
    )
    expected = [
        (doc_id, 20, ["a", "b"]) if doc_id == HOT_ID else (doc_id, 0, [])
        for doc_id, _ in ROWS
    ]
    assert sorted((row.doc_id, row.n_hit, row.item_ids) for row in actual) == expected


def test_deduplication_keeps_same_row_per_id_regardless_of_input_order(
    spark, shuffled_joins
):
    rows = [(*row, f"source {index}") for index, row in enumerate(ROWS)]
    input_dfs = (
        spark.createDataFrame(ordered_rows, ["doc_id", "text", "source"])
        for ordered_rows in (rows, rows[::-1])
    )
    deduped, deduped_from_reversed = (
        sorted(remove_near_duplicates(df).collect()) for df in input_dfs
    )
    assert deduped == deduped_from_reversed and [row[:2] for row in deduped] == sorted(
        set(ROWS)
    )


def test_duplicate_rows_are_distributed_across_token_stream(spark, tmp_path):
    eos_id = 50256
    rows = [(doc_id, None if doc_id == HOT_ID else text) for doc_id, text in ROWS]
    shards = write_token_shards(
        frame(spark, rows), str(tmp_path / "shards"), eos_id, sequence_length=1 << 17
    )
    [(_, [ids])] = shards.read()
    is_empty = np.diff(np.flatnonzero(ids[: shards.tokens] == eos_id), prepend=-1) == 1
    assert is_empty.sum() == COPIES and all(
        chunk.any() for chunk in np.split(is_empty, 10)
    )
