from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from parcelhouse.sources.streams import watch_texts
from parcelhouse.storage.analytics_store import AnalyticsMirror, AnalyticsStore
from parcelhouse.streaming.runner import TRIGGER_AVAILABLE_NOW
from parcelhouse.streaming.totals import count_words
from tests.support import (
    assert_rows,
    failing_publish,
    make_freight_message,
    make_message_df,
)


@pytest.fixture
def store(spark, tmp_path):
    return AnalyticsStore(spark, str(tmp_path / "store"))


def test_round_trip_preserves_values_and_types(spark, store):
    expected_by_input = {
        None: None,
        "": "",
        "NULL": "NULL",
        " \t'a' \"b\" \\\n　c\x01": "'a' \"b\" \\\n　c",
    }
    other_values = (
        True,
        0.1,
        Decimal("1.10"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
    )
    schema = "id long, text string, ok boolean, kg double, price decimal(5,2), day date, at timestamp_ntz, op string"
    input_df = spark.createDataFrame(
        [
            (row_id, text, *other_values, "insert")
            for row_id, text in enumerate(expected_by_input)
        ],
        schema,
    )
    store.write(input_df, table="things", auto_create=True)
    assert store.read("things").dtypes == [
        *input_df.drop("op").dtypes,
        ("sign", "int"),
        ("version", "int"),
    ]
    assert_rows(
        store.read("things"),
        [
            (row_id, text, *other_values, 1, 1)
            for row_id, text in enumerate(expected_by_input.values())
        ],
    )


def test_applies_changes_with_custom_key_op_and_order_columns(spark, store):
    def write_changes(*rows, **options):
        changes_df = spark.createDataFrame(
            [(*row, seq) for seq, row in enumerate(rows)],
            "category string, n int, kind string, at int",
        )
        store.write(
            changes_df,
            table="counts",
            key="category",
            op_column="kind",
            order_column="at",
            **options
        )

    write_changes(("a", 1, "insert"), ("b", 2, "insert"), auto_create=True)
    write_changes(
        ("a", 9, "update"), ("b", 0, "delete"), ("b", 8, "update"), ("c", 7, "update")
    )
    assert_rows(store.read("counts"), [("a", 9, 1, 1)])


@pytest.mark.parametrize(
    ("columns", "options", "error"),
    [
        (["id"], {"mode": "overwrite"}, "only appends"),
        (["id", "array(id) AS ids"], {}, "cannot hold ids"),
        (["id"], {"auto_create": False}, "no table"),
        (["id"], {"key": "number"}, "key columns"),
        (["nullif(id, 1) AS id"], {}, "null key"),
        (["id % 2 AS id"], {}, "more than once"),
    ],
)
def test_rejected_writes_persist_nothing(spark, store, columns, options, error):
    input_df = spark.range(3).selectExpr(*columns, "'insert' AS op")
    with pytest.raises((ValueError, FileNotFoundError), match=error):
        store.write(input_df, **{"table": "things", "auto_create": True, **options})
    with pytest.raises(FileNotFoundError):
        store.read("things")


def test_streaming_aggregates_are_written_exactly_once_across_restart(
    spark, store, tmp_path
):
    source_dir = tmp_path / "texts"
    source_dir.mkdir()

    def ingest_file(file_name, text):
        (source_dir / file_name).write_text(text)
        counts_df = count_words(watch_texts(spark, str(source_dir))).withColumn(
            "op", lit("insert")
        )
        options = {"table": "words", "key": "word", "auto_create": True}
        store.write_stream(
            counts_df, str(tmp_path / "progress"), TRIGGER_AVAILABLE_NOW, **options
        ).awaitTermination()

    with failing_publish("words", after=True), pytest.raises(StreamingQueryException):
        ingest_file("1", "a b a")
    ingest_file("2", "a")
    assert_rows(store.read("words").select("word", "total"), [("a", 3), ("b", 1)])


def test_out_of_order_update_is_deferred_until_insert_arrives(spark, store):
    mirror = AnalyticsMirror(spark, store.folder, ["tbl_dot"])
    mirror.apply(
        make_message_df(
            spark,
            [make_freight_message("tbl_dot", "U", 2, {"id": 1, "remark": " newer "})],
        )
    )
    assert store.read("tbl_dot").isEmpty()
    mirror.apply(
        make_message_df(
            spark,
            [make_freight_message("tbl_dot", "I", 1, {"id": 1, "remark": "older"})],
            first=2,
        )
    )
    assert_rows(store.read("tbl_dot").select("id", "remark"), [(1, "newer")])
