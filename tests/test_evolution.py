"""Schema evolution tests. All DDL statements and messages are synthetic; some are deliberately malformed."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from parcelhouse.plans.profiles import profile_columns
from parcelhouse.sources.alterations import (
    Alteration,
    UnsupportedStatementError,
    parse_alterations,
)
from parcelhouse.sources.feeds import CHANGE_ORDER
from parcelhouse.sources.registry import TABLES, get_feed_only_columns, schema_of
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.sources.streams import MESSAGE_SCHEMA
from parcelhouse.storage.mirror import CHANGE_OP, Mirror
from parcelhouse.streaming.evolution import EvolvingMirror, build_evolved_mirror
from tests.support import (
    assert_rows,
    make_crm_message,
    make_freight_message,
    make_message_df,
    sample_folder,
)


def make_alter_message(event_time, clauses):
    return make_crm_message(
        "crm_customer",
        "ALTER",
        event_time,
        None,
        isDdl=True,
        sql=f"ALTER TABLE crm_customer {clauses}",
    )


def make_customer_insert(event_time, **fields):
    return make_crm_message(
        "crm_customer", "INSERT", event_time, [{"id": str(event_time), **fields}]
    )


@pytest.fixture
def mirror_after(spark, tmp_path):
    def apply_batches(*batches, table="tbl_customer"):
        mirror = EvolvingMirror(spark, str(tmp_path), [table])
        for batch_index, messages in enumerate(batches):
            mirror.apply(make_message_df(spark, messages, first=10 * batch_index))
        return mirror.stored[table].read(), mirror.quarantine

    return apply_batches


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        (
            "ALTER TABLE t ADD COLUMN note varchar(20) COMMENT 'new, drop mobile'",
            [("add", "note", "note", "string")],
        ),
        (
            "alter table `a`.`t` add `k``ey` INT not null default -1;",
            [("add", "k`ey", "k`ey", "int", "-1")],
        ),
        (
            "ALTER TABLE t ADD a text DEFAULT 'it''s, \\'ok\\'' FIRST",
            [("add", "a", "a", "string", "it's, 'ok'")],
        ),
        (
            "ALTER TABLE t ADD (a int, b decimal(9,2))",
            [("add", "a", "a", "int"), ("add", "b", "b", "double")],
        ),
        (
            "/* drop a, */ ALTER TABLE t\nCHANGE a b int, -- drop c\nADD KEY i (a, b)",
            [("change", "a", "b", "int")],
        ),
        (
            "ALTER TABLE t DROP `index`, DROP INDEX i, ENGINE=InnoDB",
            [("drop", "index", "index")],
        ),
        (
            "ALTER TABLE t RENAME COLUMN a TO 备注, RENAME TO u",
            [("change", "a", "备注")],
        ),
        ("CREATE UNIQUE INDEX i ON t (a)", []),
    ],
)
def test_parses_ddl_with_quotes_comments_and_column_lists(statement, expected):
    assert parse_alterations(statement) == [Alteration(*fields) for fields in expected]


@pytest.mark.parametrize(
    ("statement", "reason"),
    [
        ("TRUNCATE TABLE t", "unknown_statement"),
        ("ALTER TABLE t ADD a text COMMENT 'cut off, drop b", "unreadable_clause"),
        ("ALTER TABLE t DROP a, SHUFFLE b", "unreadable_clause"),
        ("ALTER TABLE t ADD a", "unreadable_clause"),
        ("ALTER TABLE t ADD a int DEFAULT 3000000000", "unusable_default"),
        ("ALTER TABLE t ADD a datetime DEFAULT CURRENT_TIMESTAMP", "unusable_default"),
    ],
)
def test_unsupported_ddl_rejects_entire_statement(statement, reason):
    with pytest.raises(UnsupportedStatementError, match=reason):
        parse_alterations(statement)


def test_evolution_preserves_columns_backfills_defaults_and_quarantines_invalid_ddl(
    mirror_after,
):
    ddl_messages = [
        make_alter_message(
            2, "ADD COLUMN note varchar(20) COMMENT 'new, drop mobile later'"
        ),
        make_alter_message(3, "ADD COLUMN vip int NOT NULL DEFAULT 1"),
        make_alter_message(4, "MODIFY id int, DROP name"),
        make_alter_message(5, "ADD COLUMN (a int, b int)"),
    ]
    result_df, quarantine = mirror_after(
        [make_customer_insert(1, name="A", mobile="100")],
        [*ddl_messages, make_customer_insert(6, vip=None, b="2")],
        [make_customer_insert(0), ddl_messages[1]],
    )
    expected = [
        (0, None, None, None, 1, None, None),
        (1, "A", "100", None, 1, None, None),
        (6, *[None] * 5, 2),
    ]
    assert_rows(
        result_df.select("id", "name", "mobile", "note", "vip", "a", "b"), expected
    )
    assert_rows(quarantine.read(), [(12, "crm", "alters_key", ddl_messages[2][1])])


@pytest.mark.parametrize(
    "order", [[0, 1, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1, 0], [0, 5, 2, 6, 4, 3, 1]]
)
def test_evolution_is_independent_of_arrival_order(mirror_after, order):
    messages = [
        make_customer_insert(1, tel="old", email="a"),
        make_alter_message(2, "ADD tier int DEFAULT 7, DROP tel"),
        make_customer_insert(3, tier="8", email="b"),
        make_alter_message(4, "CHANGE tier grade bigint, RENAME COLUMN email TO mail"),
        make_customer_insert(5, grade="9", mail="c"),
        make_alter_message(6, "ADD tel varchar(9) DEFAULT 'none'"),
        make_customer_insert(7, grade=None, mail="d", tel="new"),
    ]
    result_df, _ = mirror_after(*[[messages[index]] for index in order])
    assert (
        not {"tier", "email"} & set(result_df.columns)
        and dict(result_df.dtypes)["grade"] == "bigint"
    )
    expected = [
        (1, 7, "a", "none"),
        (3, 8, "b", "none"),
        (5, 9, "c", "none"),
        (7, None, "d", "new"),
    ]
    assert_rows(result_df.select("id", "grade", "mail", "tel"), expected)


def test_quarantines_unsupported_fields_without_stopping_stream(mirror_after):
    def make_dot_insert(dot_id, **fields):
        return make_freight_message(
            "tbl_dot", "I", 1, {"id": dot_id, "dot_name": "kept", **fields}
        )

    wide_message = make_dot_insert(
        1, **{f"field_{index}": index for index in range(1001)}
    )
    edge_cases = [
        wide_message,
        make_dot_insert(2, **{"门牌 no.": "5"}),
        make_dot_insert(3, op="x"),
        make_dot_insert(4, DOT_NAME="y"),
    ]
    result_df, quarantine = mirror_after(
        edge_cases, [make_dot_insert(5, image="z")], table="tbl_dot"
    )
    assert len(result_df.columns) == len(schema_of("tbl_dot")) + 4
    expected = [
        (1, None, None),
        (2, "5", None),
        (3, None, None),
        (4, None, None),
        (5, None, "z"),
    ]
    assert_rows(
        result_df.where("dot_name = 'kept'").select("id", "`门牌 no.`", "image"),
        expected,
    )
    expected_reasons = [
        (0, "too_many_fields"),
        (2, "unusable_field"),
        (3, "unusable_field"),
    ]
    assert_rows(quarantine.read().select("msg_id", "reason"), expected_reasons)


def test_sample_migration_converges_to_latest_source_schema_in_any_order(
    spark, tmp_path
):
    folder = sample_folder("sf0.01")
    streamed_mirror = build_evolved_mirror(spark, folder, "migration_messages")
    messages = pq.read_table(f"{folder}/migration_messages.parquet").to_pylist()
    payloads = [row["value"] or "" for row in messages if row["topic"] == "crm"]
    envelopes = [json.loads(payload) for payload in payloads if payload.endswith('"}')]
    latest_message = max(
        (message for message in envelopes if message["data"]),
        key=lambda message: message["es"],
    )
    streamed_df = streamed_mirror.source_rows("tbl_customer")
    assert set(streamed_df.columns) == set(latest_message["mysqlType"]) - {"is_own_reg"}
    assert streamed_mirror.quarantine.read().where("reason = 'alters_key'").count() == 1

    random.Random(1).shuffle(messages)
    shuffled_mirror = EvolvingMirror(spark, str(tmp_path), ["tbl_customer"])
    shuffled_mirror.seed(Snapshot(spark, folder))
    for batch_index in range(3):
        shuffled_mirror.apply(
            spark.createDataFrame(messages[batch_index::3], MESSAGE_SCHEMA)
        )
    assert set(shuffled_mirror.source_rows("tbl_customer").dtypes) == set(
        streamed_df.dtypes
    )
    assert_rows(
        shuffled_mirror.source_rows("tbl_customer").select(streamed_df.columns),
        streamed_df.collect(),
    )


def test_mirror_stores_feed_only_columns_even_if_created_without_them(spark, tmp_path):
    feed_only_columns = {
        table: get_feed_only_columns(table)
        for table in TABLES
        if get_feed_only_columns(table)
    }
    assert {table: len(columns) for table, columns in feed_only_columns.items()} == {
        "tbl_areas": 4,
        "tbl_courier": 5,
        "tbl_push_warehouse": 13,
    }
    mirror = Mirror(spark, str(tmp_path), list(feed_only_columns))
    mirror.stored["tbl_areas"].create(
        StructType([*schema_of("tbl_areas"), CHANGE_ORDER, CHANGE_OP])
    )
    images = {
        table: {"id": 1, **{column.name: "07" for column in columns}}
        for table, columns in feed_only_columns.items()
    }
    mirror.apply(
        make_message_df(
            spark,
            [
                make_freight_message(table, "I", 1, image)
                for table, image in images.items()
            ],
        )
    )
    for table, columns in feed_only_columns.items():
        stored_row = mirror.source_rows(table).first()
        for name in StructType(columns).names:
            assert stored_row[name] == (
                7 if name.endswith("_id") and name != "work_time_id" else "07"
            )
        assert mirror.table(table).columns == schema_of(table).names


def test_profile_has_exact_counts_and_includes_empty_columns(spark):
    data = [
        (2**60, "", 0.5),
        (2**60 + 1, "a", None),
        (None, "A", 0.5),
        (None, "a", -2.0),
    ]
    data = spark.createDataFrame(data, "id long, name string, weight double")
    assert_rows(
        profile_columns({"full": data, "empty": data.select("name").limit(0)}),
        [
            ("full", "id", "bigint", 4, 2, 2, 2.0**60, 2.0**60, None, None),
            ("full", "name", "string", 4, 4, 3, None, None, "", "a"),
            ("full", "weight", "double", 4, 3, 2, -2.0, 0.5, None, None),
            ("empty", "name", "string", 0, 0, 0, None, None, None, None),
        ],
    )
