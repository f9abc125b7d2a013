"""CDC feed tests. All messages are synthetic; some are deliberately malformed."""

import logging
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import udf

from parcelhouse.plans import change_logs, table_changes
from parcelhouse.sources import feeds
from parcelhouse.sources.registry import (
    CRM,
    FREIGHT,
    TABLES,
    TABLES_BY_TOPIC,
    schema_of,
)
from parcelhouse.sources.streams import kafka_records_to_messages
from parcelhouse.storage.analytics_store import AnalyticsMirror
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.table import Table
from tests.support import (
    assert_rows,
    make_crm_message,
    make_freight_message,
    make_message_df,
    get_physical_plan,
)


def test_registry_covers_both_source_systems_with_unique_columns():
    assert (len(TABLES_BY_TOPIC[FREIGHT]), len(TABLES_BY_TOPIC[CRM])) == (48, 3)
    for table in TABLES:
        columns = schema_of(table).names
        assert columns[0] == "id" and len(set(columns)) == len(columns)
    with pytest.raises(ValueError):
        schema_of("tbl_unheard_of")


def test_messages_are_parsed_or_rejected_with_first_validation_error(spark):
    valid_message = make_freight_message("tbl_dot", "I", 1, {"id": "5"})
    cases = [
        (valid_message, None),
        (
            make_freight_message(
                "tbl_dot", "D", 1, None, {"id": 5}, table="A.B.tbl_dot"
            ),
            None,
        ),
        (
            make_crm_message(
                "crm_customer", "INSERT", 1, [{"id": None}, 7, {"id": "8"}]
            ),
            None,
        ),
        (("audit", None), "unknown_topic"),
        (("freight", None), "blank"),
        (("crm", " \t\x01"), "blank"),
        (("freight", valid_message[1][:-1]), "malformed"),
        (("freight", valid_message[1] + valid_message[1]), "malformed"),
        (("crm", "[]"), "malformed"),
        (("freight", "{}"), "unknown_table"),
        (make_freight_message("tbl_customer", "I", 1, {"id": 5}), "unknown_table"),
        (
            make_freight_message("tbl_dot", "I", 1, {"id": 5}, table="freight.tbl_dot"),
            "unknown_table",
        ),
        (make_freight_message("tbl_dot", "I", 1), "no_image"),
        (make_crm_message("crm_customer", "INSERT", 1, []), "no_image"),
        (make_freight_message("tbl_dot", "U", 1, {"id": 1.5}, {"id": 5}), "no_id"),
        (make_freight_message("tbl_dot", "U", 1, "gone", {"id": 5}), "no_id"),
        (make_crm_message("crm_customer", "INSERT", 1, [{"id": "x"}, None]), "no_id"),
    ]
    messages_df = make_message_df(spark, [message for message, _ in cases])
    for fields in (None, []):
        parsed_df = feeds.parse_messages(messages_df, fields=fields)
        assert_rows(
            parsed_df.select("msg_id", "reason"),
            enumerate([reason for _, reason in cases], 1),
        )


def test_parses_full_envelopes(spark):
    update = make_crm_message(
        "crm_customer",
        "UPDATE",
        5,
        [{"id": 1}],
        [{"tel": None}],
        isDdl=False,
        sqlType={"id": -5},
    )
    messages_df = make_message_df(
        spark,
        [
            update,
            ("crm", "{"),
            make_freight_message("tbl_dot", "D", 1, None, {"id": 5}),
        ],
    )
    envelopes_df = (
        feeds.parse_envelopes(messages_df, CRM)
        .select("envelope.*")
        .select("table", "es", "isDdl", "data", "old", "sqlType")
    )
    assert_rows(
        envelopes_df,
        [("crm_customer", 5, False, [{"id": "1"}], [{"tel": None}], {"id": "-5"})],
    )
    envelopes_df = (
        feeds.parse_envelopes(messages_df, FREIGHT)
        .select("envelope.*")
        .select("table", "before", "after")
    )
    assert_rows(envelopes_df, [("FREIGHT.tbl_dot", {"id": "5"}, None)])


def test_filtering_changes_does_not_reparse_messages(spark):
    changes_df = feeds.parse_table_changes(
        make_message_df(spark, [make_freight_message("tbl_dot", "I", 1, {"id": 5})]),
        "tbl_dot",
    )
    assert (
        get_physical_plan(changes_df.where("op = 'insert' AND id > 1")).count(
            "StructField(op_type,"
        )
        == 1
    )


def test_mirror_reads_each_message_once_regardless_of_topic(spark, tmp_path):
    # The malformed and misrouted messages are synthetic test data.
    dot_insert = make_freight_message(
        "tbl_dot", "I", 1, {"extra": "x", "remark": ' a"b ', "id": 5}
    )
    address_insert = make_crm_message(
        "crm_address",
        "INSERT",
        1,
        [{"id": "1", "remark": ""}, {"id": None}, {"id": "2"}],
    )
    duplicate_field_message = (
        FREIGHT,
        '{"table":"tbl_dot","after":{"id":6,"remark":null,"remark":"second"}}',
    )
    invalid_messages = [
        (FREIGHT, None),
        (CRM, "{"),
        (CRM, dot_insert[1]),
        (FREIGHT, address_insert[1]),
        ("other", dot_insert[1]),
        (None, address_insert[1]),
    ]
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda topic: read_count.add(1) or topic, "string"
    ).asNondeterministic()
    messages_df = make_message_df(
        spark,
        [
            dot_insert,
            dot_insert,
            address_insert,
            duplicate_field_message,
            *invalid_messages,
        ],
    ).withColumn("topic", count_reads_udf("topic"))
    mirror = AnalyticsMirror(spark, str(tmp_path), ["tbl_dot", "tbl_address"])
    mirror.apply(messages_df)
    mirror.apply(make_message_df(spark, []))

    expected = [
        ("tbl_dot", 5, 2, 'a"b'),
        ("tbl_dot", 6, 4, None),
        ("tbl_address", 1, 3, ""),
        ("tbl_address", 2, 3, None),
    ]
    assert_rows(mirror.overview({"remark": "string"}), expected)
    expected_reasons = "blank malformed unknown_table unknown_table unknown_topic unknown_topic".split()
    quarantined_df = mirror.quarantine.read().select("topic", "value", "reason")
    assert_rows(
        quarantined_df,
        [
            (*message, reason)
            for message, reason in zip(invalid_messages, expected_reasons)
        ],
    )
    assert read_count.value == 10


def test_mirror_prunes_row_images_to_schema_columns_as_strings(spark, tmp_path):
    captured_images = []

    class SpyMirror(Mirror):
        def prepare(self, messages_df, changes_by_table):
            captured_images.extend(
                row.image for row in changes_by_table["tbl_job"].collect()
            )

    job_insert = make_freight_message(
        "tbl_job", "I", 1, {"job_level": 3, "extra": "x", "id": 5}
    )
    SpyMirror(spark, str(tmp_path), ["tbl_job"]).apply(
        make_message_df(spark, [job_insert])
    )
    assert captured_images == [["5", None, "3", None, None, None]]


def test_change_log_sequences_by_commit_order_and_counts_unknown_operations(
    spark, caplog
):
    messages = [
        make_freight_message("tbl_dot", "U", 2, {"id": 1}),
        make_freight_message("tbl_dot", "d", 1, {"id": 1}),
        make_freight_message("tbl_dot", "DELETE", 2, {"id": 1}, pos=None),
        make_freight_message("tbl_dot", None, 9, {"id": 1}, op_ts=None),
        make_freight_message("tbl_dot", "U", 2, {"id": 1}),
    ]
    with caplog.at_level(logging.INFO, "parcelhouse"):
        change_log_df = change_logs.change_log(
            make_message_df(spark, messages), FREIGHT
        )
    expected = [
        (4, "insert", 1),
        (2, "insert", 2),
        (3, "delete", 3),
        (1, "update", 4),
        (5, "update", 5),
    ]
    assert_rows(change_log_df.select("change_order.msg_id", "op", "seq"), expected)
    assert "2 changes have an unknown operation code" in caplog.text


def test_invalid_value_nulls_only_its_own_column(spark):
    image = {
        "id": 1,
        "pw_bill": 12,
        "pw_dot_id": "n/a",
        "warehouse_id": "7",
        "colour": "red",
    }
    changes_df = change_logs.typed_changes(
        make_message_df(spark, [make_freight_message("tbl_pkg", "I", 1, image)]),
        "tbl_pkg",
    )
    assert_rows(changes_df, [(1, "insert", 1, "12", None, 7, None, None, None, 1)])


def test_changed_columns_compares_numbers_as_raw_strings(spark):
    topic, value = make_freight_message(
        "tbl_dot",
        "U",
        1,
        {"id": "5", "a": "1.50", "b": "<b>", "d": 1},
        {"id": 5, "a": "<b>", "b": 1.5, "c": "x"},
    )
    duplicate_messages = [(topic, value.replace('"<b>"', "1.50"))] * 2
    result_df = change_logs.changed_columns(
        make_message_df(spark, duplicate_messages)
    ).drop("table_name")
    assert_rows(result_df, [("b", 1, 1, 0, 0), ("c", 1, 1, 0, 1), ("d", 1, 1, 1, 0)])


def test_patch_sets_only_changed_columns_and_counts_unmatched_updates(spark, tmp_path):
    target_table = Table(spark, str(tmp_path))
    target_table.append(
        spark.createDataFrame(
            [{"id": 1, "name": "kept", "tel": "0", "type": 1}],
            schema_of("tbl_customer"),
        )
    )
    messages = [
        make_crm_message(
            "crm_customer",
            "UPDATE",
            2,
            [{"id": "1", "name": "other", "tel": None}],
            [{"tel": "1"}],
        ),
        make_crm_message(
            "crm_customer",
            "UPDATE",
            1,
            [{"id": "9"}, {"id": "1", "tel": "1", "type": "2"}],
            [{}, {"tel": "0", "type": None}],
        ),
        make_crm_message("crm_customer", "DELETE", 3, [{"id": "1"}]),
    ]
    assert (
        table_changes.patch_columns(
            target_table, make_message_df(spark, messages), "tbl_customer"
        )
        == 1
    )
    assert_rows(
        target_table.read().select("id", "name", "tel", "type"), [(1, "kept", None, 2)]
    )


def test_history_closes_version_on_delete_and_skips_noop_updates(spark):
    events = [
        ("UPDATE", "a"),
        ("UPDATE", None),
        ("DELETE", None),
        ("DELETE", None),
        ("UPDATE", None),
    ]
    messages = [
        make_crm_message("crm_customer", op, event_time, [{"id": "1", "name": name}])
        for event_time, (op, name) in enumerate(events, 1)
    ]
    changes_df = feeds.parse_table_changes(
        make_message_df(spark, messages[::-1]), "tbl_customer"
    )
    history_df = table_changes.build_version_history(
        spark.createDataFrame([(1, "a")], "id long, name string"), changes_df, ["name"]
    )
    assert_rows(
        history_df,
        [
            (1, 1, "a", None, 2, False),
            (1, 2, None, 2, 3, False),
            (1, 3, None, 5, None, True),
        ],
    )


def test_routes_every_registered_table_with_all_columns(spark, tmp_path):
    def make_insert(table):
        image = dict.fromkeys(schema_of(table).names, "3")
        return (
            make_crm_message(table, "INSERT", 1, [image])
            if table in TABLES_BY_TOPIC[CRM]
            else make_freight_message(table, "I", 1, image)
        )

    mirror = Mirror(spark, str(tmp_path))
    mirror.apply(make_message_df(spark, [make_insert(table) for table in TABLES]))
    for table in TABLES:
        expected = [
            "3" if field.dataType.simpleString() == "string" else 3
            for field in schema_of(table)
        ]
        assert [list(row) for row in mirror.table(table).collect()] == [expected]


def test_converts_kafka_records_to_messages_with_local_timestamps(spark):
    records_df = spark.sql(
        """SELECT 'crm' AS topic, col1 AS partition, col2 AS offset, timestamp_seconds(0) AS timestamp,
            binary('值') AS value
        FROM VALUES (0, 1L), (1, 1L), (0, 2L)"""
    )
    messages = kafka_records_to_messages(records_df).collect()
    assert messages[0].msg_id < messages[1].msg_id < messages[2].msg_id
    assert messages[0][1:] == ("crm", datetime(1970, 1, 1, 8), "值")


@pytest.mark.parametrize(("partition", "offset"), [(4096, 0), (0, 2**51)])
def test_raises_when_kafka_partition_or_offset_overflows_message_id(
    spark, partition, offset
):
    position_sql = f"{partition} AS partition, {offset}L AS offset"
    records_df = spark.sql(
        f"SELECT 'crm' AS topic, {position_sql}, now() AS timestamp, binary('') AS value"
    )
    with pytest.raises(SparkRuntimeException, match="does not fit a message id"):
        kafka_records_to_messages(records_df).collect()


@pytest.mark.parametrize("fields", [None, ["remark", "name"]])
def test_preserves_unquoted_number_formatting_in_string_columns(spark, fields):
    image = '{"id":1,"remark":2.50,"name":12345678.90}'
    messages = [
        (FREIGHT, f'{{"table":"tbl_courier","{image_field}":{image}}}')
        for image_field in ("before", "after")
    ]
    messages.append((CRM, f'{{"table":"crm_customer","data":[{image}]}}'))
    parsed_df = feeds.parse_messages(make_message_df(spark, messages), fields=fields)
    assert_rows(
        parsed_df.select("image.remark", "image.name"), [("2.50", "12345678.90")] * 3
    )


@pytest.mark.parametrize("fields", [None, []])
def test_rejects_double_encoded_json_as_row_image(spark, fields):
    image_json = '{"id":7}'
    messages = [
        make_freight_message("tbl_dot", "U", 1, image_json, {"id": 7}),
        make_freight_message("tbl_dot", "D", 1, None, image_json),
    ]
    messages += [
        make_crm_message("crm_customer", "INSERT", 1, [image_json]),
        make_crm_message("crm_customer", "INSERT", 1, [image_json, {"id": "8"}]),
    ]
    parsed_df = feeds.parse_messages(
        make_message_df(spark, messages), fields=fields
    ).select("msg_id", "id", "reason")
    assert_rows(
        parsed_df,
        [(1, None, "no_id"), (2, None, "no_id"), (3, None, "no_id"), (4, 8, None)],
    )
