"""Streams must produce the same tables regardless of batch boundaries, arrival order and failures."""

import random
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelhouse.plans.change_logs_sql import REJECTED_MESSAGES
from parcelhouse.sources.feeds_sql import table_changes_sql, current, field
from parcelhouse.sources.order_files import watch_order_lines
from parcelhouse.sources.registry import FREIGHT, TABLES_BY_TOPIC
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.sources.streams import replay, watch_messages, watch_texts
from parcelhouse.storage.analytics_store import AnalyticsMirror
from parcelhouse.storage.mirror import Mirror
from parcelhouse.streaming import (
    live_views,
    live_views_sql,
    mirrors,
    mirrors_sql,
    totals,
    totals_sql,
)
from parcelhouse.streaming.evolution import EvolvingMirror, source_ddl_evolution
from parcelhouse.streaming.runner import TRIGGER_AVAILABLE_NOW, start
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_crm_message,
    failing_publish,
    make_freight_message,
    write_message_file,
    make_message_df,
    make_message_rows,
    run_sql,
    sample_folder,
)

COMMON_COLUMNS = {"cdt": "string", "udt": "string", "remark": "string"}


class StreamHarness:
    """Manage source, target and checkpoint directories for a stream that is restarted for each new input file."""

    def __init__(self, spark, folder):
        self.spark, self.source = spark, folder / "source"
        self.target = str(folder / "target")
        self.progress = str(folder / "progress")
        self.source.mkdir()

    def run(self, start_query, read_stream=watch_messages, stop=None):
        with stop or nullcontext(), (
            pytest.raises(StreamingQueryException, match="Stop")
            if stop
            else nullcontext()
        ):
            start_query(
                read_stream(self.spark, str(self.source)),
                self.target,
                self.progress,
                TRIGGER_AVAILABLE_NOW,
            ).awaitTermination()

    def run_shuffled(self, start_query, data_dir, stop):
        """Deliver the CDC messages in random order across three files, injecting a failure in the second batch."""
        messages = pq.read_table(f"{data_dir}/cdc_messages.parquet").to_pylist()
        random.Random(8).shuffle(messages)
        for batch_index in range(3):
            write_message_file(self.source, messages[batch_index::3])
            self.run(start_query, stop=stop if batch_index == 1 else None)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_over_several_batches(spark, rig, files):
    spark.range(900, numPartitions=files).write.parquet(rig.target)
    batches, stream_df = [], replay(spark, rig.target)
    start(
        stream_df,
        lambda batch: batches.append(batch.rows.collect()),
        rig.progress,
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(900))


def test_batches_include_query_id_from_checkpoint(spark, rig):
    (rig.source / "text").write_text("a")
    batches = []
    query = start(
        watch_texts(spark, str(rig.source)),
        batches.append,
        rig.progress,
        TRIGGER_AVAILABLE_NOW,
    )
    query.awaitTermination()
    assert [(batch.stream_id, batch.number) for batch in batches] == [(query.id, 0)]


def test_freight_mirror_handles_out_of_order_messages_and_recovers_from_failure(
    spark, rig, dirty_folder
):
    def start_query(messages_df, target, *options):
        return mirrors.follow_mirror(
            Mirror(spark, target, TABLES_BY_TOPIC[FREIGHT]), messages_df, *options
        )

    rig.run_shuffled(start_query, dirty_folder, failing_publish("tbl_waybill"))
    mirror = Mirror(spark, rig.target, TABLES_BY_TOPIC[FREIGHT])
    stored_df = mirror.overview(
        {"change_op": "string", **COMMON_COLUMNS}
    ).withColumnRenamed("change_op", "op")
    assert_matches_sql(stored_df, dirty_folder, mirrors_sql.ODS_MIRROR_STREAM)
    assert all(table.exists() for table in mirror.stored.values())
    assert_matches_sql(
        mirror.quarantine.read(),
        dirty_folder,
        f"{REJECTED_MESSAGES} AND topic = 'freight'",
    )


def test_analytics_mirror_handles_out_of_order_messages_and_recovers_from_failure(
    spark, rig, dirty_folder
):
    rig.run_shuffled(
        mirrors.follow_analytics,
        dirty_folder,
        failing_publish("tbl_customer", after=True),
    )
    stored_df = AnalyticsMirror(spark, rig.target).overview(
        {**COMMON_COLUMNS, "sign": "int", "version": "int"}
    )
    assert_matches_sql(stored_df, dirty_folder, mirrors_sql.ANALYTICS_MIRROR_STREAM)


def test_live_bills_handle_out_of_order_messages_and_recover_from_failure(
    spark, rig, dirty_folder
):
    def start_query(messages_df, *options):
        return live_views.follow_bills(
            messages_df, Snapshot(spark, dirty_folder), *options
        )

    rig.run_shuffled(
        start_query, dirty_folder, failing_publish("live_bills", after=True)
    )
    stored_df = live_views.live_bills(spark, rig.target).read().drop("change_order")
    assert_matches_sql(stored_df, dirty_folder, live_views_sql.LIVE_BILL_DETAIL_STREAM)


@pytest.mark.parametrize(
    ("follow", "table", "sql", "stops_after"),
    [
        (
            live_views.follow_legs,
            live_views.waybill_positions,
            live_views_sql.WAYBILL_TRACKING_STREAM,
            "tracked_legs",
        ),
        (
            live_views.follow_matches,
            live_views.bill_matches,
            live_views_sql.BILL_WAYBILL_MATCH_STREAM,
            "bill_matches",
        ),
        (
            totals.follow_new_bills,
            totals.hourly_bill_counts,
            totals_sql.HOURLY_BILL_COUNTS_STREAM,
            "hourly_bill_counts",
        ),
    ],
    ids=["positions", "matches", "hourly bills"],
)
def test_derived_tables_handle_out_of_order_messages_and_recover_from_failure(
    spark, rig, dirty_folder, follow, table, sql, stops_after
):
    rig.run_shuffled(follow, dirty_folder, failing_publish(stops_after, after=True))
    assert_matches_sql(table(spark, rig.target).read(), dirty_folder, sql)


def test_waybill_position_is_recomputed_when_leg_is_deleted_or_reassigned(spark, rig):
    def make_leg_message(op, commit_second, leg_id, waybill_number):
        row_image = {
            "id": leg_id,
            "pw_waybill_number": waybill_number,
            "start_vehicle_dt": f"2024-03-15 0{leg_id}:00:00",
        }
        return make_freight_message(
            "tbl_transport_record", op, commit_second, row_image
        )

    write_message_file(
        rig.source,
        make_message_rows(
            [
                make_leg_message("I", 1, 1, "W1"),
                make_leg_message("I", 1, 2, "W1"),
                make_leg_message("I", 1, 3, "W2"),
            ]
        ),
    )
    rig.run(live_views.follow_legs)
    write_message_file(
        rig.source,
        make_message_rows(
            [make_leg_message("D", 2, 2, None), make_leg_message("U", 2, 3, "W3")],
            first=4,
        ),
    )
    rig.run(live_views.follow_legs, stop=failing_publish("waybill_positions"))
    rig.run(live_views.follow_legs)
    positions_df = live_views.waybill_positions(spark, rig.target).read()
    assert_rows(
        positions_df.select("waybill_number", "leg_count", "record_id"),
        [("W1", 1, 1), ("W3", 1, 3)],
    )


def test_bill_matches_use_inclusive_24_hour_window_and_update_when_earliest_insert_arrives_late(
    spark, rig
):
    def make_waybill_insert(commit_second, waybill_id, bill_number, cdt):
        return make_freight_message(
            "tbl_waybill",
            "I",
            commit_second,
            {"id": waybill_id, "express_bill_number": bill_number, "cdt": cdt},
        )

    timestamps = [
        "2024-03-15 09:59:59",
        "2024-03-15 10:00:00",
        "2024-03-16 10:00:00",
        "2024-03-16 10:00:01",
    ]
    batches = [
        (
            [
                make_waybill_insert(5, waybill_id, "E1", cdt)
                for waybill_id, cdt in enumerate(timestamps)
            ],
            [],
        ),
        (
            [
                make_freight_message(
                    "tbl_express_bill",
                    "I",
                    1,
                    {"id": 9, "express_number": "E1", "cdt": timestamps[1]},
                )
            ],
            [(9, "E1", 2, 1, 0)],
        ),
        (
            [
                make_waybill_insert(4, 1, "E2", timestamps[1]),
                make_waybill_insert(6, 2, "E2", timestamps[1]),
            ],
            [(9, "E1", 1, 2, 86_400)],
        ),
    ]
    for batch_index, (messages, expected) in enumerate(batches):
        write_message_file(
            rig.source, make_message_rows(messages, first=10 * batch_index)
        )
        rig.run(live_views.follow_matches)
        assert_rows(live_views.bill_matches(spark, rig.target).read(), expected)


def test_word_totals_are_idempotent_on_replay_and_empty_batch_writes_nothing(
    spark, rig
):
    for file_name, text, injected_failure in [
        ("1", "a b a", None),
        ("2", "b c", failing_publish("word_totals", after=True)),
        ("3", " ", None),
    ]:
        (rig.source / file_name).write_text(text)
        rig.run(totals.follow_words, watch_texts, injected_failure)
    table = totals.word_totals(spark, rig.target)
    assert_rows(table.read(), [("a", 2), ("b", 2), ("c", 1)])
    assert [segment.rows for segment in table.version().segments] == [2, 2, 2]


@pytest.mark.parametrize("after", [False, True])
def test_orders_are_counted_exactly_once_across_files_and_failures(spark, rig, after):
    first_order = '{"id":1,"money":"0.10"}'
    second_order = '{"id":2,"money":0.20}'
    unpriced_order = '{"id":3,"money":"free"}'
    files = [
        ([first_order, first_order], None),
        ([first_order, second_order, "{"], failing_publish("order_totals", after)),
        ([second_order, unpriced_order], None),
    ]
    for file_index, (lines, injected_failure) in enumerate(files):
        (rig.source / f"{file_index}.json").write_text("\n".join(lines))
        rig.run(totals.follow_orders, watch_order_lines, injected_failure)
    stored_df = totals.order_totals(spark, rig.target).read()
    assert_rows(
        stored_df.selectExpr(
            "day", "order_count", "unpriced_count", "string(money_total)"
        ),
        [(None, 3, 1, "0.30")],
    )
    assert_rows(
        totals.get_rejected_order_lines_table(spark, rig.target).read(),
        [("source/1.json", "malformed", "{")],
    )


def statement(sql, es=2):
    return make_crm_message("crm_customer", "ALTER", es, None, isDdl=True, sql=sql)


def make_customer_insert(es, **fields):
    return make_crm_message("crm_customer", "INSERT", es, [{"id": str(es), **fields}])


def test_schema_evolves_without_restarting_stream(spark, rig):
    add_columns_message = statement(
        "ALTER TABLE crm_customer ADD COLUMN `credit` decimal(10,2), add visits INT, ADD INDEX i (tel)"
    )
    batches = [
        [make_customer_insert(1, email="gone")],
        [
            add_columns_message,
            make_customer_insert(3, credit="2.50", visits="4", locker="L1"),
        ],
        [
            statement("ALTER TABLE crm_customer DROP COLUMN email"),
            add_columns_message,
            make_customer_insert(2, email="late"),
        ],
    ]
    mirror = EvolvingMirror(spark, rig.target, ["tbl_customer"])
    query = mirrors.follow_mirror(
        mirror, watch_messages(spark, str(rig.source)), rig.progress
    )
    try:
        for batch_index, messages in enumerate(batches):
            write_message_file(
                rig.source, make_message_rows(messages, first=10 * batch_index)
            )
            query.processAllAvailable()
    finally:
        query.stop()

    stored_df = mirror.stored["tbl_customer"].read()
    assert "email" not in stored_df.columns
    assert_rows(
        stored_df.select("id", "credit", "visits", "locker"),
        [(1, None, None, None), (2, None, None, None), (3, 2.5, 4, "L1")],
    )
    added_columns_df = (
        mirror.describe()
        .where("origin != 'declared'")
        .select("column_name", "data_type", "origin", "filled_count")
    )
    assert_rows(
        added_columns_df,
        [
            ("credit", "double", "announced", 1),
            ("visits", "int", "announced", 1),
            ("locker", "string", "observed", 1),
        ],
    )
    assert_rows(mirror.table("tbl_customer").select("email").distinct(), [(None,)])


def test_renamed_and_retyped_columns_preserve_values_and_accept_late_row_images(
    spark, rig
):
    alter_sql = """ALTER TABLE crm_customer
        RENAME COLUMN tel TO phone, CHANGE email mail text, MODIFY reg_channel_id bigint"""
    batches = [
        [
            make_customer_insert(1, tel="1", email="a", reg_channel_id="7"),
            make_crm_message("crm_customer", "DELETE", 9, [{"id": "5"}]),
        ],
        [make_customer_insert(4, phone="4", reg_channel_id="web")],
        [
            statement(alter_sql),
            statement("ALTER TABLE crm_customer RENAME TO crm_client"),
            make_customer_insert(3, mail="c"),
        ],
        [
            statement(alter_sql),
            make_customer_insert(2, tel="2", email="b"),
            make_customer_insert(5),
        ],
    ]
    mirror = EvolvingMirror(spark, rig.target, ["tbl_customer"])
    for batch_index, messages in enumerate(batches):
        mirror.apply(make_message_df(spark, messages, first=10 * batch_index))
    stored_df = mirror.stored["tbl_customer"].read()
    assert not {"tel", "email"} & set(stored_df.columns)
    expected = [
        (1, "1", "a", 7),
        (2, "2", "b", None),
        (3, None, "c", None),
        (4, "4", None, None),
    ]
    assert_rows(stored_df.select("id", "phone", "mail", "reg_channel_id"), expected)
    assert_rows(
        mirror.table("tbl_customer").where("id = 1").select("reg_channel_id"), [("7",)]
    )


@pytest.mark.parametrize("data", ["sample", "dirty"])
def test_added_columns_are_populated_from_latest_changes(spark, dirty_folder, data):
    folder = dirty_folder if data == "dirty" else sample_folder("sf0.01")
    added_columns = (
        source_ddl_evolution(spark, folder).where("origin != 'declared'").collect()
    )
    assert {row.table_name for row in added_columns} == {"tbl_customer", "tbl_waybill"}
    for row in added_columns:
        latest_upserts_sql = (
            f"{table_changes_sql(row.table_name)} WHERE is_last AND op <> 'delete'"
        )
        row_count_sql = f"SELECT count(*) FROM {current(row.table_name)}"
        expected = run_sql(
            folder,
            f"SELECT ({row_count_sql}), count({field(row.column_name)}) FROM {latest_upserts_sql}",
        )
        assert [(row.row_count, row.filled_count)] == expected.fetchall()
