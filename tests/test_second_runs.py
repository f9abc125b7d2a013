"""Test job reruns against unchanged and changed sources. All rows and messages are synthetic."""

from datetime import date

import pytest

from parcelhouse.plans import nightly
from parcelhouse.plans.night_cycle import run_nightly_cycle, unpivot_summaries
from parcelhouse.plans.users import user_layouts
from parcelhouse.plans.warehouse import (
    CUSTOMERS,
    DOT_VEHICLES,
    EXPRESS_BILLS,
    WAREHOUSE_VEHICLES,
    Warehouse,
)
from parcelhouse.sources.snapshot import Snapshot
from tests.support import (
    Stop,
    assert_rows,
    make_crm_message,
    failing_publish,
    make_freight_message,
    make_message_df,
    make_records,
    collect_sorted_rows,
    write_data_folder,
)

FIRST = date(2024, 3, 15)
SECOND = date(2024, 3, 16)
OLD = "2024-03-01 10:00:00"
NEW = "2024-03-15 10:00:00"


@pytest.fixture
def warehouse_over(spark, tmp_path):
    def make_warehouse(snapshot_name, **source_tables):
        return Warehouse(
            Snapshot(
                spark, write_data_folder(tmp_path / snapshot_name, **source_tables)
            ),
            str(tmp_path / "out"),
        )

    return make_warehouse


@pytest.mark.parametrize(
    "subject", [DOT_VEHICLES, WAREHOUSE_VEHICLES], ids=lambda subject: subject.name
)
def test_rerun_moves_reallocated_vehicle_to_new_day_and_removes_unallocated_vehicle(
    warehouse_over, subject
):
    def load(snapshot_name, *allocations):
        source_tables = {
            subject.facts: make_records("id transport_tool_id cdt", *allocations)
        }
        warehouse = warehouse_over(
            snapshot_name, tbl_transport_tool=[{"id": 1}, {"id": 2}], **source_tables
        )
        nightly.run_nightly(warehouse, subject, FIRST)
        columns_by_table = {
            warehouse.detail: "id day",
            warehouse.summary: "id sum_city_total",
            warehouse.rejects: "id",
        }
        return [
            collect_sorted_rows(get_table(subject).read().select(columns.split()))
            for get_table, columns in columns_by_table.items()
        ]

    before = [(1, 1, OLD), (2, 2, OLD), (3, 8, OLD)]
    after = [(1, 1, OLD), (4, 1, NEW), (5, 9, NEW)]
    expected = [[(1, "20240301"), (2, "20240301")], [("20240301", 2)], [(3,)]]
    assert load("a", *before) == load("b", *before) == expected
    assert load("c", *after) == [[(1, "20240315")], [("20240315", 1)], [(5,)]]


def test_nightly_customer_load_after_initial_full_load_does_not_double_count(
    warehouse_over,
):
    shipments = make_records(
        "id ciid cdt", (1, 1, OLD), (2, 1, NEW), (3, 1, NEW), (4, 3, NEW)
    )
    initial_warehouse = warehouse_over(
        "a",
        tbl_customer=[{"id": 1}, {"id": 2}, {"id": 900}],
        tbl_consumer_sender_info=shipments[:2],
    )
    nightly.run_warehouse(
        initial_warehouse, FIRST, first_run=True, subjects=[CUSTOMERS]
    )
    customers = [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 900, "name": "renamed"}]
    updated_warehouse = warehouse_over(
        "b", tbl_customer=customers, tbl_consumer_sender_info=shipments
    )
    with failing_publish("customer_detail"), pytest.raises(Stop):
        nightly.run_nightly(updated_warehouse, CUSTOMERS, SECOND)
    for _ in range(2):
        nightly.run_nightly(updated_warehouse, CUSTOMERS, SECOND)
        detail_table = updated_warehouse.detail(CUSTOMERS)
        expected = [(1, None, 3), (2, None, None), (3, None, 1), (900, "renamed", None)]
        assert_rows(detail_table.read().select("id", "name", "total_count"), expected)
        assert [segment.rows for segment in detail_table.version().segments] == [3, 3]
    assert_rows(
        updated_warehouse.summary(CUSTOMERS).read().select("id", "customer_count"),
        [("20240315", 3), ("20240316", 4)],
    )


def test_layout_upsert_deduplicates_rejected_rows(spark, tmp_path):
    layout = user_layouts(spark, str(tmp_path))[2]
    for rows in ([(1, None), (2, 30)], [(1, None), (2, 30)], [(1, None), (3, None)]):
        layout.upsert(spark.createDataFrame(rows, "id long, age int"))
    assert_rows(layout.rejects.read().select("id"), [(1,), (3,)])
    assert_rows(layout.read().select("id", "age"), [(2, 30)])


def test_nightly_cycle_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    bills = make_records("id cid cdt", (1, 1, OLD), (2, 1, "2024-03-02 10:00:00"))
    customers = make_records("id name", (1, "A"), (2, "B"))
    folder = write_data_folder(
        tmp_path / "in", tbl_express_bill=bills, tbl_customer=customers
    )
    messages = [
        make_freight_message(
            "tbl_express_bill", "U", 1, {"id": 1, "cid": 1, "cdt": NEW}
        ),
        make_freight_message("tbl_express_bill", "D", 2, {"id": 2}),
        *[
            make_freight_message(
                "tbl_consumer_sender_info",
                "I",
                3,
                {"id": ciid, "ciid": ciid, "cdt": NEW},
            )
            for ciid in (1, 2)
        ],
        make_crm_message("crm_customer", "UPDATE", 1, [{"id": "1", "name": "A2"}]),
        make_crm_message("crm_customer", "DELETE", 1, [{"id": "2"}]),
        ("freight", "{"),
    ]
    after_cutoff_df = make_message_df(
        spark,
        [make_freight_message("tbl_express_bill", "I", 4, {"id": 3, "cdt": NEW})],
        first=24,
    )
    cycle_args = (
        Snapshot(spark, folder),
        make_message_df(spark, messages).union(after_cutoff_df),
        str(tmp_path / "out"),
    )
    run_nightly_cycle(*cycle_args, FIRST, first_run=True)
    with failing_publish("express_bill_summary"), pytest.raises(Stop):
        run_nightly_cycle(*cycle_args, SECOND)
    warehouse = run_nightly_cycle(*cycle_args, SECOND)

    assert_rows(
        warehouse.detail(EXPRESS_BILLS).read().select("id", "cname"),
        [(1, "A2"), (2, "A")],
    )
    assert_rows(
        warehouse.summary(EXPRESS_BILLS).read().select("id", "total"),
        [("2024-03-02", 1), ("2024-03-15", 1)],
    )
    assert_rows(
        warehouse.detail(CUSTOMERS).read().select("name", "total_count"),
        [("A2", 1), ("B", None)],
    )
    assert_rows(
        warehouse.sources.quarantine.read().select("msg_id", "reason"),
        [(7, "malformed")],
    )
    summary_metrics = collect_sorted_rows(unpivot_summaries(warehouse))
    assert (
        "customer_summary",
        "20240316",
        "customer_bill_count",
        1.0,
    ) in summary_metrics
    assert (
        collect_sorted_rows(unpivot_summaries(run_nightly_cycle(*cycle_args, SECOND)))
        == summary_metrics
    )
