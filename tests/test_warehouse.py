import logging
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelhouse.plans import customers, nightly
from parcelhouse.plans.details import widen_transport_records
from parcelhouse.plans.summaries import summarize_customers
from parcelhouse.plans.warehouse import (
    CUSTOMERS,
    DOT_VEHICLES,
    EXPRESS_BILLS,
    WAYBILLS,
    Warehouse,
)
from parcelhouse.sources.snapshot import Snapshot, created_on
from tests.support import (
    Stop,
    assert_rows,
    failing_publish,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_data_folder,
)

RUN_DATE = date(2024, 3, 15)


def date_before_run(days: int) -> date:
    return RUN_DATE - timedelta(days=days)


def make_timestamp(days_ago: int, time_of_day: str = "10:00:00") -> str:
    return f"{date_before_run(days_ago)} {time_of_day}"


@pytest.fixture
def warehouse_of(spark, tmp_path):
    return lambda **rows: Warehouse(
        Snapshot(spark, write_data_folder(tmp_path / "in", **rows)),
        str(tmp_path / "out"),
    )


def test_bill_with_multiple_matches_counts_once_and_unmatched_bills_form_null_group(
    warehouse_of, caplog
):
    warehouse = warehouse_of(
        tbl_express_bill=[
            {"id": 1, "express_number": "E1", "cdt": make_timestamp(1)},
            {"id": 2, "express_number": "E1", "cdt": make_timestamp(1)},
            {"id": 3, "express_number": "e1", "cdt": make_timestamp(1)},
            {"id": 4, "express_number": "E1", "cdt": "2024/3/14 9:05"},
        ],
        tbl_pkg=[
            {"id": 1, "pw_bill": "E1", "pw_dot_id": 5},
            {"id": 2, "pw_bill": "E1", "pw_dot_id": 6},
        ],
        tbl_dot=[{"id": 5}, {"id": 6}],
    )
    for _ in range(2):
        with caplog.at_level(logging.INFO, "parcelhouse"):
            summary_df = warehouse.load(EXPRESS_BILLS, RUN_DATE).read()
        assert_rows(
            warehouse.detail(EXPRESS_BILLS).read().select("id", "dot_id"),
            [(1, 6), (2, 6), (3, None), (4, 6)],
        )
        metrics_df = summary_df.select(
            "id", "total", "max_dot_total", "min_dot_total", "avg_dot_total"
        )
        assert_rows(metrics_df, [("2024-03-14", 3, 2, 1, 2.0)])
    assert "1 detail rows have no day" in caplog.text
    assert warehouse.summary(EXPRESS_BILLS).note("rows_without_day") == 1
    assert warehouse.detail(EXPRESS_BILLS).version().number == 1


def test_keeps_latest_allocation_per_vehicle_and_rejects_unmatched_allocations(
    warehouse_of,
):
    allocations = [
        (1, 7, make_timestamp(1)),
        (2, 7, make_timestamp(30)),
        (3, 8, make_timestamp(1)),
        (4, None, make_timestamp(1)),
    ]
    warehouse = warehouse_of(
        tbl_transport_tool=[{"id": 7, "given_load": "2.5", "state": "sold"}, {"id": 9}],
        tbl_dot_transport_tool=[
            dict(zip(("id", "transport_tool_id", "cdt"), values))
            for values in allocations
        ],
    )
    detail_df = warehouse.load_detail(DOT_VEHICLES).read()
    assert_rows(
        detail_df.select("id", "given_load", "state", "day"), [(7, 2, None, "20240214")]
    )
    assert_rows(warehouse.rejects(DOT_VEHICLES).read().select("id"), [(3,), (4,)])


def test_customer_lifecycle_stages_use_calendar_day_boundaries(spark):
    idle_days = [-1, 10, 11, 89, 90, 180, 181, 269, 270]
    tenure_days = [-1, 0, 1, 2, 14, 15, 400, 400, 400]
    rows = [
        (
            make_timestamp(tenure, "23:59:59"),
            1,
            make_timestamp(idle, "23:59:59"),
            2,
            5.0,
        )
        for tenure, idle in zip(tenure_days, idle_days)
    ]
    schema = "reg_dt string, first_sender_id long, last_sender_cdt string, total_count long, total_amount double"
    detail_df = spark.createDataFrame(
        [*rows, ("2024-03-14", None, None, None, None)], schema
    )
    assert summarize_customers(detail_df, RUN_DATE).first().asDict() == {
        "id": "20240315",
        "customer_count": 10,
        "addition_customer_count": 1,
        "preserve_rate": 0.6,
        "active_customer_count": 2,
        "month_of_new_customer_count": 4,
        "sleep_customer_count": 2,
        "lose_customer_count": 1,
        "customer_bill_count": 9,
        "customer_avg_amount": 2.5,
        "avg_customer_bill_count": 2.0,
    }


def test_interrupted_run_retries_only_incomplete_tables(warehouse_of):
    warehouse = warehouse_of(
        tbl_express_bill=[
            {"id": 1, "cdt": make_timestamp(5)},
            {"id": 2, "cdt": make_timestamp(0)},
        ],
        tbl_customer=[{"id": 1}],
    )
    subjects = [EXPRESS_BILLS, CUSTOMERS]
    with failing_publish("express_bill_summary"), pytest.raises(Stop):
        nightly.run_warehouse(warehouse, RUN_DATE, True, subjects)
    assert nightly.run_warehouse(warehouse, RUN_DATE, True, subjects) == [
        "express_bill_summary"
    ]
    assert nightly.run_warehouse(warehouse, RUN_DATE, True, subjects) == []

    assert (
        len(nightly.run_warehouse(warehouse, date_before_run(-1), False, subjects)) == 4
    )
    assert warehouse.detail(EXPRESS_BILLS).version().segments[-1].rows == 1
    assert_rows(
        warehouse.summary(EXPRESS_BILLS).read().select("id", "total"),
        [("2024-03-10", 1), ("2024-03-15", 1)],
    )
    assert_rows(
        warehouse.summary(CUSTOMERS).read().select("id"), [("20240315",), ("20240316",)]
    )


def test_source_schema_mismatch_fails_run_before_any_write(warehouse_of, tmp_path):
    warehouse = warehouse_of()
    pq.write_table(pa.table({"id": ["1"]}), tmp_path / "in" / "tbl_waybill.parquet")
    with pytest.raises(ValueError, match="tbl_waybill lacks the columns id:bigint"):
        nightly.run_warehouse(warehouse, RUN_DATE, first_run=True)
    assert not (tmp_path / "out").exists()


def test_nightly_run_loads_only_previous_day_and_is_idempotent(warehouse_of):
    timestamps = [
        make_timestamp(3),
        make_timestamp(1),
        make_timestamp(1),
        make_timestamp(0),
        "2024-03-14 late",
        None,
    ]
    warehouse = warehouse_of(
        tbl_express_bill=[
            {"id": bill_id, "cdt": cdt} for bill_id, cdt in enumerate(timestamps)
        ]
    )
    nightly.run_nightly(warehouse, EXPRESS_BILLS, date_before_run(2), first_run=True)
    for run_date in (date_before_run(1), RUN_DATE, RUN_DATE):
        nightly.run_nightly(warehouse, EXPRESS_BILLS, run_date)
    assert_rows(
        warehouse.detail(EXPRESS_BILLS).read().select("id"), [(0,), (1,), (2,), (4,)]
    )
    assert_rows(
        warehouse.summary(EXPRESS_BILLS).read().select("id", "total"),
        [("2024-03-12", 1), ("2024-03-14", 2)],
    )


def test_backfill_resumes_with_incomplete_dates(warehouse_of):
    warehouse = warehouse_of(
        tbl_waybill=[{"id": days, "cdt": make_timestamp(days)} for days in range(6)]
    )
    run_dates = nightly.inclusive_date_range(date_before_run(2), RUN_DATE)
    with failing_publish("waybill_summary", times_spared=1), pytest.raises(Stop):
        nightly.backfill(warehouse, WAYBILLS, run_dates, dates_per_pass=2)
    assert nightly.backfill(warehouse, WAYBILLS, run_dates[::-1]) == [RUN_DATE]
    assert nightly.backfill(warehouse, WAYBILLS, run_dates) == []
    assert_rows(
        warehouse.summary(WAYBILLS).read().select("id"),
        [("20240312",), ("20240313",), ("20240314",)],
    )


@pytest.fixture
def one_sender(warehouse_of):
    return warehouse_of(
        tbl_customer=[
            {"id": 1, "reg_dt": make_timestamp(3)},
            {"id": 2, "reg_dt": make_timestamp(1)},
        ],
        tbl_consumer_sender_info=[
            {"id": days, "ciid": 1, "pkg_id": days, "cdt": make_timestamp(days)}
            for days in (1, 2, 4)
        ],
        tbl_express_package=[
            {"id": days, "cdt": make_timestamp(days), "actual_amount": 10.0**days}
            for days in (1, 2, 4)
        ],
    )


def test_daily_shipments_are_merged_exactly_once(one_sender):
    nightly.merge_shipments(one_sender, date_before_run(2), first_run=True)
    with failing_publish("customer_detail", after=True), pytest.raises(Stop):
        nightly.merge_shipments(one_sender, RUN_DATE)
    assert [
        nightly.merge_shipments(one_sender, date_before_run(days))
        for days in (0, 1, 1, 3)
    ] == [False, True, False, False]
    totals_df = (
        one_sender.detail(CUSTOMERS)
        .read()
        .select("id", "first_sender_cdt", "last_sender_cdt", "total_amount")
    )
    assert_rows(
        totals_df,
        [(1, make_timestamp(4), make_timestamp(1), 10110.0), (2, None, None, None)],
    )


def test_shipments_are_not_double_counted_after_full_load(one_sender):
    nightly.merge_shipments(one_sender, date_before_run(1), first_run=True)
    one_sender.load_detail(CUSTOMERS)
    nightly.merge_shipments(one_sender, RUN_DATE)
    assert_rows(
        one_sender.detail(CUSTOMERS).read().select("id", "total_amount"),
        [(1, 10110.0), (2, None)],
    )


def test_merge_shipments_requires_completed_load(one_sender):
    with pytest.raises(ValueError, match="first run"):
        nightly.merge_shipments(one_sender, RUN_DATE)
    nightly.merge_shipments(one_sender, date_before_run(1), first_run=True)
    with failing_publish("customer_detail"), pytest.raises(Stop):
        one_sender.load_detail(CUSTOMERS)
    with pytest.raises(ValueError, match="first run"):
        nightly.merge_shipments(one_sender, RUN_DATE)


def test_backfilled_summaries_are_point_in_time_correct(one_sender):
    summary_df = customers.backfill_summaries(
        one_sender, date_before_run(3), RUN_DATE
    ).read()
    metrics_df = summary_df.select(
        "id", "customer_count", "addition_customer_count", "avg_customer_bill_count"
    )
    assert collect_sorted_rows(metrics_df) == [
        ("20240312", 0, 0, None),
        ("20240313", 1, 1, 1.0),
        ("20240314", 1, 0, 2.0),
        ("20240315", 2, 1, 3.0),
    ]


def test_date_filter_is_pushed_down_to_scan(warehouse_of):
    bills_df = (
        warehouse_of()
        .sources.table("tbl_express_bill")
        .where(created_on([date_before_run(1)]))
    )
    assert (
        "GreaterThanOrEqual(cdt,2024-03-14), LessThan(cdt,2024-03-15)"
        in get_physical_plan(bills_df)
    )


def test_no_broadcast_joins_when_auto_broadcast_is_disabled(spark, warehouse_of):
    sources = warehouse_of().sources
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            widen_transport_records(sources.table("tbl_transport_record"), sources)
        )
    assert "Broadcast" not in plan and "Cartesian" not in plan
