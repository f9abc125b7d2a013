"""Check reports against hand-calculated expected rows. All names and messages are synthetic."""

from datetime import date, timedelta

import pytest

from parcelhouse.plans import (
    audits,
    business,
    change_logs,
    customers,
    dates,
    fleet,
    table_changes,
    transport,
    users,
)
from tests.support import (
    assert_rows,
    make_crm_message,
    make_freight_message,
    make_message_rows,
    make_records,
    write_data_folder,
)

DAY = date(2024, 3, 15)


def make_timestamp(time_of_day: str, day: str = "03-15") -> str:
    return f"2024-{day} {time_of_day}:00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda report, **tables: report(spark, write_data_folder(tmp_path, **tables))


def test_waybill_journeys_deduplicate_legs_and_report_route_gaps_and_wait_time(run):
    legs = make_records(
        "id pw_waybill_number sw_id ew_id start_vehicle_dt actual_arrivals_dt distance",
        (1, "W", 1, 2, make_timestamp("08:00"), make_timestamp("08:30"), 999),
        (5, "W", 1, 2, make_timestamp("08:00"), make_timestamp("09:00"), 10),
        (2, "W", 2, 3, make_timestamp("10:00"), make_timestamp("12:00"), None),
        (3, "W", 4, None, make_timestamp("11:00"), make_timestamp("11:30"), 5),
        (4, "W", None, 6, make_timestamp("11:00"), "soon", 1),
        *[
            (6, "w", 7, 8, make_timestamp("08:00"), make_timestamp("09:00"), None),
            (7, "W", 1, 1, "", None, 1),
            (8, None, 1, 1, make_timestamp("08:00")),
        ],
    )
    expected = [
        ("W", 4, 1, 6, make_timestamp("08:00"), None, 16, 2, 3600),
        ("w", 1, 7, 8, make_timestamp("08:00"), make_timestamp("09:00"), 0, 0, 0),
    ]
    assert_rows(run(transport.waybill_journeys, tbl_transport_record=legs), expected)


def test_route_punctuality_computes_exact_median_over_measurable_legs(run):
    arrivals = [
        make_timestamp("09:59"),
        make_timestamp("10:00"),
        make_timestamp("10:01"),
        make_timestamp("10:10"),
        make_timestamp("07:00"),
        None,
    ]
    legs = [
        (leg_id, 1, make_timestamp("08:00"), make_timestamp("10:00"), arrived_at)
        for leg_id, arrived_at in enumerate(arrivals)
    ]
    legs += [
        (7, None, make_timestamp("08:00", "02-29"), None, make_timestamp("09:00")),
        (8, 1, "", make_timestamp("10:00"), make_timestamp("10:00")),
    ]
    result_df = run(
        transport.route_punctuality,
        tbl_transport_record=make_records(
            "id route_id start_vehicle_dt predict_arrivals_dt actual_arrivals_dt", *legs
        ),
        tbl_route=make_records("id start_station end_station", (1, "A", "B")),
    )
    assert_rows(
        result_df,
        [
            (1, "2024-03", "AB", 6, 4, 2, 150.0, 30.0),
            (None, "2024-02", None, 1, 0, 0, None, None),
        ],
    )


def test_daily_flow_uses_seven_calendar_day_window_and_counts_inbound_and_outbound_separately(
    run,
):
    legs = make_records(
        "id sw_id ew_id start_vehicle_dt actual_arrivals_dt",
        *[
            (
                1,
                1,
                2,
                make_timestamp("08:00", "03-01"),
                make_timestamp("08:00", "03-02"),
            ),
            (2, 1, None, make_timestamp("08:00", "03-07"), make_timestamp("09:00")),
        ],
        *[
            (3, 1, 2, make_timestamp("08:00", "03-08"), ""),
            (4, 2, 1, None, make_timestamp("23:59", "03-08")),
        ],
    )
    march_1, march_2, march_7, march_8 = (date(2024, 3, day) for day in (1, 2, 7, 8))
    expected = [
        (1, march_1, 0, 1, -1, 1),
        (1, march_7, 0, 1, -2, 2),
        (1, march_8, 1, 1, -2, 2),
        (2, march_2, 1, 0, 1, 0),
    ]
    assert_rows(
        run(transport.warehouse_daily_flow, tbl_transport_record=legs), expected
    )


def test_vehicle_utilisation_handles_duplicate_and_adjacent_legs_and_splits_at_midnight(
    run,
):
    legs = make_records(
        "id transport_tool_id route_id start_vehicle_dt actual_arrivals_dt",
        *[
            (1, 1, 1, make_timestamp("08:00"), make_timestamp("10:00")),
            (2, 1, 1, make_timestamp("08:00"), make_timestamp("10:00")),
        ],
        *[
            (3, 1, 2, make_timestamp("09:30"), make_timestamp("11:00")),
            (4, 1, 3, make_timestamp("11:00"), make_timestamp("12:00")),
        ],
        *[
            (5, 1, None, make_timestamp("11:00"), make_timestamp("12:30")),
            (6, 1, 1, make_timestamp("13:00"), make_timestamp("13:00")),
        ],
        *[
            (
                7,
                2,
                1,
                make_timestamp("23:00", "03-14"),
                make_timestamp("00:00", "03-16"),
            ),
            (8, None, 1, make_timestamp("08:00"), make_timestamp("09:00")),
        ],
    )
    vehicles = [{"id": 1, "license_plate": " P-1"}]
    assert_rows(
        run(
            fleet.vehicle_utilisation,
            tbl_transport_record=legs,
            tbl_transport_tool=vehicles,
        ),
        [
            (1, DAY, " P-1", 5, 16_200, 1800, 3),
            (2, date(2024, 3, 14), None, 1, 3600, 0, 1),
            (2, DAY, None, 1, 86_400, 0, 1),
        ],
    )


def test_revenue_rollup_sums_amounts_and_counts_distinct_customers_at_each_grain(run):
    result_df = run(
        business.company_revenue_rollup,
        tbl_waybill=make_records(
            "id waybill_number cid pkg_id cdt",
            *[
                (1, "W", 1, 1, make_timestamp("08:00", "02-01")),
                (2, "W", 1, 1, make_timestamp("08:00")),
            ],
            *[
                (3, "X", None, 2, make_timestamp("08:00", "04-01")),
                (4, "X", 2, 9, make_timestamp("08:00", "04-02")),
                (5, "W", 3, 1, ""),
            ],
        ),
        tbl_express_package=make_records(
            "id weight actual_amount", (1, 2.0, 10.0), (2, None, -4.0)
        ),
        tbl_transport_record=make_records("id pw_waybill_number sw_id", (1, "W", 1)),
        tbl_warehouse=[{"id": 1}],
        tbl_company_warehouse_map=make_records("id warehouse_id company_id", (1, 1, 7)),
        tbl_company=[{"id": 7}],
    )
    expected = [
        ("month", 7, month, 1, 1, 2.0, 10.0) for month in ("2024-02", "2024-03")
    ]
    expected += [
        (grain, 7, period, 2, 1, 4.0, 20.0)
        for grain, period in (("quarter", "2024-Q1"), ("company", None))
    ]
    periods = {"month": "2024-04", "quarter": "2024-Q2", "company": None}
    expected += [
        (grain, None, period, 2, 1, 0.0, -4.0) for grain, period in periods.items()
    ]
    assert_rows(result_df, [*expected, ("all", None, None, 4, 2, 4.0, 16.0)])


def test_top_couriers_break_ties_by_fewest_late_pickups_then_id(run):
    bills = [(1, 1), (2, 0), (3, None), (4, 1), (4, 1), (5, 0), (6, 0)]
    result_df = run(
        business.top_couriers,
        tbl_express_bill=make_records(
            "id cdt eid is_collect_package_timeout",
            *[(n, make_timestamp("08:00"), *bill) for n, bill in enumerate(bills)],
        ),
        tbl_courier=make_records(
            "id name dot_id",
            *[(eid, f"C{eid}", 1) for eid in (1, 2, 3, 4)],
            (5, "C5", None),
        ),
    )
    assert_rows(
        result_df.drop("dot_id", "month"),
        [(1, 4, "C4", 2, 2), (2, 2, "C2", 1, 0), (3, 3, "C3", 1, 0)],
    )


def make_shipment_tables(*shipments):
    """Build sender and package rows from (customer ID, timestamp) pairs."""
    return {
        "tbl_consumer_sender_info": [
            {"id": n, "ciid": ciid, "pkg_id": n}
            for n, (ciid, _) in enumerate(shipments)
        ],
        "tbl_express_package": [
            {"id": n, "cdt": cdt} for n, (_, cdt) in enumerate(shipments)
        ],
    }


def test_cohort_retention_includes_inactive_customers_and_excludes_months_before_registration(
    run,
):
    members = make_records(
        "id reg_dt",
        *[(n, "2023-12-31 23:59:59") for n in (1, 2, 3, 4)],
        (5, "2023-12-31"),
    )
    shipments = [
        (1, "2023-12-01 00:00:00"),
        (1, make_timestamp("08:00")),
        (1, make_timestamp("09:00")),
        (2, make_timestamp("08:00")),
    ]
    shipments += [(3, "2023-11-30 23:59:59"), (4, ""), (5, make_timestamp("08:00"))]
    result_df = run(
        customers.customer_cohort_retention,
        tbl_customer=members,
        **make_shipment_tables(*shipments),
    )
    assert_rows(result_df, [("2023-12", 0, 4, 1, 0.25), ("2023-12", 3, 4, 2, 0.5)])


def test_lifecycle_stages_change_at_inactivity_thresholds(run):
    stages = {
        -1: "active",
        10: "active",
        11: "retained",
        89: "retained",
        90: "sleeping",
        180: "sleeping",
    }
    stages |= {181: "lapsing", 269: "lapsing", 270: "lost"}
    shipment_tables = make_shipment_tables(
        *[
            (idle_days, f"{DAY - timedelta(days=idle_days)} 23:59:59")
            for idle_days in stages
        ],
        (500, ""),
    )
    result_df = run(
        customers.customer_lifecycle,
        tbl_customer=[{"id": n} for n in (*stages, 500, 501)],
        **shipment_tables,
    )
    expected = [(idle_days, idle_days, stage, 1) for idle_days, stage in stages.items()]
    assert_rows(
        result_df.drop("total_amount"),
        [*expected, (500, None, "undated", 1), (501, None, "never", None)],
    )


def test_point_in_time_uses_commit_time_with_exclusive_cutoff(run):
    cutoff_seconds = (3 * 24 + 12) * 3600

    def make_leg_message(op, commit_second, leg_id, state, **envelope):
        return make_freight_message(
            "tbl_transport_record",
            op,
            commit_second,
            {"id": leg_id, "state": state},
            **envelope,
        )

    messages = [
        make_leg_message("U", cutoff_seconds, 1, 3),
        make_leg_message("U", cutoff_seconds - 1, 1, "2"),
        make_leg_message("U", 5, 1, 9),
        make_leg_message("D", 5, 2, 1),
    ]
    messages += [
        make_leg_message("D", 5, 3, 1, op_ts=None),
        make_leg_message("U", 5, 4, "n/a"),
    ]
    snapshot = [{"id": leg_id, "state": 1} for leg_id in (1, 2, 3)]
    result_df = run(
        table_changes.transport_point_in_time,
        tbl_transport_record=snapshot,
        cdc_messages=make_message_rows(messages),
    )
    assert_rows(
        result_df.select("id", "msg_id", "state"),
        [(1, 2, 2), (3, None, 1), (4, 6, None)],
    )


def test_reconcile_counts_uses_latest_change_and_includes_equal_counts_in_total(run):
    messages = [
        make_freight_message("tbl_dot", op, commit_second, {"id": n})
        for op, commit_second, n in [("D", 2, 1), ("U", 1, 1), ("U", 1, 2)]
    ]
    messages += [
        make_freight_message("tbl_job", op, commit_second, {"id": n})
        for op, commit_second, n in [("I", 1, 1), ("D", 2, 1), ("U", 1, 2)]
    ]
    messages += [
        make_crm_message("crm_customer", "INSERT", 1, [{"id": "2"}, {"id": "3"}])
    ] * 2
    snapshot = [{"id": 1}, {"id": 2}]
    result_df = run(
        audits.reconcile_counts,
        tbl_dot=snapshot,
        tbl_route=snapshot,
        tbl_customer=snapshot,
        cdc_messages=make_message_rows(messages),
    )
    expected = [
        ("tbl_dot", 2, 0, 1, 1),
        ("tbl_route", 2, 0, 0, 2),
        ("tbl_customer", 2, 1, 0, 3),
    ]
    assert_rows(
        result_df.where("current_rows > 0"),
        [*expected, ("tbl_job", 0, 1, 0, 1), ("ALL", 6, 2, 1, 7)],
    )
    assert result_df.count() == 52


def test_join_key_audit_assigns_each_source_row_to_one_category(run):
    result_df = run(
        audits.join_key_audit,
        tbl_express_bill=make_records(
            "id express_number cid",
            (1, "A", 0),
            (2, "A"),
            (3, "B"),
            (4, "b"),
            (5, None),
        ),
        tbl_pkg=make_records(
            "id pw_bill", (1, "A"), (2, "A"), (3, "A"), (4, "B"), (5, None), (6, "C")
        ),
        tbl_customer=[{"id": 0}],
    )
    expected = {
        "bill_scan": (5, 1, 1, 1, 2, 3, 7),
        "bill_customer": (5, 4, 0, 1, 0, 1, 1),
        "waybill_bill": (0,) * 7,
    }
    assert_rows(
        result_df.where(result_df.link.isin(*expected)),
        [(link, *metrics) for link, metrics in expected.items()],
    )


def test_day_coverage_classifies_present_missing_unexpected_and_undated(run):
    timestamps = [
        make_timestamp("08:00", "03-14"),
        make_timestamp("09:00", "03-14"),
        make_timestamp("00:00"),
        "2024-03-13",
        None,
    ]
    result_df = run(
        audits.day_coverage, tbl_waybill=make_records("id cdt", *enumerate(timestamps))
    )
    recent_df = result_df.where(
        "table_name = 'tbl_waybill' AND (day IS NULL OR day > '2024-03-12')"
    ).drop("table_name")
    expected = [
        (date(2024, 3, 13), 0, "missing"),
        (date(2024, 3, 14), 2, "present"),
        (DAY, 1, "unexpected"),
    ]
    assert_rows(recent_df, [*expected, (None, 2, "undated")])
    assert result_df.count() == 3 * 380 + 2


def test_code_usage_looks_up_values_only_within_matching_code_type(run):
    result_df = run(
        audits.code_usage,
        tbl_customer=make_records("id type", (1, 1), (2, 1), (3, 2), (4, 3), (5, None)),
        tbl_codes=make_records(
            "id type code code_desc",
            (1, 16, "1"),
            (2, 16, "1", "new"),
            (3, 9, "2"),
            (4, 16, "3"),
        ),
    )
    expected = [
        ("1", True, "new", 2),
        ("2", False, None, 1),
        ("3", True, None, 1),
        (None, False, None, 1),
    ]
    assert_rows(result_df, [("tbl_customer", "type", *row) for row in expected])


def test_replication_lag_detects_duplicate_and_out_of_order_messages_across_days(run):
    early, late = (
        make_freight_message("tbl_dot", "U", commit_second, {"id": 1})
        for commit_second in (1800, 7200)
    )
    messages = make_message_rows([late, early]) + make_message_rows(
        [early, make_freight_message("tbl_dot", "U", 0, {"id": 2}, op_ts="soon")], 24
    )
    expected = [
        ("tbl_dot", DAY, 2, 0, 1, 900.0, 5400.0),
        ("tbl_dot", date(2024, 3, 16), 2, 1, 1, 84_600.0, 84_600.0),
    ]
    assert_rows(
        run(change_logs.replication_lag_report, cdc_messages=messages), expected
    )


def test_feed_traffic_counts_row_images_by_operation_and_rejects_by_message(run):
    messages = [
        make_freight_message("tbl_dot", op, 1, {"id": 1})
        for op in ("I", "U", "U", "D", "x")
    ]
    messages += [
        make_freight_message("tbl_dot", "I", 1, {"id": "?"}),
        make_freight_message("tbl_other", "I", 1, {"id": 1}),
        ("freight", "{"),
    ]
    messages += [
        make_crm_message("crm_customer", "UPDATE", 1, [{"id": "1"}, {"id": "2"}, {}])
    ]
    expected = [("freight", "tbl_dot", 2, 2, 1, 1, 1), ("freight", None, 0, 0, 0, 0, 2)]
    result_df = run(
        change_logs.feed_traffic_report, cdc_messages=make_message_rows(messages)
    ).drop("arrival_day")
    assert_rows(result_df, [*expected, ("crm", "tbl_customer", 0, 2, 0, 0, 0)])


def test_capture_lag_separates_source_and_queue_lag_in_local_time(run):
    local_midnight_ms = 1_710_432_000_000
    messages = [
        make_freight_message(
            "tbl_dot", "I", 0, current_ts=f"2024-03-15T00:00:0{lag_seconds}"
        )
        for lag_seconds in ("1.500000", "2.500000")
    ]
    messages += [
        make_crm_message(
            "crm_customer", "INSERT", local_midnight_ms, [], ts=local_midnight_ms + 250
        ),
        make_freight_message("tbl_dot", "I", 0),
    ]
    expected = [
        ("freight", DAY, 3, 2.0, 2.5, 5398.0, 7197.5),
        ("crm", DAY, 1, 0.25, 0.25, 10_799.75, 10_799.75),
    ]
    assert_rows(
        run(change_logs.capture_lag_report, cdc_messages=make_message_rows(messages)),
        expected,
    )


def test_lost_change_report_detects_and_classifies_lost_changes_in_any_column(run):
    def make_bill_message(op, commit_second, bill_id, before=None, after=None):
        before, after = (
            fields and {"id": bill_id, "udt": "same", **fields}
            for fields in (before, after)
        )
        return make_freight_message(
            "tbl_express_bill", op, commit_second, after, before
        )

    messages = [
        make_bill_message("I", 1, bill_id, after={"eid": 1}) for bill_id in (1, 2, 3, 4)
    ]
    messages += [
        make_bill_message("U", 2, 1, {"eid": 2}, {"eid": 3}),
        make_bill_message("I", 2, 2, after={"eid": 1}),
    ]
    messages += [
        make_bill_message("U", 3, 3, {"eid": 1}, {"eid": 2}),
        make_bill_message("D", 2, 3, {"eid": 1}),
    ]
    messages += [
        make_bill_message(
            "U", 2, 4, {"cid": None, "eid": "01", "unknown": 5}, {"eid": 2}
        ),
        messages[3],
    ]
    result_df = run(
        change_logs.lost_change_report, cdc_messages=make_message_rows(messages)
    )
    expected = [
        (5, 1, "lost_update", 1),
        (6, 2, "lost_delete", 2),
        (7, 3, "lost_insert", 8),
    ]
    assert_rows(
        result_df.select("msg_id", "id", "break_kind", "previous_msg_id"), expected
    )


def test_calendar_dim_covers_full_years_with_iso_weeks(run):
    result_df = run(
        dates.calendar_dim,
        tbl_express_bill=make_records(
            "id cdt", (1, make_timestamp("08:00")), (2, "1999-01-01")
        ),
    )
    select_exprs = "iso_year iso_week weekday_name string(week_end) string(quarter_start) is_leap_year is_step_day".split()
    assert_rows(
        result_df.where("day IN ('2024-02-29', '2024-12-30')").selectExpr(
            *select_exprs
        ),
        [
            (2024, 9, "Thursday", "2024-03-03", "2024-01-01", True, True),
            (2025, 1, "Monday", "2025-01-05", "2024-10-01", True, False),
        ],
    )
    assert result_df.count() == 366


def test_time_shifts_use_wall_clock_time_across_session_dst_gap(run):
    start = make_timestamp("02:30", "03-10")
    legs = make_records(
        "id start_vehicle_dt duration",
        (1, start, -180),
        (2, start, 10_000_001),
        (3, "", 5),
    )
    calendar_shifts = (
        make_timestamp("02:30", "03-09"),
        make_timestamp("02:30", "03-11"),
        date(2024, 3, 4),
    )
    expected = [
        (1, make_timestamp("23:30", "03-09"), *calendar_shifts),
        (2, None, *calendar_shifts),
        (3, None, None, None, None),
    ]
    assert_rows(run(dates.transport_time_shifts, tbl_transport_record=legs), expected)


def test_user_range_scan_uses_exclusive_bounds_and_upsert_recodes_values(run):
    rows = make_records(
        "id age gender",
        (50, 1, "男"),
        (51, -1, "女"),
        (52, 25, " 男"),
        (53, None),
        (54, 2**31 - 1, ""),
    )
    assert_rows(run(users.user_range_scan, app_users=rows), [(51, -1)])
    expected = [
        (50, 2, "F"),
        (51, 0, "M"),
        (52, 26, "未知"),
        (53, None, "未知"),
        (54, None, "未知"),
    ]
    assert_rows(run(users.user_recode_upsert, app_users=rows).drop("name"), expected)
