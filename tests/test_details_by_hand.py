"""Check detail and summary tables against hand-calculated rows. All names are fictional."""

from datetime import date

import pytest

from parcelhouse.plans.warehouse import (
    TRANSPORT_RECORDS,
    WAREHOUSE_VEHICLES,
    WAYBILLS,
    Warehouse,
)
from parcelhouse.sources.snapshot import Snapshot
from tests.support import assert_rows, make_records, write_data_folder

NOON = "2024-03-14 12:00:00"
TABLES = {
    "tbl_codes": make_records(
        "id type code code_desc",
        *[
            (1, 16, "1", "outdated"),
            (2, 16, "1", "firm"),
            (3, 18, "1", "app"),
            (4, 9, "1", "van"),
        ],
        (5, 10, "sold", "sold off"),
    ),
    "tbl_areas": make_records("id name", (1, "North"), (2, "Harbour City")),
    "tbl_company": make_records(
        "id company_name city_id", (1, "Former", 1), (2, "Owner", 2)
    ),
    "tbl_company_warehouse_map": make_records(
        "id company_id warehouse_id", (1, 1, 1), (2, 2, 1), (3, 1, 9)
    ),
    "tbl_warehouse": make_records("id name company_id", (1, "Hub", 1), (2, "Depot", 1)),
    "tbl_dot": make_records(
        "id dot_name manage_area_id", (1, "Corner", 1), (2, "Dock", 7)
    ),
    "tbl_courier": make_records("id name dot_id", (1, "Kim", 1), (2, "Lou", 8)),
    "tbl_route": make_records(
        "id start_station end_station", (1, "A", "B"), (2, "A", None)
    ),
    "tbl_transport_tool": make_records(
        "id license_plate type state", (1, "P-1", 1, "sold"), (2, "P-2", 5, "1")
    ),
    "tbl_push_warehouse": make_records(
        "id warehouse_id pw_dot_id", (1, 1, 1), (2, 1, 2), (3, 9, 1)
    ),
    "tbl_customer": make_records("id name type", (1, "Ada", 1), (2, "Bo", 4)),
    "tbl_express_package": make_records("id name", (1, "tea"), (2, "books")),
    "tbl_consumer_sender_info": make_records(
        "id ciid pkg_id", (1, 1, 1), (2, 1, 2), (3, 3, 1)
    ),
    "tbl_express_bill": make_records(
        "id express_number cid", (1, "E1", 2), (2, "E1", 1), (3, "E2", 3), (4, None, 1)
    ),
    "tbl_waybill": make_records(
        "id waybill_number express_bill_number cid eid order_channel_id cdt",
        *[(1, "W1", "E1", 1, 1, 1, NOON), (2, "W2", "E2", 2, 2, 2, NOON)],
        *[
            (3, "w1", None, None, None, None, NOON),
            (4, None, "E1", 1, 1, 1, "2024/3/14 9:05"),
        ],
    ),
    "tbl_transport_record": make_records(
        "id pw_waybill_number sw_id ew_id route_id transport_tool_id distance cdt",
        *[(1, "W1", 2, 1, 2, 2, 5, NOON), (2, "W1", 1, 2, 1, 1, 2**31, NOON)],
        *[(3, "W2", 9, None, 2, 7, 0, NOON), (4, None, 1, 1, 1, 1, None, NOON)],
    ),
    "tbl_warehouse_transport_tool": make_records(
        "id transport_tool_id warehouse_id cdt",
        (1, 1, 2, "2024-01-01 00:00:00"),
        (2, 1, 1, NOON),
        (3, 2, 9, NOON),
    ),
}


@pytest.fixture
def built(spark, tmp_path):
    def build_tables(subject):
        warehouse = Warehouse(
            Snapshot(spark, write_data_folder(tmp_path / "in", **TABLES)),
            str(tmp_path / "out"),
        )
        summary_df = warehouse.load(subject, date(2024, 3, 15)).read()
        return warehouse.detail(subject).read(), summary_df

    return build_tables


def test_waybills_use_latest_leg_and_ids_from_matched_rows(built):
    detail_df, summary_df = built(WAYBILLS)
    assert_rows(
        detail_df.select(
            "id cname ctype_name ename dot_id area_name order_channel_name day".split()
        ),
        [
            (1, "Ada", "firm", "Kim", 1, "North", "app", "20240314"),
            (2, "Bo", None, "Lou", None, None, None, "20240314"),
            (3, None, None, None, None, None, None, "20240314"),
            (4, "Ada", "firm", "Kim", 1, "North", "app", None),
        ],
    )
    assert_rows(
        detail_df.select(
            "id sw_id sw_name sw_company_name ew_name ew_company_id tt_id route_id route_name".split()
        ),
        [
            (1, 1, "Hub", "Owner", "Depot", None, 1, 1, "AB"),
            (2, 9, None, None, None, None, None, 2, None),
            (3, *[None] * 8),
            (4, *[None] * 8),
        ],
    )
    two_group_stats = (2, 1, 2.0)
    three_group_stats = (1, 1, 1.0)
    assert_rows(
        summary_df,
        [
            (
                "20240314",
                3,
                *two_group_stats * 3,
                *three_group_stats,
                *two_group_stats,
                *three_group_stats,
            )
        ],
    )


def test_legs_join_sender_by_customer_and_resolve_company_when_warehouse_is_missing(
    built,
):
    detail_df, summary_df = built(TRANSPORT_RECORDS)
    assert_rows(
        detail_df.select(
            "id sw_name company_name area_name dot_name package_name cid ctype ctype_name distance".split()
        ),
        [
            (1, "Depot", None, None, None, "books", 1, "1", "firm", 5),
            (2, "Hub", "Owner", "Harbour City", "Dock", "books", 1, "1", "firm", None),
            (3, None, "Former", "North", None, "tea", None, None, None, 0),
            (4, "Hub", "Owner", "Harbour City", "Dock", None, None, None, None, None),
        ],
    )
    three_group_stats = (2, 1, 1.0)
    two_group_stats = (2, 2, 2.0)
    assert_rows(
        summary_df,
        [
            (
                "20240314",
                *three_group_stats,
                *two_group_stats * 3,
                *three_group_stats * 3,
            )
        ],
    )


def test_warehouse_vehicles_are_counted_once_on_latest_allocation_date(built):
    detail_df, summary_df = built(WAREHOUSE_VEHICLES)
    assert_rows(
        detail_df.select(
            "id type_name state state_name ws_id name company_name day".split()
        ),
        [
            (1, "van", None, "sold off", 1, "Hub", "Owner", "20240314"),
            (2, None, 1, *[None] * 3, "Former", "20240314"),
        ],
    )
    assert_rows(summary_df, [("20240314", *(2, 1, 1, 1.0) * 3)])
