"""Registry of the source tables that the warehouse mirrors, with their schemas.

Schemas follow the source systems' conventions, so each entry lists only its table-specific columns:

* every table starts with the primary key ``id`` and ends with ``cdt`` (created), ``udt`` (updated) and ``remark``;
* ``cid``, ``ciid``, ``eid``, ``pid`` and names ending in ``_id`` are bigint and all other columns are strings,
  unless declared as ``name:type``. Timestamps, whose names end in ``dt``, remain strings until a job parses them.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FREIGHT = "freight"
CRM = "crm"

# Column specs for the freight system's tables.
_FREIGHT_COLUMNS = {
    "tbl_areas": "name pid sname level lng:double lat:double",
    "tbl_charge_standard": (
        "start_area_id stop_area_id first_weight_charge follow_up_weight_charge prescription:bigint"
    ),
    "tbl_codes": "name type:int code code_desc code_type state:bigint cdt udt",
    "tbl_collect_package": "cid eid pkg_id express_bill_id express_bill_number state:int collect_package_dt",
    "tbl_company": (
        "company_name city_id company_number company_addr company_addr_gis company_tel is_sub_company:bigint "
        "state:bigint"
    ),
    "tbl_company_dot_map": "company_id dot_id",
    "tbl_company_transport_route_ma": "company_id transport_route_id",
    "tbl_company_warehouse_map": "company_id warehouse_id",
    "tbl_consumer_sender_info": "ciid pkg_id express_bill_id",
    "tbl_courier": "job_num name tel dot_id state:bigint",
    "tbl_deliver_package": (
        "emp_id waybill_id waybill_number express_bill_id express_bill_number package_id collect_package_dt "
        "rece_type:bigint rece_dt state:int"
    ),
    "tbl_deliver_region": "search_keyword search_assist_keyword area_id fixed_area_id state:bigint",
    "tbl_delivery_record": (
        "cur_warehouse_id:string vehicle_id start_vehicle_dt next_warehouse_id predict_arrivals_dt "
        "actua_arrivals_dt"
    ),
    "tbl_department": "dep_name dep_level:bigint",
    "tbl_dot": (
        "dot_number dot_name dot_addr dot_gis_addr dot_tel company_id manage_area_id manage_area_gis "
        "state:bigint"
    ),
    "tbl_dot_transport_tool": "dot_id transport_tool_id allocate_dt state",
    "tbl_driver": (
        "job_number name gender birathday state:bigint driver_license_number driver_license_type:bigint "
        "get_driver_license_dt car_id"
    ),
    "tbl_emp": "emp_number emp_name emp_gender:bigint emp_birathday state:bigint",
    "tbl_emp_info_map": "company_id dot_id emp_id job_id dep_id",
    "tbl_express_bill": (
        "express_number cid eid order_channel_id order_dt order_terminal_type:int order_terminal_os_type:int "
        "reserve_dt is_collect_package_timeout:int timeout_dt type:int"
    ),
    "tbl_express_package": (
        "scan_gun_id:string name cid weight:double amount:double coupon_id coupon_amount:double "
        "actual_amount:double insured_price:double is_fragile send_address_id recv_address_id"
    ),
    "tbl_fixed_area": "name emp_id operator_dt operator_id gis_fence",
    "tbl_goods_rack": "warehouse_name warehouse_addr warehouse_addr_gis company_id employee_id:string",
    "tbl_job": "job_name job_level:bigint",
    "tbl_out_warehouse": (
        "pw_waybill_id pw_waybill_number ow_dot_id warehouse_id ow_vehicle_id ow_driver_emp_id "
        "ow_follow1_emp_id ow_follow2_emp_id ow_start_dt ow_end_dt ow_position ow_reg_emp_id "
        "ow_reg_scan_gun_id ow_confirm_emp_id ow_confirm_scan_gun_id ow_pre_seal_img ow_receipt_number "
        "ow_receipt_dt"
    ),
    "tbl_out_warehouse_detail": "push_warehouse_id push_warehouse_bill warehouse_id waybill_id pkg_id pkg_desc",
    "tbl_pkg": "pw_bill pw_dot_id warehouse_id",
    "tbl_postal_standard": "name min_weight min_length max_length trajectory",
    "tbl_push_warehouse": "pw_waybill_id pw_waybill_number pw_dot_id warehouse_id",
    "tbl_push_warehouse_detail": (
        "push_warehouse_id push_warehouse_bill warehouse_id pw_start_dt pw_end_dt pack_id pack_desc"
    ),
    "tbl_route": (
        "start_station start_station_area_id start_warehouse_id end_station end_station_area_id "
        "end_warehouse_id mileage_m:int time_consumer_minute:int state:bigint"
    ),
    "tbl_service_evaluation": (
        "express_bill_id:string express_bill:bigint pack_score:bigint delivery_time_score courier_score:bigint"
    ),
    "tbl_store_grid": "warehouse_name warehouse_addr warehouse_addr_gis company_id",
    "tbl_transport_record": (
        "pw_id pw_waybill_id pw_waybill_number ow_id ow_waybill_id ow_waybill_number sw_id ew_id "
        "transport_tool_id pw_driver1_id pw_driver2_id pw_driver3_id ow_driver1_id ow_driver2_id "
        "ow_driver3_id route_id distance:bigint duration:bigint state:int start_vehicle_dt "
        "predict_arrivals_dt actual_arrivals_dt"
    ),
    "tbl_transport_tool": "brand model type:int given_load load_cn_unit load_en_unit buy_dt license_plate state",
    "tbl_vehicle_monitor": "delivery_record:bigint empid:bigint express_bill_id:string",
    "tbl_warehouse": "name addr addr_gis company_id employee_id type:int area is_lease:int",
    "tbl_warehouse_emp": "job_num name birathday tel type:int warehouse_id state:int",
    "tbl_warehouse_rack_map": "warehouse_name warehouse_addr warehouse_addr_gis company_id",
    "tbl_warehouse_receipt": "bill type:int warehouse_id operator_id state:int",
    "tbl_warehouse_receipt_detail": "waybill_id pkg_id receipt_bill_id receipt_bill operator_id state:int",
    "tbl_warehouse_send_vehicle": (
        "out_warehouse_id out_warehouse_waybill_id out_warehouse_waybill_number vehicle_id driver1_id "
        "driver2_id start_vehicle_dt next_warehouse_id predict_arrivals_dt actual_arrivals_dt state:int"
    ),
    "tbl_warehouse_transport_tool": "warehouse_id transport_tool_id allocate_dt state",
    "tbl_warehouse_vehicle_map": "warehouse_id vehicle_id",
    "tbl_waybill": (
        "express_bill_number waybill_number cid eid order_channel_id order_dt order_terminal_type:int "
        "order_terminal_os_type:int reserve_dt is_collect_package_timeout:int pkg_id pkg_number timeout_dt "
        "transform_type:int delivery_customer_name delivery_addr delivery_mobile delivery_tel "
        "receive_customer_name receive_addr receive_mobile receive_tel"
    ),
    "tbl_waybill_line": "waybill_number route_id serial_number transport_tool:int delivery_record_id",
    "tbl_waybill_state_record": (
        "waybill_id waybill_number employee_id:string consignee_id cur_warehouse_id next_warehouse_id "
        "deliverer_id"
    ),
    "tbl_work_time": (
        "name start_dt stop_dt saturday_start_dt saturday_stop_dt sunday_start_dt sunday_stop_dt state:int "
        "company_id operator_id"
    ),
}

# Column specs for the CRM system's tables.
_CRM_COLUMNS = {
    "tbl_address": "name tel mobile detail_addr area_id gis_addr",
    "tbl_consumer_address_map": "consumer_id address_id",
    "tbl_customer": (
        "name tel mobile email type:int is_own_reg:int reg_dt reg_channel_id:string state:int cdt udt "
        "last_login_dt remark"
    ),
}

# Columns present in the freight system and its CDC feed but omitted from snapshots and exports.
_FEED_ONLY_COLUMNS = {
    "tbl_areas": "citycode yzcode mername pinyin",
    "tbl_courier": "birathday pda_num car_id postal_standard_id work_time_id:string",
    "tbl_push_warehouse": (
        "emp_id pw_start_dt pw_end_dt pw_position pw_reg_emp_id ow_reg_emp_scan_gun_id pw_confirm_emp_id "
        "ow_confirm_emp_scan_gun_id pw_box_emp_id pw_box_scan_gun_id pw_after_seal_img pw_receipt_number pw_receipt_dt"
    ),
}

# Tables that do not end with the three standard audit columns, so their specs list every column after ``id``.
_FULLY_LISTED = ("tbl_areas", "tbl_codes", "tbl_customer")

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
}

TABLES_BY_TOPIC = {FREIGHT: tuple(_FREIGHT_COLUMNS), CRM: tuple(_CRM_COLUMNS)}
TABLES = TABLES_BY_TOPIC[FREIGHT] + TABLES_BY_TOPIC[CRM]


class CodeList(IntEnum):
    """Code lists in the ``tbl_codes`` lookup table, identified by its ``type`` column."""

    REGISTRATION_CHANNEL = 1
    PICKUP_STATE = 2
    DELIVERY_STATE = 3
    COURIER_STATE = 4
    ADDRESS_TYPE = 5
    DOT_STATE = 6
    STAFF_STATE = 7
    INSURED = 8
    VEHICLE_TYPE = 9
    VEHICLE_STATE = 10
    WAREHOUSE_TYPE = 11
    RENTED = 12
    SHELF_STATE = 13
    RECEIPT_STATE = 14
    STOCK_MOVEMENT = 15
    CUSTOMER_TYPE = 16
    ORDER_TERMINAL = 17
    ORDER_CHANNEL = 18


def _parse_field(spec: str) -> StructField:
    name, _, type_name = spec.partition(":")
    is_id = name in ("id", "cid", "ciid", "eid", "pid") or name.endswith("_id")
    return StructField(name, _TYPES[type_name or ("bigint" if is_id else "string")])


def topic_of(table: str) -> str:
    """Return the CDC topic for a source table."""
    for topic, tables in TABLES_BY_TOPIC.items():
        if table in tables:
            return topic
    raise ValueError(f"{table} is not a registered source table")


@cache
def schema_of(table: str) -> StructType:
    """Return a source table's declared schema: the columns in its snapshots and exports, which jobs can rely on."""
    table_columns = (_FREIGHT_COLUMNS if topic_of(table) == FREIGHT else _CRM_COLUMNS)[
        table
    ]
    audit_columns = "" if table in _FULLY_LISTED else "cdt udt remark"
    return StructType(
        [_parse_field(spec) for spec in f"id {table_columns} {audit_columns}".split()]
    )


def get_feed_only_columns(table: str) -> list[StructField]:
    return [_parse_field(spec) for spec in _FEED_ONLY_COLUMNS.get(table, "").split()]


@cache
def full_schema_of(table: str) -> StructType:
    """Return a table's schema in its source system and in mirrors, including feed-only columns."""
    return StructType([*schema_of(table), *get_feed_only_columns(table)])
