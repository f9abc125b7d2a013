"""DuckDB SQL definitions of the detail and summary tables."""

from __future__ import annotations

from collections.abc import Callable

from parcelhouse.functions.duckdb_sql import (
    format_time,
    latest_by_key,
    format_timestamp,
    valid_day,
    valid_time,
)
from parcelhouse.sources.snapshot_sql import source


def code_list_sql(number: int, table: Callable[[str], str] = source) -> str:
    return latest_by_key(f"{table('tbl_codes')} WHERE type = {number}", "code")


def bill_details(table: Callable[[str], str]) -> str:
    return f"""
    SELECT b.id, b.express_number, b.cid, c.name AS cname, a.detail_addr AS caddress, b.eid, e.name AS ename,
        d.id AS dot_id, d.dot_name, co.company_name, b.order_channel_id, ch.code_desc AS order_channel_name,
        b.order_dt, te.code AS order_terminal_type, te.code_desc AS order_terminal_type_name,
        b.order_terminal_os_type, b.reserve_dt, b.is_collect_package_timeout, b.timeout_dt, c.type, b.cdt,
        b.udt, b.remark, {format_time("b.cdt", "%Y-%m-%d")} AS day
    FROM {table("tbl_express_bill")} b
    LEFT JOIN {table("tbl_customer")} c ON c.id = b.cid
    LEFT JOIN {latest_by_key(table("tbl_consumer_address_map"), "consumer_id")} am ON am.consumer_id = c.id
    LEFT JOIN {table("tbl_address")} a ON a.id = am.address_id
    LEFT JOIN {table("tbl_courier")} e ON e.id = b.eid
    LEFT JOIN {latest_by_key(table("tbl_pkg"), "pw_bill")} p ON p.pw_bill = b.express_number
    LEFT JOIN {table("tbl_dot")} d ON d.id = p.pw_dot_id
    LEFT JOIN {latest_by_key(table("tbl_company_dot_map"), "dot_id")} m ON m.dot_id = d.id
    LEFT JOIN {table("tbl_company")} co ON co.id = m.company_id
    LEFT JOIN {code_list_sql(18, table)} ch ON ch.code = b.order_channel_id::VARCHAR
    LEFT JOIN {code_list_sql(17, table)} te ON te.code = b.order_terminal_type::VARCHAR
    """


def _warehouse_owners_sql(table: Callable[[str], str]) -> str:
    return latest_by_key(table("tbl_company_warehouse_map"), "warehouse_id")


EXPRESS_BILL_DETAIL = bill_details(source)


def waybill_details(table: Callable[[str], str]) -> str:
    return f"""
    SELECT w.id, w.express_bill_number, w.waybill_number, w.cid, c.name AS cname, c.type AS ctype,
        ct.code_desc AS ctype_name, w.eid, e.name AS ename, d.id AS dot_id, d.dot_name, a.id AS area_id,
        a.name AS area_name, w.order_channel_id, ch.code_desc AS order_channel_name, w.order_dt,
        w.order_terminal_type, w.order_terminal_os_type, w.reserve_dt, w.is_collect_package_timeout, w.pkg_id,
        w.pkg_number, w.timeout_dt, w.transform_type, w.delivery_addr, w.delivery_customer_name,
        w.delivery_mobile, w.delivery_tel, w.receive_addr, w.receive_customer_name, w.receive_mobile,
        w.receive_tel, w.cdt, w.udt, w.remark, r.sw_id, sw.name AS sw_name, sc.id AS sw_company_id,
        sc.company_name AS sw_company_name, r.ew_id, ew.name AS ew_name, ec.id AS ew_company_id,
        ec.company_name AS ew_company_name, t.id AS tt_id, t.license_plate AS tt_name, r.route_id,
        ro.start_station || ro.end_station AS route_name, {format_time("w.cdt", "%Y%m%d")} AS day
    FROM {table("tbl_waybill")} w
    LEFT JOIN {table("tbl_customer")} c ON c.id = w.cid
    LEFT JOIN {table("tbl_courier")} e ON e.id = w.eid
    LEFT JOIN {table("tbl_dot")} d ON d.id = e.dot_id
    LEFT JOIN {table("tbl_areas")} a ON a.id = d.manage_area_id
    LEFT JOIN {latest_by_key(table("tbl_transport_record"), "pw_waybill_number")} r ON r.pw_waybill_number = w.waybill_number
    LEFT JOIN {table("tbl_warehouse")} sw ON sw.id = r.sw_id
    LEFT JOIN {_warehouse_owners_sql(table)} sm ON sm.warehouse_id = sw.id
    LEFT JOIN {table("tbl_company")} sc ON sc.id = sm.company_id
    LEFT JOIN {table("tbl_warehouse")} ew ON ew.id = r.ew_id
    LEFT JOIN {_warehouse_owners_sql(table)} em ON em.warehouse_id = ew.id
    LEFT JOIN {table("tbl_company")} ec ON ec.id = em.company_id
    LEFT JOIN {table("tbl_transport_tool")} t ON t.id = r.transport_tool_id
    LEFT JOIN {table("tbl_route")} ro ON ro.id = r.route_id
    LEFT JOIN {code_list_sql(16, table)} ct ON ct.code = c.type::VARCHAR
    LEFT JOIN {code_list_sql(18, table)} ch ON ch.code = w.order_channel_id::VARCHAR
    """


WAYBILL_DETAIL = waybill_details(source)


def warehouse_details(table: Callable[[str], str]) -> str:
    return f"""
    SELECT r.id, r.pw_id, r.pw_waybill_id, r.pw_waybill_number, r.ow_id, r.ow_waybill_id, r.ow_waybill_number,
        r.sw_id, sw.name AS sw_name, r.ew_id, r.transport_tool_id, r.pw_driver1_id, r.pw_driver2_id,
        r.pw_driver3_id, r.ow_driver1_id, r.ow_driver2_id, r.ow_driver3_id, r.route_id,
        try_cast(r.distance AS INT) AS distance, try_cast(r.duration AS INT) AS duration, r.state,
        r.start_vehicle_dt, r.predict_arrivals_dt, r.actual_arrivals_dt, r.cdt, r.udt, r.remark,
        co.id AS company_id, co.company_name, a.id AS area_id, a.name AS area_name, p.id AS package_id,
        p.name AS package_name, c.id AS cid, c.name AS cname, ct.code AS ctype, ct.code_desc AS ctype_name,
        d.id AS dot_id, d.dot_name, {format_time("r.cdt", "%Y%m%d")} AS day
    FROM {table("tbl_transport_record")} r
    LEFT JOIN {_warehouse_owners_sql(table)} m ON m.warehouse_id = r.sw_id
    LEFT JOIN {table("tbl_company")} co ON co.id = m.company_id
    LEFT JOIN {table("tbl_areas")} a ON a.id = co.city_id
    LEFT JOIN {table("tbl_warehouse")} sw ON sw.id = r.sw_id
    LEFT JOIN {latest_by_key(table("tbl_push_warehouse"), "warehouse_id")} pw ON pw.warehouse_id = sw.id
    LEFT JOIN {table("tbl_dot")} d ON d.id = pw.pw_dot_id
    LEFT JOIN {latest_by_key(table("tbl_waybill"), "waybill_number")} w ON w.waybill_number = r.pw_waybill_number
    LEFT JOIN {latest_by_key(table("tbl_express_bill"), "express_number")} b ON b.express_number = w.express_bill_number
    LEFT JOIN {latest_by_key(table("tbl_consumer_sender_info"), "ciid")} s ON s.ciid = b.cid
    LEFT JOIN {table("tbl_express_package")} p ON p.id = s.pkg_id
    LEFT JOIN {table("tbl_customer")} c ON c.id = s.ciid
    LEFT JOIN {code_list_sql(16, table)} ct ON ct.code = c.type::VARCHAR
    """


WAREHOUSE_DETAIL = warehouse_details(source)


def shipment_totals_sql(
    condition: str = "true", table: Callable[[str], str] = source
) -> str:
    return f"""
    SELECT s.ciid, min(s.id) AS first_sender_id, max(s.id) AS last_sender_id,
        {format_timestamp(f"min({valid_time('p.cdt')})")} AS first_sender_cdt,
        {format_timestamp(f"max({valid_time('p.cdt')})")} AS last_sender_cdt,
        count(*) AS total_count, sum(p.actual_amount) AS total_amount
    FROM {table("tbl_consumer_sender_info")} s LEFT JOIN {table("tbl_express_package")} p ON p.id = s.pkg_id
    WHERE s.ciid IS NOT NULL AND ({condition})
    GROUP BY s.ciid
    """


CUSTOMER_DETAIL = f"""
SELECT c.id, c.name, c.tel, c.mobile, c.type, ct.code_desc AS type_name, c.is_own_reg, c.reg_dt,
    c.reg_channel_id, c.state, c.cdt, c.udt, c.last_login_dt, c.remark, t.* EXCLUDE (ciid)
FROM tbl_customer c
LEFT JOIN ({shipment_totals_sql()}) t ON t.ciid = c.id
LEFT JOIN {code_list_sql(16)} ct ON ct.code = c.type::VARCHAR
"""


def _integer_part_sql(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^([+-]?\d+)(\.\d+)?$', 1) AS INT)"


def _vehicle_details(
    table: Callable[[str], str], site_type: str, site_columns: str
) -> str:
    return f"""
    SELECT v.id, v.brand, v.model, v.type, vt.code_desc AS type_name,
        {_integer_part_sql("v.given_load")} AS given_load, v.load_cn_unit, v.load_en_unit, v.buy_dt,
        v.license_plate, {_integer_part_sql("v.state")} AS state, vs.code_desc AS state_name, v.cdt, v.udt,
        v.remark, {site_columns}, co.id AS company_id, co.company_name, co.city_id, co.company_number,
        co.company_addr, co.company_addr_gis, co.company_tel, co.is_sub_company,
        {format_time("al.cdt", "%Y%m%d")} AS day
    FROM {table("tbl_transport_tool")} v
    JOIN {latest_by_key(table(f"tbl_{site_type}_transport_tool"), "transport_tool_id")} al ON al.transport_tool_id = v.id
    LEFT JOIN {table(f"tbl_{site_type}")} s ON s.id = al.{site_type}_id
    LEFT JOIN {latest_by_key(table(f"tbl_company_{site_type}_map"), f"{site_type}_id")} m ON m.{site_type}_id = al.{site_type}_id
    LEFT JOIN {table("tbl_company")} co ON co.id = m.company_id
    LEFT JOIN {code_list_sql(9, table)} vt ON vt.code = v.type::VARCHAR
    LEFT JOIN {code_list_sql(10, table)} vs ON vs.code = v.state
    """


def dot_vehicle_details(table: Callable[[str], str]) -> str:
    columns = "s.dot_number, s.dot_name, s.dot_addr, s.dot_gis_addr, s.dot_tel, s.manage_area_id, s.manage_area_gis"
    return _vehicle_details(table, "dot", f"s.id AS dot_id, {columns}")


def warehouse_vehicle_details(table: Callable[[str], str]) -> str:
    columns = "s.id AS ws_id, s.name, s.addr, s.addr_gis, s.employee_id, s.type AS ws_type, s.area, s.is_lease"
    return _vehicle_details(table, "warehouse", columns)


DOT_VEHICLE_DETAIL = dot_vehicle_details(source)
WAREHOUSE_VEHICLE_DETAIL = warehouse_vehicle_details(source)


def _daily_distribution_sql(
    detail_sql: str, with_total: bool = False, with_sum: bool = False, **dimensions: str
) -> str:
    joins = [f"""JOIN (
            SELECT id, {f"sum(n)::BIGINT AS sum_{label}_total," if with_sum else ""}
                max(n) AS max_{label}_total, min(n) AS min_{label}_total,
                floor(avg(n) + 0.5) AS avg_{label}_total
            FROM (SELECT day AS id, count(*) AS n FROM dated GROUP BY day, {column}) GROUP BY id
        ) USING (id)""" for label, column in dimensions.items()]
    return f"""
    WITH dated AS (SELECT * FROM ({detail_sql}) WHERE day IS NOT NULL)
    SELECT * FROM (SELECT day AS id {", count(*) AS total" if with_total else ""} FROM dated GROUP BY day)
    {" ".join(joins)}
    """


def bill_summaries(detail_sql: str) -> str:
    return _daily_distribution_sql(
        detail_sql,
        with_total=True,
        type="type",
        dot="dot_id",
        channel="order_channel_id",
        terminal="order_terminal_type",
    )


def waybill_summaries(detail_sql: str) -> str:
    location_dims = {"area": "area_id", "company": "sw_company_name", "dot": "dot_id"}
    return _daily_distribution_sql(
        detail_sql,
        with_total=True,
        **location_dims,
        route="route_id",
        tool="tt_id",
        ctype="ctype",
    )


def warehouse_summaries(detail_sql: str) -> str:
    location_dims = {"sw": "sw_id", "dot": "dot_id", "route": "route_id"}
    return _daily_distribution_sql(
        detail_sql,
        **location_dims,
        ctype="ctype",
        package="package_id",
        area="area_id",
        company="company_id",
    )


def vehicle_summaries(detail_sql: str, site_type: str) -> str:
    return _daily_distribution_sql(
        detail_sql,
        with_sum=True,
        **{site_type: f"{site_type}_id"},
        city="city_id",
        company="company_id",
    )


EXPRESS_BILL_SUMMARY = bill_summaries(EXPRESS_BILL_DETAIL)
WAYBILL_SUMMARY = waybill_summaries(WAYBILL_DETAIL)
WAREHOUSE_SUMMARY = warehouse_summaries(WAREHOUSE_DETAIL)
DOT_VEHICLE_SUMMARY = vehicle_summaries(DOT_VEHICLE_DETAIL, "dot")
WAREHOUSE_VEHICLE_SUMMARY = vehicle_summaries(WAREHOUSE_VEHICLE_DETAIL, "ws")

# Customer summary metrics. Input rows need run_date, registered and last_sent dates, plus shipment totals.
CUSTOMER_FIGURES = """
    count(customer_id) AS customer_count,
    count(*) FILTER (registered = run_date - 1) AS addition_customer_count,
    count(*) FILTER (run_date - last_sent <= 180) / nullif(count(customer_id), 0) AS preserve_rate,
    count(*) FILTER (run_date - last_sent <= 10) AS active_customer_count,
    count(*) FILTER (registered BETWEEN date_trunc('month', run_date) AND run_date)
        AS month_of_new_customer_count,
    count(*) FILTER (run_date - last_sent BETWEEN 90 AND 180) AS sleep_customer_count,
    count(*) FILTER (run_date - last_sent >= 270) AS lose_customer_count,
    count(total_count) AS customer_bill_count,
    sum(total_amount) / sum(total_count) AS customer_avg_amount,
    sum(total_count) / nullif(count(total_count), 0) AS avg_customer_bill_count
"""


def customer_summary(detail_sql: str, run_date: str) -> str:
    return f"""
    SELECT '{run_date.replace("-", "")}' AS id, {CUSTOMER_FIGURES}
    FROM (
        SELECT id AS customer_id, DATE '{run_date}' AS run_date, {valid_day("reg_dt")} AS registered,
            {valid_day("last_sender_cdt")} AS last_sent, total_count, total_amount
        FROM ({detail_sql})
    )
    """


CUSTOMER_SUMMARY = customer_summary(CUSTOMER_DETAIL, "2024-03-15")
