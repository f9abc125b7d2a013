"""The detail layer: each fact widened with the names and owners behind its ids, still one row per fact.

Lookups into tables that grow with the business come first, while the rows are narrow, and are combined so
that the facts are shuffled as rarely as possible. The small network tables follow in the last stage.
Where ``tasks`` is given, the facts are shuffled to that many, so that each holds a bounded share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from parcelhouse.functions.text import whole_part
from parcelhouse.functions.times import format_date, time_text, valid_time
from parcelhouse.operators.joins import (
    SkewedKey,
    UniqueKey,
    join_on_keys,
    lookup,
    deduplicate_by_key,
)
from parcelhouse.plans.lookups import (
    identity_mapping,
    with_code,
    with_company,
    with_courier_dot,
    with_latest_leg,
    with_route_name,
    with_warehouse,
)
from parcelhouse.sizing import ensure_parallelism
from parcelhouse.sources.registry import CodeList
from parcelhouse.sources.snapshot import Sources

BILL_COLUMNS = """
    id express_number cid cname caddress eid ename dot_id dot_name company_name order_channel_id
    order_channel_name order_dt order_terminal_type order_terminal_type_name order_terminal_os_type reserve_dt
    is_collect_package_timeout timeout_dt type cdt udt remark
""".split()

WAYBILL_COLUMNS = """
    id express_bill_number waybill_number cid cname ctype ctype_name eid ename dot_id dot_name area_id
    area_name order_channel_id order_channel_name order_dt order_terminal_type order_terminal_os_type
    reserve_dt is_collect_package_timeout pkg_id pkg_number timeout_dt transform_type delivery_addr
    delivery_customer_name delivery_mobile delivery_tel receive_addr receive_customer_name receive_mobile
    receive_tel cdt udt remark sw_id sw_name sw_company_id sw_company_name ew_id ew_name ew_company_id
    ew_company_name tt_id tt_name route_id route_name
""".split()

RECORD_COLUMNS = """
    id pw_id pw_waybill_id pw_waybill_number ow_id ow_waybill_id ow_waybill_number sw_id sw_name ew_id
    transport_tool_id pw_driver1_id pw_driver2_id pw_driver3_id ow_driver1_id ow_driver2_id ow_driver3_id
    route_id distance duration state start_vehicle_dt predict_arrivals_dt actual_arrivals_dt cdt udt remark
    company_id company_name area_id area_name package_id package_name cid cname ctype ctype_name dot_id
    dot_name
""".split()

CUSTOMER_COLUMNS = """
    id name tel mobile type type_name is_own_reg reg_dt reg_channel_id state cdt udt last_login_dt remark
""".split()
TOTALS_COLUMNS = """
    first_sender_id last_sender_id first_sender_cdt last_sender_cdt total_count total_amount
""".split()

VEHICLE_COLUMNS = """
    id brand model type type_name given_load load_cn_unit load_en_unit buy_dt license_plate state state_name
    cdt udt remark
""".split()
DOT_COLUMNS = {
    "dot_id": "id",
    **identity_mapping("dot_number", "dot_name", "dot_addr", "dot_gis_addr", "dot_tel"),
    **identity_mapping("manage_area_id", "manage_area_gis"),
}
WAREHOUSE_COLUMNS = {
    "ws_id": "id",
    **identity_mapping("name", "addr", "addr_gis", "employee_id"),
    "ws_type": "type",
    **identity_mapping("area", "is_lease"),
}
COMPANY_COLUMNS = {
    "company_id": "id",
    **identity_mapping(
        "company_name", "city_id", "company_number", "company_addr", "company_addr_gis"
    ),
    **identity_mapping("company_tel", "is_sub_company"),
}


def widen_express_bills(
    bills: DataFrame, sources: Sources, tasks: int | None = None
) -> DataFrame:
    """Bills with their customer, address, courier, scanning dot, company and code names.

    ``type`` becomes the customer's type, and ``order_terminal_type`` is null where its code is unlisted.
    """
    homes = deduplicate_by_key(
        sources.table("tbl_consumer_address_map"), "consumer_id", "address_id"
    )
    homes = lookup(
        homes, "address_id", sources.table("tbl_address"), address="detail_addr"
    )
    customers = lookup(
        sources.table("tbl_customer"),
        UniqueKey("id"),
        homes,
        "consumer_id",
        address="address",
    )
    scans = deduplicate_by_key(sources.table("tbl_pkg"), "pw_bill", "pw_dot_id")

    rows = (
        ensure_parallelism(bills, "id")
        .drop("type")
        .withColumnRenamed("order_terminal_type", "terminal")
    )
    rows = lookup(
        rows,
        SkewedKey(bills, "express_number", tasks=tasks),
        scans,
        "pw_bill",
        scanned_at="pw_dot_id",
    )
    rows = lookup(
        rows,
        SkewedKey(bills, "cid", tasks=tasks),
        customers,
        cname="name",
        type="type",
        caddress="address",
    )
    rows = lookup(rows, "eid", sources.table("tbl_courier"), ename="name")
    rows = lookup(
        rows, "scanned_at", sources.table("tbl_dot"), dot_id="id", dot_name="dot_name"
    )
    rows = with_company(rows, "dot_id", sources, "dot", company_name="company_name")
    rows = with_code(
        rows,
        "order_channel_id",
        sources,
        CodeList.ORDER_CHANNEL,
        order_channel_name="code_desc",
    )
    terminal = {"order_terminal_type": "code", "order_terminal_type_name": "code_desc"}
    rows = with_code(rows, "terminal", sources, CodeList.ORDER_TERMINAL, **terminal)
    return rows.selectExpr(*BILL_COLUMNS).withColumn("day", format_date("cdt"))


def widen_waybills(
    waybills: DataFrame, sources: Sources, tasks: int | None = None
) -> DataFrame:
    """Waybills with their customer, courier and area, and the warehouses, vehicle and route of the newest leg."""
    by_customer, by_number = (
        SkewedKey(waybills, key, tasks=tasks) for key in ("cid", "waybill_number")
    )
    rows = ensure_parallelism(waybills, "id")
    vehicle = {"tt_id": "id", "tt_name": "license_plate"}
    rows = lookup(
        rows, by_customer, sources.table("tbl_customer"), cname="name", ctype="type"
    )
    rows = with_latest_leg(
        rows, sources, "sw_id", "ew_id", "route_id", vehicle=vehicle, key=by_number
    )
    rows = with_courier_dot(rows, sources)
    rows = lookup(
        rows,
        "manage_area_id",
        sources.table("tbl_areas"),
        area_id="id",
        area_name="name",
    )
    rows = with_warehouse(rows, "sw", sources)
    rows = with_warehouse(rows, "ew", sources)
    rows = with_route_name(rows, sources)
    rows = with_code(
        rows, "ctype", sources, CodeList.CUSTOMER_TYPE, ctype_name="code_desc"
    )
    rows = with_code(
        rows,
        "order_channel_id",
        sources,
        CodeList.ORDER_CHANNEL,
        order_channel_name="code_desc",
    )
    return rows.selectExpr(*WAYBILL_COLUMNS).withColumn("day", format_date("cdt", ""))


def _get_senders_by_waybill_number(sources: Sources) -> DataFrame:
    """For each waybill number: the customer on its bill, and the package of their newest sender row."""
    sender_rows, bills, waybills = map(
        sources.table, ("tbl_consumer_sender_info", "tbl_express_bill", "tbl_waybill")
    )
    senders = deduplicate_by_key(sender_rows, "ciid", "pkg_id")
    senders = lookup(
        senders,
        UniqueKey("ciid"),
        sources.table("tbl_customer"),
        cid="id",
        cname="name",
        type="type",
    )
    by_package = SkewedKey(sender_rows, "pkg_id", spread_by="ciid")
    package = {"package_id": "id", "package_name": "name"}
    senders = lookup(
        senders, by_package, sources.table("tbl_express_package"), **package
    )

    numbers = deduplicate_by_key(waybills, "waybill_number", "express_bill_number")
    by_bill = SkewedKey(waybills, "express_bill_number", spread_by="waybill_number")
    numbers = lookup(
        numbers,
        by_bill,
        deduplicate_by_key(bills, "express_number", "cid"),
        "express_number",
        ciid="cid",
    )
    by_customer = SkewedKey(
        bills.selectExpr("cid AS ciid"), "ciid", spread_by="waybill_number"
    )
    sender = identity_mapping("package_id", "package_name", "cid", "cname", "type")
    return lookup(numbers, by_customer, senders, "ciid", **sender)


def widen_transport_records(
    records: DataFrame, sources: Sources, tasks: int | None = None
) -> DataFrame:
    """Legs with their start warehouse, its company, city and receiving dot, and the sender and package."""
    sender = identity_mapping("package_id", "package_name", "cid", "cname", "type")
    senders = _get_senders_by_waybill_number(sources)
    rows = lookup(
        records,
        SkewedKey(records, "pw_waybill_number", tasks=tasks),
        senders,
        "waybill_number",
        **sender,
    )

    receipts = deduplicate_by_key(
        sources.table("tbl_push_warehouse"), "warehouse_id", "pw_dot_id"
    )
    rows = lookup(
        rows, "sw_id", sources.table("tbl_warehouse"), warehouse_id="id", sw_name="name"
    )
    rows = lookup(rows, "warehouse_id", receipts, "warehouse_id", pw_dot_id="pw_dot_id")
    rows = lookup(
        rows, "pw_dot_id", sources.table("tbl_dot"), dot_id="id", dot_name="dot_name"
    )
    company = {"company_id": "id", **identity_mapping("company_name", "city_id")}
    rows = with_company(rows, "sw_id", sources, "warehouse", **company)
    rows = lookup(
        rows, "city_id", sources.table("tbl_areas"), area_id="id", area_name="name"
    )
    rows = with_code(
        rows,
        "type",
        sources,
        CodeList.CUSTOMER_TYPE,
        ctype="code",
        ctype_name="code_desc",
    )
    rows = rows.withColumns(
        {name: col(name).try_cast("int") for name in ("distance", "duration")}
    )
    return rows.selectExpr(*RECORD_COLUMNS).withColumn("day", format_date("cdt", ""))


def with_package(sender_rows: DataFrame, sources: Sources) -> DataFrame:
    """Sender rows with their package's ``sent_at`` (its ``cdt``, if a valid time) and ``amount`` paid."""
    packages = sources.table("tbl_express_package").withColumn(
        "sent_at", valid_time("cdt")
    )
    return lookup(
        sender_rows,
        SkewedKey(sender_rows, "pkg_id"),
        packages,
        sent_at="sent_at",
        amount="actual_amount",
    )


def compute_shipment_totals(sender_rows: DataFrame, sources: Sources) -> DataFrame:
    """Per customer ``ciid``: their first and last sending, the number of sendings and the amount paid."""
    return (
        with_package(sender_rows.where("ciid IS NOT NULL"), sources)
        .groupBy("ciid")
        .agg(
            F.min("id").alias("first_sender_id"),
            F.max("id").alias("last_sender_id"),
            time_text(F.min("sent_at")).alias("first_sender_cdt"),
            time_text(F.max("sent_at")).alias("last_sender_cdt"),
            count("*").alias("total_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def with_shipment_totals(
    customers: DataFrame, sources: Sources, totals: DataFrame | None = None
) -> DataFrame:
    """Add the sending totals (by default over all sender rows), which are null for who never sent."""
    if totals is None:
        totals = compute_shipment_totals(
            sources.table("tbl_consumer_sender_info"), sources
        )
    return lookup(
        customers, UniqueKey("id"), totals, "ciid", **identity_mapping(*TOTALS_COLUMNS)
    )


def with_customer_type_name(customers: DataFrame, sources: Sources) -> DataFrame:
    """Customers with the name of their type."""
    return with_code(
        customers, "type", sources, CodeList.CUSTOMER_TYPE, type_name="code_desc"
    )


def widen_customers(
    customers: DataFrame, sources: Sources, totals: DataFrame | None = None
) -> DataFrame:
    """Customers with their sending totals and the name of their type."""
    rows = with_customer_type_name(
        with_shipment_totals(customers, sources, totals), sources
    )
    return rows.selectExpr(*CUSTOMER_COLUMNS, *TOTALS_COLUMNS)


def allocations_without_vehicle(allocations: DataFrame, sources: Sources) -> DataFrame:
    """Allocations that can have no detail row, because the vehicle details are keyed by vehicle."""
    vehicles = sources.table("tbl_transport_tool").selectExpr("id AS transport_tool_id")
    return join_on_keys(allocations, vehicles, ["transport_tool_id"], "left_anti")


def _enrich_vehicles(
    allocations: DataFrame, sources: Sources, site: str, columns: dict[str, str]
) -> DataFrame:
    current = deduplicate_by_key(allocations, "transport_tool_id", f"{site}_id", "cdt")
    current = current.selectExpr(
        "transport_tool_id AS id", f"{site}_id AS site_id", "cdt AS allocated"
    )
    rows = sources.table("tbl_transport_tool").join(current, "id")
    rows = lookup(rows, "site_id", sources.table(f"tbl_{site}"), **columns)
    rows = with_company(rows, "site_id", sources, site, **COMPANY_COLUMNS)
    rows = with_code(
        rows, "type", sources, CodeList.VEHICLE_TYPE, type_name="code_desc"
    )
    rows = with_code(
        rows, "state", sources, CodeList.VEHICLE_STATE, state_name="code_desc"
    )
    numbers = {name: whole_part(name) for name in ("given_load", "state")}
    rows = rows.withColumns({**numbers, "day": format_date("allocated", "")})
    return rows.selectExpr(*VEHICLE_COLUMNS, *columns, *COMPANY_COLUMNS, "day")


def widen_dot_vehicles(allocations: DataFrame, sources: Sources) -> DataFrame:
    """Each vehicle that was allocated to a dot, with the dot and company of its newest allocation."""
    return _enrich_vehicles(allocations, sources, "dot", DOT_COLUMNS)


def widen_warehouse_vehicles(allocations: DataFrame, sources: Sources) -> DataFrame:
    """Each vehicle that was allocated to a warehouse, with the site and company of its newest allocation."""
    return _enrich_vehicles(allocations, sources, "warehouse", WAREHOUSE_COLUMNS)
