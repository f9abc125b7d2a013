"""DuckDB SQL for the results of the scheduled warehouse runs on 2024-03-15."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import valid_day
from parcelhouse.plans import warehouse_sql as tables


def _table_stats_sql(name: str, query: str, day_column: str | None) -> str:
    day_stats = (
        f"min({day_column}), max({day_column}), count(*) - count({day_column})"
        if day_column
        else "NULL, NULL, NULL"
    )
    return f"SELECT '{name}', '{'dwd' if name.endswith('_detail') else 'dws'}', count(*), {day_stats} FROM ({query})"


_TABLE_STATS = " UNION ALL ".join(
    [
        _table_stats_sql("express_bill_detail", tables.EXPRESS_BILL_DETAIL, "day"),
        _table_stats_sql("waybill_detail", tables.WAYBILL_DETAIL, "day"),
        _table_stats_sql("warehouse_detail", tables.WAREHOUSE_DETAIL, "day"),
        _table_stats_sql("customer_detail", tables.CUSTOMER_DETAIL, None),
        _table_stats_sql("dot_vehicle_detail", tables.DOT_VEHICLE_DETAIL, "day"),
        _table_stats_sql(
            "warehouse_vehicle_detail", tables.WAREHOUSE_VEHICLE_DETAIL, "day"
        ),
        _table_stats_sql("express_bill_summary", tables.EXPRESS_BILL_SUMMARY, "id"),
        _table_stats_sql("waybill_summary", tables.WAYBILL_SUMMARY, "id"),
        _table_stats_sql("warehouse_summary", tables.WAREHOUSE_SUMMARY, "id"),
        _table_stats_sql("customer_summary", tables.CUSTOMER_SUMMARY, "id"),
        _table_stats_sql("dot_vehicle_summary", tables.DOT_VEHICLE_SUMMARY, "id"),
        _table_stats_sql(
            "warehouse_vehicle_summary", tables.WAREHOUSE_VEHICLE_SUMMARY, "id"
        ),
    ]
)

FULL_WAREHOUSE_RUN = f"""
SELECT * FROM ({_TABLE_STATS}) t(table_name, layer, row_count, first_day, last_day, undated_rows)
"""

EXPRESS_BILL_DAILY_RUN = (
    f"SELECT * FROM ({tables.EXPRESS_BILL_SUMMARY}) WHERE id <= '2024-03-14'"
)

WAYBILL_DAILY_RUN = f"SELECT * FROM ({tables.WAYBILL_SUMMARY}) WHERE id BETWEEN '20240308' AND '20240314'"

WAREHOUSE_DAILY_RUN = f"""
SELECT id, pw_waybill_number, sw_id, sw_name, route_id, company_id, area_id, package_id, cid, ctype, dot_id,
    cdt, day
FROM ({tables.WAREHOUSE_DETAIL}) WHERE left(cdt, 10) = '2024-03-14'
"""

_IS_COUNTED_SHIPMENT = (
    f"{valid_day('s.cdt')} < DATE '2024-03-14' OR left(s.cdt, 10) = '2024-03-14'"
)

CUSTOMER_DAILY_RUN = f"""
SELECT c.id, t.* EXCLUDE (ciid),
    (SELECT count(*) FROM tbl_consumer_sender_info s WHERE s.ciid = c.id AND left(s.cdt, 10) = '2024-03-14')
        AS added_count
FROM tbl_customer c LEFT JOIN ({tables.shipment_totals_sql(_IS_COUNTED_SHIPMENT)}) t ON t.ciid = c.id
"""
