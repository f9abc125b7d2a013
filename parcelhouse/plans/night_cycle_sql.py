"""DuckDB SQL for the summaries after an initial load on 2024-03-15 and the nightly cycle on 2024-03-16."""

from __future__ import annotations

from collections.abc import Callable

from parcelhouse.plans import warehouse_sql as tables
from parcelhouse.sources.feeds_sql import current
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES
from parcelhouse.sources.snapshot_sql import source


def _nightly_table_name(table: str) -> str:
    return f"tonight_{table}"


def _upsert_previous_day_sql(build_detail_sql: Callable) -> str:
    return f"""
    WITH yesterday AS (SELECT * FROM ({build_detail_sql(_nightly_table_name)}) WHERE left(cdt, 10) = '2024-03-15')
    SELECT * FROM ({build_detail_sql(source)}) WHERE id NOT IN (SELECT id FROM yesterday) UNION ALL SELECT * FROM yesterday
    """


_IS_NEW_SHIPMENT = "left(s.cdt, 10) = '2024-03-15' AND s.id NOT IN (SELECT id FROM tbl_consumer_sender_info)"

_CUSTOMERS = f"""
SELECT id, CASE WHEN c.id IS NULL THEN old.reg_dt ELSE c.reg_dt END AS reg_dt,
    greatest(old.last_sender_cdt, t.last_sender_cdt) AS last_sender_cdt,
    list_sum([old.total_count, t.total_count]) AS total_count,
    list_sum([old.total_amount, t.total_amount]) AS total_amount
FROM ({tables.CUSTOMER_DETAIL}) old FULL JOIN {_nightly_table_name("tbl_customer")} c USING (id)
LEFT JOIN ({tables.shipment_totals_sql(_IS_NEW_SHIPMENT, _nightly_table_name)}) t ON t.ciid = c.id
"""

_SUMMARIES = {
    "express_bill": tables.bill_summaries(
        _upsert_previous_day_sql(tables.bill_details)
    ),
    "waybill": tables.waybill_summaries(
        _upsert_previous_day_sql(tables.waybill_details)
    ),
    "warehouse": tables.warehouse_summaries(
        _upsert_previous_day_sql(tables.warehouse_details)
    ),
    "customer": f"{tables.CUSTOMER_SUMMARY} UNION ALL {tables.customer_summary(_CUSTOMERS, '2024-03-16')}",
    "dot_vehicle": tables.vehicle_summaries(
        tables.dot_vehicle_details(_nightly_table_name), "dot"
    ),
    "warehouse_vehicle": tables.vehicle_summaries(
        tables.warehouse_vehicle_details(_nightly_table_name), "ws"
    ),
}

_UNPIVOTED_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{name}_summary' AS table_name, * FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (id))))"""
    for name, query in _SUMMARIES.items()
)

WAREHOUSE_NIGHT_CYCLE = f"""
WITH cdc_messages AS (SELECT * FROM main.cdc_messages WHERE arrived_at < '2024-03-16'),
{", ".join(f"{_nightly_table_name(table)} AS MATERIALIZED {current(table)}" for table in SNAPSHOT_TABLES)}
{_UNPIVOTED_SUMMARIES}
"""
