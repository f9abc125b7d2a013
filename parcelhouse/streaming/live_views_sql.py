"""DuckDB SQL for the final state of the live views after all messages have been processed."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import format_time, valid_time
from parcelhouse.plans.warehouse_sql import code_list_sql
from parcelhouse.sources.feeds_sql import table_changes_sql, image_columns_sql
from parcelhouse.sources.snapshot_sql import source


def _active_rows_sql(table: str) -> str:
    return f"(SELECT {image_columns_sql(table)} FROM {table_changes_sql(table)} WHERE is_last AND op <> 'delete')"


def _first_inserts_sql(table: str) -> str:
    earliest_sql = f"SELECT * FROM {table_changes_sql(table)} WHERE op = 'insert' QUALIFY seq = min(seq) OVER (PARTITION BY id)"
    rows_sql = f"SELECT {image_columns_sql(table)} FROM ({earliest_sql})"
    return (
        f"(SELECT *, epoch({valid_time('cdt')})::BIGINT AS created FROM ({rows_sql}))"
    )


LIVE_BILL_DETAIL_STREAM = f"""
SELECT b.id, b.express_number, b.cid, c.name AS cname, c.type AS ctype, b.eid, e.name AS ename, d.dot_name,
    b.order_channel_id, ch.code_desc AS order_channel_name, b.is_collect_package_timeout,
    {format_time("b.cdt", "%Y-%m-%d")} AS day
FROM {_active_rows_sql("tbl_express_bill")} b
LEFT JOIN tbl_customer c ON c.id = b.cid
LEFT JOIN {source("tbl_courier")} e ON e.id = b.eid
LEFT JOIN {source("tbl_dot")} d ON d.id = e.dot_id
LEFT JOIN {code_list_sql(18)} ch ON ch.code = b.order_channel_id::VARCHAR
"""

WAYBILL_TRACKING_STREAM = f"""
SELECT pw_waybill_number AS waybill_number, count(*) OVER (PARTITION BY pw_waybill_number) AS leg_count,
    id AS record_id, if(has_arrived, 'arrived', 'departed') AS status, if(has_arrived, ew_id, sw_id) AS warehouse_id,
    if(has_arrived, actual_arrivals_dt, start_vehicle_dt) AS since
FROM (SELECT *, {valid_time("actual_arrivals_dt")} IS NOT NULL AS has_arrived FROM {_active_rows_sql("tbl_transport_record")})
WHERE pw_waybill_number IS NOT NULL AND {valid_time("start_vehicle_dt")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pw_waybill_number ORDER BY start_vehicle_dt DESC, id DESC) = 1
"""

BILL_WAYBILL_MATCH_STREAM = f"""
SELECT b.id AS bill_id, b.express_number, count(w.id) AS match_count,
    first(w.id ORDER BY w.created, w.id) AS waybill_id, min(w.created - b.created) AS wait_seconds
FROM {_first_inserts_sql("tbl_express_bill")} b
LEFT JOIN {_first_inserts_sql("tbl_waybill")} w
    ON w.express_bill_number = b.express_number AND w.created - b.created BETWEEN 0 AND 86400
GROUP BY b.id, b.express_number
"""
