"""DuckDB SQL for applying CDC feeds to snapshot tables."""

from __future__ import annotations

from parcelhouse.sources.feeds_sql import table_changes_sql, current, image_columns_sql
from parcelhouse.sources.registry import schema_of

EXPRESS_BILL_SNAPSHOT_MERGE = f"SELECT * FROM {current('tbl_express_bill')}"

_PATCHED_COLUMNS = ", ".join(f"""coalesce(
        (SELECT arg_max([u.{name}], seq) FROM updates u WHERE u.id = c.id AND list_contains(given, '{name}')),
        [c.{name}]
    )[1] AS {name}""" for name in schema_of("tbl_customer").names[1:])

CUSTOMER_PARTIAL_UPDATE = f"""
WITH updates AS (
    SELECT {image_columns_sql("tbl_customer")}, seq, json_keys(json_extract(doc, '/old/' || row_no)) AS given
    FROM {table_changes_sql("tbl_customer")} WHERE op = 'update'
)
SELECT c.id, {_PATCHED_COLUMNS} FROM tbl_customer c
"""

WAYBILL_DELETE_BY_KEY = f"""
SELECT id, waybill_number, express_bill_number, cid, cdt, udt FROM tbl_waybill
WHERE id NOT IN (SELECT id FROM {table_changes_sql("tbl_waybill")} WHERE op = 'delete')
"""

PACKAGE_APPLY_OPS = f"""
WITH steps AS (
    SELECT *, 0 AS seq, 'insert' AS op FROM tbl_express_package
    UNION ALL SELECT {image_columns_sql("tbl_express_package")}, seq, op FROM {table_changes_sql("tbl_express_package")}
)
SELECT * EXCLUDE (seq, op) FROM steps
WINDOW of_row AS (PARTITION BY id)
QUALIFY seq = max(seq) OVER of_row AND arg_max(op, seq) FILTER (op <> 'update') OVER of_row = 'insert'
"""

_LEG_COLUMNS = (
    "pw_waybill_number, sw_id, ew_id, transport_tool_id, state, actual_arrivals_dt, udt"
)

TRANSPORT_POINT_IN_TIME = f"""
WITH last_change AS (
    SELECT * FROM {table_changes_sql("tbl_transport_record")} WHERE op_ts < '2024-03-18 12:00:00'
    QUALIFY seq = max(seq) OVER (PARTITION BY id)
)
SELECT id, msg_id, {image_columns_sql("tbl_transport_record", _LEG_COLUMNS.split(", "))} FROM last_change WHERE op <> 'delete'
UNION ALL SELECT id, NULL, {_LEG_COLUMNS} FROM tbl_transport_record WHERE id NOT IN (SELECT id FROM last_change)
"""

CUSTOMER_CHANGE_HISTORY = f"""
WITH events AS (
    SELECT {image_columns_sql("tbl_customer", ["id", "name", "mobile", "type", "state"])}, seq, op, es
    FROM {table_changes_sql("tbl_customer")}
    UNION ALL SELECT id, name, mobile, type, state, 0, 'insert', NULL FROM tbl_customer
),
compared AS (
    SELECT *, coalesce(lag(op) OVER w, 'delete') <> 'delete' AS was_open,
        lag((name, mobile, type, state)) OVER w IS DISTINCT FROM (name, mobile, type, state) AS differs
    FROM events WINDOW w AS (PARTITION BY id ORDER BY seq)
),
effective AS (
    SELECT *, lead(es) OVER w AS valid_to_ms, lead(seq) OVER w IS NULL AS is_current
    FROM compared WHERE CASE op WHEN 'delete' THEN was_open ELSE differs OR NOT was_open END
    WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS version_no, name, mobile, type, state,
    es AS valid_from_ms, valid_to_ms, is_current
FROM effective WHERE op <> 'delete'
"""
