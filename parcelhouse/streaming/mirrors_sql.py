"""DuckDB reference queries for the contents of the mirrors after all CDC messages are applied."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import trim_text
from parcelhouse.sources.feeds_sql import (
    ALL_CHANGES,
    CHANGES_BY_TOPIC,
    table_changes_sql,
    field,
    image_columns_sql,
)
from parcelhouse.sources.registry import CRM, FREIGHT, TABLES_BY_TOPIC

# tbl_areas has no cdt, udt or remark column, and tbl_codes has no remark column.
_CDT, _UDT = (
    f"CASE WHEN table_name <> 'tbl_areas' THEN {field(name)} END"
    for name in ("cdt", "udt")
)
_REMARK = (
    f"CASE WHEN table_name NOT IN ('tbl_areas', 'tbl_codes') THEN {field('remark')} END"
)

ODS_MIRROR_STREAM = f"""
SELECT table_name, id, msg_id, op, {_CDT} AS cdt, {_UDT} AS udt, {_REMARK} AS remark
FROM {CHANGES_BY_TOPIC[FREIGHT]} WHERE is_last AND op <> 'delete'
"""


def _latest_changes_sql(*tables: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT table_name, msg_id, op, {image_columns_sql(table)} FROM {table_changes_sql(table)} WHERE is_last"
        for table in tables
    )


CRM_MIRROR_STREAM = f"""
SELECT table_name, id, msg_id, name, mobile, type, state, detail_addr, area_id, consumer_id, address_id, udt
FROM ({_latest_changes_sql(*TABLES_BY_TOPIC[CRM])}) WHERE op <> 'delete'
"""

ANALYTICS_MIRROR_STREAM = f"""
WITH changes AS {ALL_CHANGES}
SELECT table_name, id, msg_id, {trim_text(_CDT)} AS cdt, {trim_text(_UDT)} AS udt, {trim_text(_REMARK)} AS remark,
    1 AS sign, 1 AS version
FROM changes c
WHERE is_last AND EXISTS (
    SELECT 1 FROM changes i
    WHERE i.table_name = c.table_name AND i.id = c.id AND i.op = 'insert' AND NOT EXISTS (
        SELECT 1 FROM changes d
        WHERE d.table_name = i.table_name AND d.id = i.id AND d.op = 'delete' AND d.seq > i.seq
    )
)
"""

SEARCH_INDEX_STREAM = f"""
SELECT table_name AS index_name, id, coalesce(express_number, waybill_number) AS doc_number, cid, eid,
    receive_addr, udt, remark
FROM ({_latest_changes_sql("tbl_express_bill", "tbl_waybill")})
"""
