"""DuckDB SQL equivalents of the CSV export and order file loads."""

from __future__ import annotations

from pyspark.sql.types import StructField

from parcelhouse.functions.duckdb_sql import (
    json_object,
    format_timestamp,
    trim_text,
    valid_time,
)
from parcelhouse.sources.registry import schema_of
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES


def _get_column_type(column: StructField) -> str:
    return "time" if column.name.endswith("dt") else column.dataType.simpleString()


_DECLARED_COLUMNS = ", ".join(
    f"('{table}', '{column.name}', '{_get_column_type(column)}')"
    for table in SNAPSHOT_TABLES
    for column in schema_of(table)
)

_PARSE_SLASH_TIMESTAMP = r"""CASE WHEN regexp_full_match(raw, '(19|20)\d\d/\d\d?/\d\d? \d\d?:\d\d')
    THEN try_strptime(raw, '%Y/%m/%d %H:%M') END"""

_EXPORT_LINES = rf"""(
WITH split AS (
    SELECT *, split_part(file_path, '/', 2) AS table_name,
        CASE line_no WHEN 1 THEN translate(line_text, chr(65279) || '"', '') ELSE line_text END AS plain,
        string_split(rtrim(plain, ','), ',') AS pieces,
        [{trim_text("piece")} FOR piece IN pieces] AS fields
    FROM file_lines WHERE regexp_full_match(file_path, 'export/[^/]+/[^/]*\.csv')
),
cells AS (
    SELECT l.file_path, l.line_no, l.table_name, {trim_text("l.line_text")} = '' AS is_blank,
        len(l.fields) > len(h.fields) AS is_long, column_name, kind,
        l.fields[list_position(h.fields, column_name)] AS raw
    FROM split l
    JOIN split h ON h.file_path = l.file_path AND h.line_no = 1
    JOIN (VALUES {_DECLARED_COLUMNS}) d(table_name, column_name, kind) ON d.table_name = l.table_name
    WHERE l.line_no <> 1
),
cleaned AS (
    SELECT *, CASE
        WHEN raw = '' THEN CASE WHEN kind NOT IN ('string', 'time') AND column_name <> 'id' THEN '0' END
        WHEN kind = 'string' THEN raw
        WHEN kind = 'time' THEN {format_timestamp(f"coalesce({valid_time('raw')}, {_PARSE_SLASH_TIMESTAMP})")}
        WHEN kind = 'double' AND regexp_full_match(raw, '[+-]?\d+(\.\d+)?') THEN raw
        WHEN kind = 'bigint' AND regexp_full_match(raw, '[+-]?\d+') THEN try_cast(raw AS BIGINT)::VARCHAR
        WHEN kind = 'int' AND regexp_full_match(raw, '[+-]?\d+') THEN try_cast(raw AS INT)::VARCHAR
    END AS clean
    FROM cells
),
checked AS (
    SELECT file_path, line_no, table_name, map(list(column_name), list(clean)) AS cell,
        (count(*) - count(clean))::INT AS null_count,
        CASE WHEN is_blank THEN 'blank' WHEN is_long THEN 'too_many_fields'
            WHEN bool_or(clean IS NULL AND (raw <> '' OR column_name = 'id')) THEN 'bad_value' END AS problem
    FROM cleaned GROUP BY file_path, line_no, table_name, is_blank, is_long
)
SELECT *, cell['id']::BIGINT AS id,
    row_number() OVER (PARTITION BY table_name, id, problem ORDER BY file_path, line_no) AS turn,
    coalesce(problem, CASE turn WHEN 1 THEN 'loaded' ELSE 'duplicate' END) AS status
FROM checked
)"""

CSV_EXPORT_LOAD = f"""
SELECT file_path, line_no, table_name, status, CASE status WHEN 'loaded' THEN id END AS id,
    CASE status WHEN 'loaded' THEN cell['cdt'] END AS cdt,
    CASE status WHEN 'loaded' THEN cell['remark'] END AS remark,
    CASE status WHEN 'loaded' THEN null_count END AS null_count
FROM {_EXPORT_LINES}
"""

_PACKAGE_CELLS = ", ".join(
    f"cell['{column.name}']::{column.dataType.simpleString()}"
    for column in schema_of("tbl_express_package")
)

PACKAGE_CSV_INSERT = f"""
SELECT *, 'snapshot' AS origin FROM tbl_express_package
UNION ALL
SELECT {_PACKAGE_CELLS}, 'csv' FROM {_EXPORT_LINES}
WHERE table_name = 'tbl_express_package' AND status = 'loaded' AND id NOT IN (SELECT id FROM tbl_express_package)
"""


def _raw_json_field_sql(name: str) -> str:
    return rf"""CASE json_type(doc, '$.{name}') WHEN 'DOUBLE' THEN regexp_extract(doc, '"{name}"\s*:\s*([-+.\deE]+)', 1)
        ELSE json_extract_string(doc, '$.{name}') END"""


ORDER_JSON_LOAD = rf"""
SELECT try_cast(json_extract_string(doc, '$.id') AS BIGINT) AS id, {_raw_json_field_sql("areaName")} AS area_name,
    {_raw_json_field_sql("category")} AS category, {_raw_json_field_sql("money")} AS money,
    {_raw_json_field_sql("timestamp")} AS order_time, 1 AS sign, 1 AS version
FROM (
    SELECT {json_object("line_text")} AS doc FROM file_lines WHERE regexp_full_match(file_path, 'orders/[^/]*\.json')
)
WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
"""

ORDER_CATEGORY_COUNTS = f"SELECT category, count(*) AS order_count FROM ({ORDER_JSON_LOAD}) GROUP BY category"
