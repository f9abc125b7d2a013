"""DuckDB SQL for the two CDC feeds. ``seq`` numbers each row's changes, and ``is_last`` flags the latest one."""

from __future__ import annotations

from collections.abc import Iterable

from parcelhouse.functions.duckdb_sql import json_object, safe_cast
from parcelhouse.sources.registry import (
    CRM,
    FREIGHT,
    TABLES_BY_TOPIC,
    full_schema_of,
    schema_of,
    topic_of,
)
from parcelhouse.sources.snapshot_sql import source


def field(name: str, data_type: str = "string", of: str = "image") -> str:
    return safe_cast(f"json_extract_string({of}, '$.{name}')", data_type)


def _op_sql(op_expr: str) -> str:
    return f"""CASE WHEN {op_expr} IN ('U', 'UPDATE') THEN 'update'
        WHEN {op_expr} IN ('D', 'DELETE') THEN 'delete' ELSE 'insert' END"""


def _sequence_changes_sql(images_sql: str, topic: str, order_columns: str) -> str:
    order_by = ", ".join(f"{column} NULLS FIRST" for column in order_columns.split())
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY {order_by}) AS seq,
            seq = count(*) OVER (PARTITION BY table_name, id) AS is_last
        FROM (SELECT *, {field("id", "bigint")} AS id FROM {images_sql})
        WHERE id IS NOT NULL AND table_name IN {TABLES_BY_TOPIC[topic]}
    )"""


FREIGHT_MESSAGES = rf"""(
    SELECT *, regexp_replace({field("table", of="doc")}, '[A-Z]+\.', '', 'g') AS table_name,
        {_op_sql(field("op_type", of="doc"))} AS op,
        {field("op_ts", of="doc")} AS op_ts, {field("pos", of="doc")} AS pos,
        {field("before", of="doc")} AS old_image, {field("after", of="doc")} AS new_image,
        coalesce(new_image, old_image) AS any_image,
        CASE WHEN json_type(doc, if(new_image IS NULL, '$.before', '$.after')) = 'OBJECT' THEN any_image END AS image
    FROM (SELECT *, {json_object("value")} AS doc FROM cdc_messages WHERE topic = 'freight')
)"""

CRM_MESSAGES = f"""(
    SELECT *, regexp_replace({field("table", of="doc")}, '^crm_', 'tbl_') AS table_name,
        {_op_sql(field("type", of="doc"))} AS op,
        {field("es", "bigint", "doc")} AS es, {field("id", "bigint", "doc")} AS batch_id,
        json_extract(doc, '$.data[*]') AS images
    FROM (SELECT *, {json_object("value")} AS doc FROM cdc_messages WHERE topic = 'crm')
)"""

_CRM_IMAGES = f"(SELECT *, unnest(images) AS image, unnest(range(len(images)))::INT AS row_no FROM {CRM_MESSAGES})"

CHANGES_BY_TOPIC = {
    FREIGHT: _sequence_changes_sql(FREIGHT_MESSAGES, FREIGHT, "op_ts pos msg_id"),
    CRM: _sequence_changes_sql(_CRM_IMAGES, CRM, "es batch_id msg_id row_no"),
}

_COMMON_COLUMNS = "msg_id, table_name, id, op, image::VARCHAR AS image, seq, is_last"
ALL_CHANGES = f"(SELECT {_COMMON_COLUMNS} FROM {CHANGES_BY_TOPIC[FREIGHT]} UNION ALL SELECT {_COMMON_COLUMNS} FROM {CHANGES_BY_TOPIC[CRM]})"


def table_changes_sql(table: str) -> str:
    return f"(SELECT * FROM {CHANGES_BY_TOPIC[topic_of(table)]} WHERE table_name = '{table}')"


def image_columns_sql(table: str, names: Iterable[str] | None = None) -> str:
    """Return a select list that casts the image's fields to the table's declared types."""
    types = {
        column.name: column.dataType.simpleString() for column in full_schema_of(table)
    }
    return ", ".join(
        f"{field(name, types[name])} AS {name}"
        for name in names or schema_of(table).names
    )


def current(table: str, names: Iterable[str] | None = None) -> str:
    """Return a subquery for a snapshot table with each row's latest change applied."""
    return f"""(
        WITH last_change AS (SELECT * FROM {table_changes_sql(table)} WHERE is_last)
        SELECT * FROM {source(table)} WHERE id NOT IN (SELECT id FROM last_change)
        UNION ALL BY NAME SELECT {image_columns_sql(table, names)} FROM last_change WHERE op <> 'delete'
    )"""
