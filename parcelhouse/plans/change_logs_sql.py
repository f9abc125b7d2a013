"""The change logs and feed reports in DuckDB SQL."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import (
    json_object,
    trim_text,
    safe_cast,
    valid_time,
)
from parcelhouse.sources.feeds_sql import (
    ALL_CHANGES,
    CHANGES_BY_TOPIC,
    CRM_MESSAGES,
    FREIGHT_MESSAGES,
    table_changes_sql,
    field,
    image_columns_sql,
)
from parcelhouse.sources.registry import (
    CRM,
    FREIGHT,
    TABLES_BY_TOPIC,
    full_schema_of,
    schema_of,
)
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES

FREIGHT_CHANGES = f"""
SELECT msg_id, table_name, id, op, op_ts, pos, {field("udt")} AS udt, {field("remark")} AS remark, seq
FROM {CHANGES_BY_TOPIC[FREIGHT]}
"""

CRM_CHANGES = f"""
SELECT msg_id, row_no, table_name, id, op, es, {field("udt")} AS udt, {field("remark")} AS remark, seq
FROM {CHANGES_BY_TOPIC[CRM]}
"""

REJECTED_MESSAGES = f"""
SELECT msg_id, topic,
    CASE WHEN topic NOT IN ('freight', 'crm') THEN 'unknown_topic'
        WHEN coalesce({trim_text("value")}, '') = '' THEN 'blank'
        WHEN doc IS NULL THEN 'malformed'
        WHEN registered IS NOT TRUE THEN 'unknown_table'
        WHEN has_image IS NOT TRUE THEN 'no_image'
        ELSE 'no_id' END AS reason,
    value
FROM cdc_messages
LEFT JOIN (
    SELECT msg_id, doc, table_name IN {TABLES_BY_TOPIC[FREIGHT]} AS registered, any_image IS NOT NULL AS has_image
    FROM {FREIGHT_MESSAGES}
    UNION ALL SELECT msg_id, doc, table_name IN {TABLES_BY_TOPIC[CRM]}, {field("data", of="doc")} <> '[]' FROM {CRM_MESSAGES}
) USING (msg_id)
WHERE msg_id NOT IN (SELECT msg_id FROM {ALL_CHANGES})
"""

TYPED_TRANSPORT_CHANGES = f"""
SELECT msg_id, op, {image_columns_sql("tbl_transport_record")} FROM {table_changes_sql("tbl_transport_record")}
"""

_DEDUPLICATED_CHANGES = f"(SELECT * FROM {CHANGES_BY_TOPIC[FREIGHT]} QUALIFY msg_id = min(msg_id) OVER (PARTITION BY value))"

SIGNED_VERSION_COLLAPSE = f"""
WITH once AS {_DEDUPLICATED_CHANGES},
entries AS (
    SELECT table_name, id, image, CASE op WHEN 'delete' THEN -1 ELSE 1 END AS sign FROM once
    UNION ALL
    SELECT table_name, id, {json_object("old_image")}, -1 FROM once WHERE op = 'update' AND old_image IS NOT NULL
),
alive AS (
    SELECT table_name, id, coalesce({field("udt")}, '') AS v, sum(sign)::BIGINT AS net
    FROM entries GROUP BY ALL HAVING net > 0
)
SELECT table_name, id, max(v) AS version, arg_max(net, v) AS net_sign, count(*) AS alive_versions
FROM alive GROUP BY ALL
"""

CHANGED_COLUMN_AUDIT = f"""
WITH updates AS (
    SELECT table_name, id, {json_object("old_image")} AS was, {json_object("new_image")} AS became
    FROM {_DEDUPLICATED_CHANGES} WHERE op = 'update'
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(was) || json_keys(became))) AS column_name
    FROM updates WHERE was IS NOT NULL AND became IS NOT NULL
),
compared AS (
    SELECT table_name, id, column_name, json_extract_string(was, '/' || column_name) AS former,
        json_extract_string(became, '/' || column_name) AS latter
    FROM fields
)
SELECT table_name, column_name, count(*) AS change_count, count(DISTINCT id) AS row_count,
    count(*) FILTER (former IS NULL) AS filled_count, count(*) FILTER (latter IS NULL) AS cleared_count
FROM compared WHERE former IS DISTINCT FROM latter GROUP BY ALL
"""

_DECLARED_COLUMNS = ", ".join(
    f"('{table}', '{column.name}', '{column.dataType.simpleString()}')"
    for table in SNAPSHOT_TABLES
    for column in schema_of(table)
)

SCHEMA_DRIFT_REPORT = f"""
WITH fields AS (
    SELECT msg_id, table_name, column_name, json_extract_string(image, '/' || column_name) AS written
    FROM (SELECT *, unnest(json_keys(image)) AS column_name FROM {ALL_CHANGES})
    WHERE table_name IN {SNAPSHOT_TABLES}
)
SELECT table_name, column_name, CASE WHEN kind IS NULL THEN 'extra_column' ELSE 'bad_number' END AS issue,
    count(*) AS change_count, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM fields LEFT JOIN (VALUES {_DECLARED_COLUMNS}) declared(table_name, column_name, kind) USING (table_name, column_name)
WHERE kind IS NULL OR written IS NOT NULL AND (
    kind = 'int' AND {safe_cast("written", "int")} IS NULL
    OR kind = 'bigint' AND {safe_cast("written", "bigint")} IS NULL
    OR kind = 'double' AND {safe_cast("written", "double")} IS NULL
)
GROUP BY ALL
"""

REPLICATION_LAG_REPORT = rf"""
WITH arrivals AS (
    SELECT table_name, arrived_at::DATE AS arrival_day,
        msg_id > min(msg_id) OVER (PARTITION BY value) AS redelivered,
        seq < max(seq) OVER (PARTITION BY table_name, id ORDER BY msg_id) AS out_of_order,
        CASE WHEN regexp_full_match(op_ts[20:], '\.\d{{6}}') AND {valid_time("op_ts[:19]")} IS NOT NULL
            THEN (epoch_us(arrived_at) - epoch_us(try_cast(op_ts AS TIMESTAMP))) / 1e6 END AS lag_seconds
    FROM {CHANGES_BY_TOPIC[FREIGHT]}
)
SELECT table_name, arrival_day, count(*) AS change_count, count(*) FILTER (redelivered) AS redelivered_count,
    count(*) FILTER (out_of_order) AS out_of_order_count, avg(lag_seconds) AS avg_lag_seconds,
    max(lag_seconds) AS max_lag_seconds
FROM arrivals GROUP BY ALL
"""

_KNOWN_OPS = "('I', 'INSERT', 'U', 'UPDATE', 'D', 'DELETE')"

FEED_TRAFFIC_REPORT = f"""
WITH outcomes AS (
    SELECT msg_id, table_name, op, {field("op_type", of="doc")} AS code FROM {CHANGES_BY_TOPIC[FREIGHT]}
    UNION ALL SELECT msg_id, table_name, op, {field("type", of="doc")} FROM {CHANGES_BY_TOPIC[CRM]}
    UNION ALL
    SELECT msg_id, CASE WHEN reason IN ('no_image', 'no_id') THEN table_name END, NULL, NULL
    FROM ({REJECTED_MESSAGES})
    LEFT JOIN (
        SELECT msg_id, table_name FROM {FREIGHT_MESSAGES} UNION ALL SELECT msg_id, table_name FROM {CRM_MESSAGES}
    ) USING (msg_id)
)
SELECT topic, arrived_at::DATE AS arrival_day, table_name, count(*) FILTER (op = 'insert') AS insert_count,
    count(*) FILTER (op = 'update') AS update_count, count(*) FILTER (op = 'delete') AS delete_count,
    count(op) FILTER (code IS NULL OR code NOT IN {_KNOWN_OPS}) AS unknown_op_count,
    count(*) FILTER (op IS NULL) AS rejected_count
FROM cdc_messages JOIN outcomes USING (msg_id) GROUP BY ALL
"""

_COLUMN_TYPES = ", ".join(
    f"('{table}', '{column.name}', '{column.dataType.simpleString()}')"
    for table in TABLES_BY_TOPIC[FREIGHT]
    for column in full_schema_of(table)
)


def _column_value(image: str) -> str:
    raw_value = f"json_extract_string({image}, '$.' || name)"
    numeric_cases = " ".join(
        f"WHEN '{dtype}' THEN {safe_cast(raw_value, dtype)}::VARCHAR"
        for dtype in ("int", "bigint", "double")
    )
    return f"CASE kind {numeric_cases} ELSE {raw_value} END"


LOST_CHANGE_REPORT = f"""
WITH chained AS MATERIALIZED (
    SELECT msg_id, table_name, id, op, lag(msg_id) OVER w AS previous_msg_id,
        CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN old_image END AS found,
        lag(CASE WHEN op <> 'delete' THEN image END) OVER w AS left_behind
    FROM {_DEDUPLICATED_CHANGES}
    WINDOW w AS (PARTITION BY table_name, id ORDER BY seq)
),
differing AS (
    SELECT msg_id FROM chained JOIN (VALUES {_COLUMN_TYPES}) declared(table_name, name, kind) USING (table_name)
    WHERE {_column_value("found")} IS DISTINCT FROM {_column_value("left_behind")}
)
SELECT msg_id, table_name, id, op,
    CASE WHEN left_behind IS NULL THEN if(op = 'insert', NULL, 'lost_insert')
        WHEN found IS NULL THEN if(op = 'insert', 'lost_delete', NULL)
        WHEN msg_id IN (SELECT msg_id FROM differing) THEN 'lost_update' END AS break_kind,
    {field("udt", of="found")} AS found_udt, previous_msg_id, {field("udt", of="left_behind")} AS left_udt
FROM chained WHERE previous_msg_id IS NOT NULL AND break_kind IS NOT NULL
"""


def _parse_microsecond_time(text: str) -> str:
    is_valid = rf"regexp_full_match({text}[20:], '\.\d{{6}}') AND {valid_time(f'{text}[:19]')} IS NOT NULL"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS TIMESTAMP) END"


_CAPTURE_TIME = f"replace({field('current_ts', of='doc')}, 'T', ' ')"

CAPTURE_LAG_REPORT = f"""
WITH timed AS (
    SELECT topic, arrived_at, {_parse_microsecond_time("op_ts")} AS made, {_parse_microsecond_time(_CAPTURE_TIME)} AS captured
    FROM {FREIGHT_MESSAGES} WHERE doc IS NOT NULL
    UNION ALL
    SELECT topic, arrived_at, epoch_ms(es) + INTERVAL 8 HOUR, epoch_ms({field("ts", "bigint", "doc")}) + INTERVAL 8 HOUR
    FROM {CRM_MESSAGES} WHERE doc IS NOT NULL
)
SELECT topic, arrived_at::DATE AS arrival_day, count(*) AS message_count,
    avg(epoch(captured - made)) AS avg_capture_seconds, max(epoch(captured - made)) AS max_capture_seconds,
    avg(epoch(arrived_at - captured)) AS avg_queue_seconds, max(epoch(arrived_at - captured)) AS max_queue_seconds
FROM timed GROUP BY ALL
"""
