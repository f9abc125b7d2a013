"""DuckDB SQL equivalents of the source table audits."""

from __future__ import annotations

from parcelhouse.functions.duckdb_sql import valid_day
from parcelhouse.plans.audits import CODED_COLUMNS, FACT_TABLES, LINKS
from parcelhouse.plans.warehouse_sql import code_list_sql
from parcelhouse.sources.feeds_sql import ALL_CHANGES
from parcelhouse.sources.registry import TABLES
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES
from parcelhouse.sources.snapshot_sql import source

_SNAPSHOT_IDS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, true AS was_there FROM {source(table)}"
    for table in SNAPSHOT_TABLES
)

RECONCILE_COUNTS = f"""
WITH fates AS (
    SELECT * FROM ({_SNAPSHOT_IDS}) FULL JOIN (SELECT * FROM {ALL_CHANGES} WHERE is_last) USING (table_name, id)
)
SELECT coalesce(registered, 'ALL') AS table_name, count(was_there) AS snapshot_rows,
    count(*) FILTER (was_there IS NULL AND op <> 'delete') AS added_rows,
    count(*) FILTER (was_there AND op = 'delete') AS removed_rows,
    snapshot_rows + added_rows - removed_rows AS current_rows
FROM (SELECT unnest({list(TABLES)}) AS registered) LEFT JOIN fates ON fates.table_name = registered
GROUP BY ROLLUP (registered)
"""


def _join_audit_sql(join_name: str, source_col: str, target_col: str) -> str:
    (source_table, source_key), (target_table, target_key) = source_col.split(
        "."
    ), target_col.split(".")
    return f"""
    SELECT '{join_name}' AS link, count(*) AS source_rows, count(*) FILTER (k IS NULL) AS null_keys,
        count(k) FILTER (n = 0) AS unmatched, count(*) FILTER (n = 1) AS matched_once,
        count(*) FILTER (n > 1) AS matched_many, coalesce(max(n), 0) AS max_matches,
        coalesce(sum(n), 0)::BIGINT AS pair_count
    FROM (
        SELECT s.{source_key} AS k, count(t.id) AS n
        FROM {source(source_table)} s LEFT JOIN {source(target_table)} t ON t.{target_key} = s.{source_key}
        GROUP BY s.id, k
    )
    """


JOIN_KEY_AUDIT = " UNION ALL ".join(
    _join_audit_sql(join_name, *columns) for join_name, columns in LINKS.items()
)

_FACT_DAYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {valid_day('cdt')} AS day, count(*) AS n FROM {table} GROUP BY day"
    for table in FACT_TABLES
)

DAY_COVERAGE = f"""
WITH expected AS (
    SELECT unnest({list(FACT_TABLES)}) AS table_name, midnight::DATE AS day, true AS is_expected
    FROM generate_series(DATE '2023-03-01', DATE '2024-03-14', INTERVAL 1 DAY) days(midnight)
)
SELECT table_name, day, coalesce(n, 0) AS row_count,
    CASE WHEN day IS NULL THEN 'undated' WHEN is_expected IS NULL THEN 'unexpected'
        WHEN n IS NULL THEN 'missing' ELSE 'present' END AS status
FROM ({_FACT_DAYS}) FULL JOIN expected USING (table_name, day)
"""


def _code_usage_sql(table: str, column: str, code_list_id: int) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, t.{column}::VARCHAR AS code,
        c.id IS NOT NULL AS is_listed, c.code_desc AS code_name, count(*) AS row_count
    FROM {source(table)} t LEFT JOIN {code_list_sql(code_list_id)} c ON c.code = t.{column}::VARCHAR GROUP BY ALL
    """


CODE_USAGE = " UNION ALL ".join(
    _code_usage_sql(*name.split("."), codes.value)
    for name, codes in CODED_COLUMNS.items()
)
