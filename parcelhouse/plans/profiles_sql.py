"""DuckDB SQL for the column profile of the mirrored freight tables."""

from __future__ import annotations

from pyspark.sql.types import StructField

from parcelhouse.plans.profiles import PROFILED_TABLES
from parcelhouse.sources.feeds_sql import current
from parcelhouse.sources.registry import full_schema_of


def _column_stats_sql(column: StructField) -> str:
    dtype = column.dataType.simpleString()
    numeric_expr, text_expr = (
        ("NULL", column.name) if dtype == "string" else (column.name, "NULL")
    )
    return f"""{{
        column_name: '{column.name}', data_type: '{dtype}', row_count: count(*), filled_rows: count({column.name}),
        distinct_values: count(DISTINCT {column.name}), min_number: min({numeric_expr})::DOUBLE,
        max_number: max({numeric_expr})::DOUBLE, min_text: min({text_expr})::VARCHAR, max_text: max({text_expr})::VARCHAR
    }}"""


_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, unnest([{", ".join(map(_column_stats_sql, full_schema_of(table)))}], recursive := true)
    FROM {current(table, full_schema_of(table).names)}"""
    for table in PROFILED_TABLES
)

MIRROR_COLUMN_PROFILE = f"""
WITH cdc_messages AS (SELECT * FROM main.cdc_messages UNION ALL SELECT * FROM migration_messages) {_PROFILES}
"""
