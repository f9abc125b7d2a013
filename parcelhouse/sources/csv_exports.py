"""Parse CSV exports of source tables, stored as ``<table>/<name>.csv`` with a header row.

Spark's CSV reader requires the same column order in every file and does not report why a line is malformed. Headers
vary between exports and every line must be accounted for, so lines are split as plain text. Fields are never quoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform, when
from pyspark.sql.types import StructField

from parcelhouse.functions.text import (
    PLAIN_DECIMAL_PATTERN,
    is_blank_sql,
    list_sql,
    trim_blanks_sql,
    safe_cast_sql,
)
from parcelhouse.functions.times import slashed_time, time_text, valid_time
from parcelhouse.operators.joins import lookup
from parcelhouse.sources.registry import schema_of
from parcelhouse.workspace import materialize

_TABLE_NAME_FROM_PATH = r"regexp_extract(file_path, r'([^/]+)/[^/]*\.csv\z', 1)"
_NUMERIC_TYPES = ("int", "bigint", "double")


def _fields_sql(line_expr: str) -> str:
    """Return a SQL expression that splits a line into fields, dropping trailing empty fields."""
    return f"split(TRIM(TRAILING ',' FROM {line_expr}), ',')"


def parse_headers(lines_df: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the ``table_name`` and column ``names`` for each file that has a header and belongs to one of ``tables``.

    The result is materialized so that Spark knows its size and can broadcast it instead of shuffling lines by file.
    """
    header_fields_expr = _fields_sql(r"""translate(line_text, '\ufeff"', '')""")
    names_expr = f"transform({header_fields_expr}, name -> {trim_blanks_sql('name')})"
    headers_df = lines_df.where("line_no = 1").selectExpr(
        "file_path", f"{_TABLE_NAME_FROM_PATH} AS table_name", f"{names_expr} AS names"
    )
    return materialize(
        headers_df.where(f"table_name IN {list_sql(tables)}"), "export-headers"
    )


def _get_column_type(field: StructField) -> str:
    return "time" if field.name.endswith("dt") else field.dataType.simpleString()


def parse_export(lines_df: DataFrame, headers_df: DataFrame, table: str) -> DataFrame:
    """Parse a table's data lines using ``headers_df`` from ``parse_headers``, adding ``problem`` and ``row`` columns.

    ``problem`` is ``blank``, ``too_many_fields``, ``bad_value`` or null. In the typed ``row`` struct, empty fields are
    0 in numeric columns and null elsewhere, missing fields are null, and timestamps use the standard format.
    """
    schema = schema_of(table)
    # Parse columns of the same type as one array to keep the generated code small for wide tables.
    columns_by_type = {
        col_type: [
            field.name for field in schema if _get_column_type(field) == col_type
        ]
        for col_type in map(_get_column_type, schema)
    }
    index_exprs = {
        f"{col_type}_places": f"transform(array{list_sql(column_names)}, name -> int(array_position(names, name)) - 1)"
        for col_type, column_names in columns_by_type.items()
    }
    table_lines_df = lines_df.where(f"line_no != 1 AND contains(file_path, '{table}/')")
    table_headers_df = headers_df.where(f"table_name = '{table}'")
    joined_df = lookup(
        table_lines_df,
        "file_path",
        table_headers_df,
        "file_path",
        width="size(names)",
        **index_exprs,
    )
    joined_df = joined_df.where("width IS NOT NULL").withColumn(
        "fields", expr(_fields_sql("line_text"))
    )

    raw_columns = {}
    parsed_columns = {}
    parse_error_exprs = []
    for col_type in columns_by_type:
        raw_columns[f"{col_type}_texts"] = expr(
            f"transform({col_type}_places, place -> {trim_blanks_sql('get(fields, place)')})"
        )
        parsed_columns[f"{col_type}_values"] = _parse_values(
            col_type, f"{col_type}_texts"
        )
        parse_error_exprs.append(
            f"zip_with({col_type}_texts, {col_type}_values, (text, read) -> text != '' AND read IS NULL)"
        )
    field_exprs = [
        f"{_get_column_type(field)}_values[{columns_by_type[_get_column_type(field)].index(field.name)}] AS {field.name}"
        for field in schema
    ]
    return (
        joined_df.withColumns(raw_columns)
        .withColumns(parsed_columns)
        .selectExpr(
            *lines_df.columns,
            f"""CASE
                WHEN {is_blank_sql("line_text")} THEN 'blank'
                WHEN size(fields) > width THEN 'too_many_fields'
                WHEN coalesce(bigint_texts[{columns_by_type["bigint"].index("id")}], '') = '' THEN 'bad_value'
                WHEN array_contains(concat({", ".join(parse_error_exprs)}), true) THEN 'bad_value'
            END AS problem""",
            f"struct({', '.join(field_exprs)}) AS row",
        )
    )


def _parse_values(col_type: str, raw_column: str) -> Column:
    """Parse an array column of trimmed fields as ``col_type``. Invalid values become null."""
    if col_type in _NUMERIC_TYPES:
        return expr(
            f"transform({raw_column}, text -> IF(text = '', {col_type}(0), {safe_cast_sql('text', col_type, PLAIN_DECIMAL_PATTERN)}))"
        )
    if col_type == "time":
        return transform(
            raw_column,
            lambda text: when(valid_time(text).isNotNull(), text).otherwise(
                time_text(slashed_time(text))
            ),
        )
    return expr(f"transform({raw_column}, text -> IF(text = '', NULL, text))")
