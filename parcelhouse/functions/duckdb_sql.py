"""DuckDB SQL fragments shared by the ``*_sql`` modules, which provide a reference query for each job.

The queries run against the datasets in a data directory, each registered as a view of the same name.
"""

from __future__ import annotations


def valid_time(expr: str) -> str:
    pattern = r"(19|20)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END)"


def valid_day(expr: str) -> str:
    return f"CAST({valid_time(expr)} AS DATE)"


def format_time(expr: str, layout: str) -> str:
    return f"strftime({valid_time(expr)}, '{layout}')"


def format_timestamp(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"


def trim_text(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def safe_cast(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    pattern = (
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?" if data_type == "double" else r"[+-]?\d+"
    )
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END)"


def json_object(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END)"


def latest_by_key(relation: str, key: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY id DESC) = 1)"
