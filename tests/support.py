"""Shared test helpers for comparing results with DuckDB and building small datasets and messages."""

from __future__ import annotations

import json
import math
import os
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from parcelhouse import sizing
from parcelhouse.operators import keys, ordered
from parcelhouse.sources.registry import schema_of
from parcelhouse.sources.snapshot import DATASET_BY_TABLE
from parcelhouse.sources.streams import MESSAGE_SCHEMA
from parcelhouse.storage.versions import VersionLog

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

MESSAGE_COLUMNS = {
    "msg_id": "int64",
    "topic": "string",
    "arrived_at": "timestamp[us]",
    "value": "string",
}
OTHER_DATASETS = {
    "cdc_messages": MESSAGE_COLUMNS,
    "migration_messages": MESSAGE_COLUMNS,
    "file_lines": {"file_path": "string", "line_no": "int64", "line_text": "string"},
    "app_users": {"id": "int64", "name": "string", "age": "int32", "gender": "string"},
    "documents": {"doc_id": "int64", "text": "string"},
}


def sample_folder(name: str) -> str:
    """Return the path to a sample data directory, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(df, expected.fetchall())


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build records from space-separated column names. Missing trailing values become null when written."""
    return [dict(zip(columns.split(), row)) for row in rows]


def write_data_folder(folder: Path, **rows: list[dict]) -> str:
    """Write all datasets to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    datasets: dict[str, list[pa.Table]] = {}
    for table, dataset in DATASET_BY_TABLE.items():
        arrow_table = pa.Table.from_pylist(
            rows.pop(table, []), to_arrow_schema(schema_of(table))
        )
        if dataset != table:
            arrow_table = arrow_table.append_column(
                "table_name", pa.array([table] * len(arrow_table), pa.string())
            )
        datasets.setdefault(dataset, []).append(arrow_table)
    for dataset, columns in OTHER_DATASETS.items():
        datasets[dataset] = [
            pa.Table.from_pylist(rows.pop(dataset, []), pa.schema(columns.items()))
        ]
    assert not rows, f"unknown tables {list(rows)}"
    folder.mkdir(parents=True, exist_ok=True)
    for dataset, arrow_tables in datasets.items():
        pq.write_table(
            pa.concat_tables(arrow_tables, promote_options="default"),
            folder / f"{dataset}.parquet",
        )
    return str(folder)


def make_freight_message(
    table: str,
    op: str | None,
    offset_seconds: int,
    /,
    after=None,
    before=None,
    **envelope,
) -> tuple[str, str]:
    """Build a freight CDC message committed ``offset_seconds`` after midnight on 2024-03-15."""
    committed_at = datetime(2024, 3, 15) + timedelta(seconds=offset_seconds)
    fields = {
        "table": f"FREIGHT.{table}",
        "op_type": op,
        "op_ts": f"{committed_at}.000000",
        "pos": f"{offset_seconds:020d}",
    }
    message = {**fields, "before": before, "after": after, **envelope}
    return "freight", json.dumps(message, separators=(",", ":"), ensure_ascii=False)


def make_crm_message(
    table: str, op: str | None, commit_ts: int | None, /, data, old=None, **envelope
) -> tuple[str, str]:
    """Build a CRM CDC message committed at ``commit_ts``."""
    return "crm", json.dumps(
        {
            "data": data,
            "es": commit_ts,
            "id": 1,
            "old": old,
            "table": table,
            "type": op,
            **envelope,
        }
    )


def make_message_rows(
    messages: list[tuple[str, str | None]], first: int = 1
) -> list[dict]:
    """Build ``cdc_messages`` rows from messages given in arrival order."""
    start = datetime(2024, 3, 15)
    return [
        {
            "msg_id": msg_id,
            "topic": topic,
            "arrived_at": start + timedelta(hours=msg_id),
            "value": value,
        }
        for msg_id, (topic, value) in enumerate(messages, first)
    ]


def make_file_line_rows(path: str, *lines: str) -> list[dict]:
    """Build ``file_lines`` rows for a single file."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_message_df(
    spark: SparkSession, messages: list[tuple[str, str | None]], first: int = 1
) -> DataFrame:
    return spark.createDataFrame(make_message_rows(messages, first), MESSAGE_SCHEMA)


def write_message_file(folder: Path, rows: list[dict]) -> None:
    """Add a Parquet file of messages to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(rows, pa.schema(MESSAGE_COLUMNS.items()))
    file_name = f"{len(list(folder.iterdir())):06d}.parquet"
    # Write to a dot-prefixed file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(table, folder / f".{file_name}")
    (folder / f".{file_name}").rename(folder / file_name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan once the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def treated_as_large():
    """Force small inputs through the large-input code paths: salted joins, sliced groups and join-based key lookups."""
    with (
        patch.object(sizing, "SMALL_INPUT_BYTES", -1),
        patch.object(ordered, "SMALLEST_SLICE_ROWS", 3),
        patch.object(keys, "MOST_LISTED_KEYS", 2),
    ):
        yield


class Stop(Exception):
    """A failure injected by a test."""


@contextmanager
def failing_publish(table_name: str, after: bool = False, times_spared: int = 0):
    """Inject a single failure just before or after a non-empty version of the table is published."""
    original_publish = VersionLog.publish
    call_counter = count(-times_spared)

    def publish_with_failure(log: VersionLog, version):
        should_fail = (
            log.folder.path.endswith(f"/{table_name}")
            and version.segments
            and next(call_counter) == 0
        )
        published = original_publish(log, version) if after or not should_fail else None
        if should_fail:
            raise Stop(table_name)
        return published

    with patch.object(VersionLog, "publish", publish_with_failure):
        yield
