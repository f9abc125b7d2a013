"""Read a data folder containing the source table snapshot and the archived feeds and files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring
from pyspark.sql.types import StructType

from parcelhouse.functions.times import valid_day
from parcelhouse.operators.joins import union_all
from parcelhouse.operators.keys import RowFilter, apply_row_filter
from parcelhouse.sizing import ensure_parallelism
from parcelhouse.sources.registry import schema_of
from parcelhouse.sources.streams import replay

# The snapshot was taken on the morning of this date, which is also the default run date.
SNAPSHOT_DATE = date(2024, 3, 15)

_STANDALONE_TABLES = "tbl_consumer_sender_info tbl_customer tbl_express_bill tbl_express_package tbl_transport_record tbl_waybill"

# Datasets that combine several source tables, with ``table_name`` as the discriminator column.
_COMBINED_DATASETS = {
    "ods_network": (
        "tbl_areas tbl_codes tbl_company tbl_company_dot_map tbl_company_warehouse_map tbl_courier tbl_dot "
        "tbl_route tbl_warehouse"
    ),
    "ods_side": "tbl_address tbl_consumer_address_map tbl_pkg tbl_push_warehouse",
    "ods_fleet": "tbl_dot_transport_tool tbl_transport_tool tbl_warehouse_transport_tool",
}

DATASET_BY_TABLE = {
    **{table: table for table in _STANDALONE_TABLES.split()},
    **{
        table: dataset
        for dataset, tables in _COMBINED_DATASETS.items()
        for table in tables.split()
    },
}
SNAPSHOT_TABLES = tuple(DATASET_BY_TABLE)


class Sources(Protocol):
    """Interface for reading source tables, implemented by ``Snapshot`` and the CDC-updated ``Mirror``."""

    spark: SparkSession

    def table(self, name: str, row_filter: RowFilter = None) -> DataFrame:
        """Read a source table with exactly its declared columns, applying ``row_filter`` if given."""


class Snapshot:
    """Reader for the datasets stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def dataset(self, name: str) -> DataFrame:
        """Read a dataset as stored."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._opened[name]

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Replay a dataset as a stream of several micro-batches, optionally selecting ``columns``."""
        return replay(self.spark, f"{self.folder}/{name}.parquet", *columns)

    def table(self, name: str, row_filter: RowFilter = None) -> DataFrame:
        """Read a source table. Raises ``ValueError`` if a declared column is missing or has the wrong type."""
        if name not in DATASET_BY_TABLE:
            raise ValueError(f"{name} is not part of the snapshot")
        df = self.dataset(DATASET_BY_TABLE[name])
        expected_schema = schema_of(name)
        check_schema(name, df.schema, expected_schema)
        if DATASET_BY_TABLE[name] in _COMBINED_DATASETS:
            df = df.where(f"table_name = '{name}'")
        return apply_row_filter(df.selectExpr(*expected_schema.names), row_filter)

    def ids(self) -> DataFrame:
        """Return ``table_name`` and ``id`` for every snapshot row, scanning each dataset once."""
        id_dfs = [
            self.table(name).selectExpr(f"'{name}' AS table_name", "id")
            for name in _STANDALONE_TABLES.split()
        ]
        id_dfs += [
            self.dataset(name)
            .where(col("table_name").isin(tables.split()))
            .select("table_name", "id")
            for name, tables in _COMBINED_DATASETS.items()
        ]
        return union_all(id_dfs)

    def messages(self, archive: str = "cdc_messages") -> DataFrame:
        """Read the archived queue messages: ``msg_id``, ``topic``, ``arrived_at`` and ``value``."""
        return ensure_parallelism(self.dataset(archive), "msg_id")

    def message_stream(self) -> DataFrame:
        """Replay the archived queue messages as a stream."""
        return self.stream("cdc_messages")

    def file_lines(self) -> DataFrame:
        """Read the archived lines of landed files: ``file_path``, ``line_no`` and ``line_text``."""
        return self.dataset("file_lines")


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    mismatches = [
        field.simpleString()
        for field in expected
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise ValueError(f"{name} lacks the columns {', '.join(mismatches)}")


def created_on(days: Iterable[date]) -> Column:
    """Match rows whose ``cdt`` starts with one of ``days``. The range predicate enables file skipping in the scan."""
    days = sorted(days)
    cdt = col("cdt")
    in_range = (cdt >= str(days[0])) & (cdt < str(days[-1] + timedelta(days=1)))
    return in_range & substring(cdt, 1, 10).isin([str(day) for day in days])


def created_before(day: date) -> Column:
    """Match rows whose ``cdt`` is a valid timestamp before ``day``."""
    return (col("cdt") < str(day)) & valid_day("cdt").isNotNull()
