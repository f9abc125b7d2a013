"""The analytics store: flat keyed tables with a single connector for batch reads, batch writes and streaming writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from parcelhouse.functions.text import name_sql, trim_blanks_sql
from parcelhouse.storage.mirror import Mirror, to_mirror_rows
from parcelhouse.storage.table import Notes, Table
from parcelhouse.streaming.runner import Batch, start

DEFAULT_TRIGGER = "10 seconds"

COLUMN_TYPES = (
    BooleanType,
    NumericType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Set to 1 on every row, so that a table can also be read as a changelog of signed, versioned rows.
SIGN_AND_VERSION = (
    StructField("sign", IntegerType()),
    StructField("version", IntegerType()),
)


def to_analytics_rows(rows: DataFrame) -> DataFrame:
    """Convert rows to the store's format by trimming string columns and adding ``sign`` and ``version``."""
    columns = [
        (
            f"{trim_blanks_sql(name_sql(name))} AS {name_sql(name)}"
            if dtype == "string"
            else name_sql(name)
        )
        for name, dtype in rows.dtypes
    ]
    return rows.selectExpr(
        *columns, *[f"1 AS {field.name}" for field in SIGN_AND_VERSION]
    )


@dataclass(frozen=True)
class WriteOptions:
    """Target table and write settings for the connector.

    ``op_column`` contains insert, update or delete. Duplicate keys within a write are allowed only if
    ``order_column`` defines their order. Neither column is stored.
    """

    table: str
    auto_create: bool = False
    key: str = "id"
    op_column: str = "op"
    order_column: str | None = None
    mode: str = "append"


class AnalyticsStore:
    """Connector for the analytics tables in ``folder``. See ``WriteOptions`` for the supported write options."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read a table using its stored schema."""
        return Table(self.spark, f"{self.folder}/{table}").read()

    def write(self, rows: DataFrame, **options) -> int:
        """Apply a batch of operations atomically and return the number of distinct keys in the batch."""
        write_options = WriteOptions(**options)
        return self._apply(self._table_for(rows, write_options), rows, write_options)

    def write_stream(
        self,
        stream: DataFrame,
        progress: str,
        every: str | None = DEFAULT_TRIGGER,
        **options,
    ) -> StreamingQuery:
        """Start a query that applies each micro-batch of operations or updated aggregates exactly once."""
        write_options = WriteOptions(**options)
        table = self._table_for(stream, write_options)

        def write_batch(batch: Batch) -> None:
            if batch.is_new_to(table):
                self._apply(table, batch.rows, write_options, batch.notes)
            else:
                batch.skip()

        return start(stream, write_batch, progress, every, "update")

    def _table_for(self, rows: DataFrame, options: WriteOptions) -> Table:
        if options.mode != "append":
            raise ValueError(
                f"the analytics store only appends, and refuses the mode {options.mode}"
            )
        unsupported_columns = [
            field.simpleString()
            for field in rows.schema
            if not isinstance(field.dataType, COLUMN_TYPES)
            and field.name != options.order_column
        ]
        if unsupported_columns:
            raise ValueError(
                f"the analytics store cannot hold {', '.join(unsupported_columns)}"
            )
        table = Table(self.spark, f"{self.folder}/{options.table}", [options.key])
        if (table.exists() or not options.auto_create) and table.version().keys != [
            options.key
        ]:
            raise ValueError(f"{options.table} is not keyed by {options.key}")
        return table

    @staticmethod
    def _apply(
        table: Table, rows: DataFrame, options: WriteOptions, notes: Notes = None
    ) -> int:
        return table.apply(
            to_analytics_rows(rows), options.op_column, options.order_column, notes
        )


class AnalyticsMirror(Mirror):
    """Mirror of the source tables in the analytics store, where updates apply only to existing rows.

    An out-of-order update that arrives before its insert is hidden from reads and takes effect when the insert arrives.
    """

    def columns_of(self, name: str) -> StructType:
        return StructType([*super().columns_of(name), *SIGN_AND_VERSION])

    def rows_for(self, name: str, changes: DataFrame) -> DataFrame:
        return to_analytics_rows(to_mirror_rows(changes, self.source_columns(name)))

    def load(self, name: str, rows: DataFrame) -> int:
        return super().load(name, to_analytics_rows(rows))
