"""Typed replicas of source tables, kept in sync from the change data capture (CDC) feeds."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructField, StructType

from parcelhouse.functions.text import list_sql, name_sql
from parcelhouse.operators.changes import as_upserts
from parcelhouse.operators.joins import union_all
from parcelhouse.operators.keys import RowFilter
from parcelhouse.session import run_concurrently
from parcelhouse.sources import feeds
from parcelhouse.sources.feeds import CHANGE_ORDER
from parcelhouse.sources.registry import (
    TABLES,
    TABLES_BY_TOPIC,
    get_feed_only_columns,
    full_schema_of,
    schema_of,
    topic_of,
)
from parcelhouse.sources.snapshot import Sources
from parcelhouse.storage.table import Table
from parcelhouse.workspace import cached

log = logging.getLogger(__name__)

# The CDC operation that wrote a row.
CHANGE_OP = StructField("change_op", StringType())

_SEEDED_KEY = "seeded"


def to_mirror_rows(changes: DataFrame, columns: Iterable[StructField]) -> DataFrame:
    """Convert changes to typed rows with ``op`` and the ``change_order`` and ``change_op`` metadata columns."""
    return feeds.to_typed_rows(
        changes, columns, "op", CHANGE_ORDER.name, f"op AS {CHANGE_OP.name}"
    )


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the quarantine table in ``folder``, which holds messages that contain no valid change."""
    return Table(
        spark, f"{folder}/rejected_messages", ["msg_id", "topic"], null_keys=True
    )


def _filter_by_table(table: str | None, parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(f"table_name = '{table}'" if table else "table_name IS NULL")


def _cast_or_null_sql(df: DataFrame, columns: Mapping[str, str]) -> list[str]:
    present = df.columns
    return [
        f"try_cast({name if name in present else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    ]


class Mirror:
    """Replicates each of ``tables`` into ``folder``: inserts and updates upsert a row, deletes remove it.

    Every row keeps the ``change_order`` of the change that wrote it, and a delete leaves a tombstone with its own.
    The tables therefore converge to the same state regardless of late messages, duplicates or batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] = TABLES,
        quarantine: bool = True,
    ):
        self.spark = spark
        topics = sorted(set(map(topic_of, tables)))
        self._topics = None if len(topics) == len(TABLES_BY_TOPIC) else topics
        self.stored = {
            name: Table(spark, f"{folder}/{name}", order_by=CHANGE_ORDER.name)
            for name in tables
        }
        self.quarantine = get_quarantine_table(spark, folder) if quarantine else None

    def columns_of(self, name: str) -> StructType:
        """Return the schema used to create a mirror table."""
        return StructType([*full_schema_of(name), CHANGE_ORDER, CHANGE_OP])

    def source_columns(self, name: str) -> list[StructField]:
        """Return a table's source columns, excluding CDC metadata."""
        return list(full_schema_of(name))

    def rows_for(self, name: str, changes: DataFrame) -> DataFrame:
        """Convert one table's changes to typed rows, each with the ``op`` to apply."""
        return as_upserts(to_mirror_rows(changes, self.source_columns(name)))

    def prepare(
        self, messages: DataFrame, changes_by_table: dict[str, DataFrame]
    ) -> None:
        """Hook called with a batch and its changes per table, before any of them are written."""

    def opened(self, name: str) -> Table:
        """Get or create a table, adding any feed-only columns missing from its schema."""
        table = self.stored[name].create(self.columns_of(name))
        for column in get_feed_only_columns(name):
            if column.name not in table.version().schema.names:
                table.add_column(column.name, column.dataType)
        return table

    def create(self) -> None:
        """Create any tables that do not exist yet."""
        run_concurrently(self.spark, self.opened, self.stored)

    def load(self, name: str, df: DataFrame) -> int:
        """Upsert rows from outside the feed. Any change from the feed takes precedence over them."""
        feed_cols = [
            column.name
            for column in (*get_feed_only_columns(name), CHANGE_ORDER, CHANGE_OP)
        ]
        padded_df = df.selectExpr(
            "*",
            *[f"NULL AS {column}" for column in feed_cols if column not in df.columns],
        )
        return self.opened(name).upsert(padded_df, {_SEEDED_KEY: True})

    def seed(self, sources: Sources, tables: Sequence[str] | None = None) -> None:
        """Seed tables (all by default) from a snapshot, skipping those already loaded."""
        pending = [
            name
            for name in tables or self.stored
            if not self.stored[name].note(_SEEDED_KEY)
        ]
        run_concurrently(
            self.spark, lambda name: self.load(name, sources.table(name)), pending
        )

    def apply(self, messages: DataFrame) -> None:
        """Parse a batch of messages once and apply the changes to each table. Writes are atomic per table."""
        # Sort by table so that most cached blocks can be skipped when reading one table's changes.
        with cached(
            self._pruned(self._parse(messages)).sortWithinPartitions("table_name")
        ) as parsed_df:
            metrics = count("*").alias("size"), F.expr(
                "count_if(NOT known_op AND reason IS NULL) AS unknown"
            )
            # One row per mirrored table, and one for the quarantine.
            table_stats = sorted(
                parsed_df.groupBy("table_name").agg(*metrics).collect(),
                key=lambda row: -row.size,
            )
            batches = {
                name: _filter_by_table(name, parsed_df) for name, *_ in table_stats
            }
            self.prepare(
                messages, {name: batch_df for name, batch_df in batches.items() if name}
            )
            run_concurrently(
                self.spark, lambda name: self._store_share(name, batches[name]), batches
            )
        for name, total, unknown_ops in table_stats:
            log.info(
                "%s: %d taken in, %d with an unknown operation code",
                name or "quarantine",
                total,
                unknown_ops,
            )

    def _parse(self, messages: DataFrame) -> DataFrame:
        """Parse the changes to the mirrored tables. Messages to quarantine are returned with a null ``table_name``."""
        predicate = f"reason IS NULL AND table_name IN {list_sql(self.stored)}"
        if self.quarantine is None:
            messages = feeds.prefilter_by_table(messages, self.stored)
        else:
            predicate = f"reason IS NOT NULL OR {predicate}"
        exprs = {
            "table_name": "IF(reason IS NULL, table_name, NULL)",
            "value": "IF(reason IS NULL, NULL, value)",
        }
        parsed_df = feeds.parse_messages(messages, self._topics).where(predicate)
        return parsed_df.withColumns(
            {name: F.expr(expr) for name, expr in exprs.items()}
        )

    def _pruned(self, parsed_df: DataFrame) -> DataFrame:
        """Convert row images to arrays before sorting and caching, since field names are about half their size."""
        return feeds.with_image_arrays(
            parsed_df, {name: self.source_columns(name) for name in self.stored}
        )

    def _store_share(self, name: str | None, df: DataFrame) -> None:
        if name is None:
            self.quarantine.upsert(
                feeds.filter_rejected(df).dropDuplicates(["msg_id", "topic"]),
                check_unique=False,
            )
        else:
            self.opened(name).apply(self.rows_for(name, df))

    def source_rows(self, name: str) -> DataFrame:
        """Return a table's current rows with all of its source columns."""
        return (
            self.stored[name]
            .read()
            .selectExpr(
                *[name_sql(column.name) for column in self.source_columns(name)]
            )
        )

    def table(self, name: str, row_filter: RowFilter = None) -> DataFrame:
        """Return a table's current rows in its declared schema. Columns dropped from the source are null."""
        df = self.stored[name].read(only=row_filter)
        declared_types = {
            field.name: field.dataType.simpleString() for field in schema_of(name)
        }
        return df.selectExpr(*_cast_or_null_sql(df, declared_types))

    def overview(self, columns: Mapping[str, str]) -> DataFrame:
        """Union ``table_name``, ``id``, ``msg_id`` and ``columns`` (name: type; null if absent) across all tables."""

        def project_table(name: str) -> DataFrame:
            df = self.stored[name].read()
            return df.selectExpr(
                f"'{name}' AS table_name",
                "id",
                "change_order.msg_id",
                *_cast_or_null_sql(df, columns),
            )

        non_empty_tables = [
            name for name, table in self.stored.items() if table.version().segments
        ]
        return union_all(
            run_concurrently(
                self.spark, project_table, non_empty_tables or list(self.stored)[:1]
            )
        )
