"""Schema evolution for CDC mirror tables, applied without restarting the stream.

Each table stores its schema change history in commit order. Row images are migrated by applying the alterations
committed after them, and late DDL statements are reconciled with later ones, which take precedence. The resulting
tables are therefore independent of the arrival order of DDL statements and row changes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, struct
from pyspark.sql.types import DataType, StringType, StructField

from parcelhouse.functions.text import list_sql, name_sql, text_sql
from parcelhouse.operators.joins import union_all
from parcelhouse.sources import feeds
from parcelhouse.sources.alterations import (
    ADD,
    CHANGE,
    DROP,
    Alteration,
    UnsupportedStatementError,
    parse_alterations,
)
from parcelhouse.sources.feeds import CHANGE_ORDER
from parcelhouse.sources.registry import FREIGHT
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.mirror import CHANGE_OP, Mirror
from parcelhouse.storage.table import Table
from parcelhouse.streaming.mirrors import sync_from_archive
from parcelhouse.workspace import cached, new_work_folder

log = logging.getLogger(__name__)

# Per-table column limit in the source databases. A message that would exceed it is malformed.
MAX_COLUMNS = 1000

_RESERVED_COLUMNS = ("op", CHANGE_ORDER.name, CHANGE_OP.name)
_ORIGIN_KEY_PREFIX = "origin of "
_HISTORY_KEY = "alterations"
_ALTERATION_TYPE = (
    "struct<action: string, column: string, new_name: string, default: string>"
)
_HISTORY_TYPE = f"array<struct<order: array<bigint>, made: {_ALTERATION_TYPE}>>"
# Sort key made of a change's commit time and batch ID. Snapshot rows have neither and sort first.
_COMMIT_ORDER = (
    "array(coalesce(change_order.es, -1), coalesce(change_order.batch_id, -1))"
)


def _is_reserved(name: str) -> bool:
    return name.lower() in ("", *_RESERVED_COLUMNS) or name.startswith("_")


def _apply_ddl_statement(table: Table, statement: Row) -> None:
    """Apply a DDL statement idempotently, since it may be redelivered or its batch replayed."""
    alterations = parse_alterations(statement.statement)
    column_names = [
        name
        for alteration in alterations
        for name in (alteration.column, alteration.new_name)
    ]
    if any(name.lower() in table.version().keys for name in column_names):
        raise UnsupportedStatementError("alters_key")
    if any(map(_is_reserved, column_names)):
        raise UnsupportedStatementError("unusable_field")
    for index, alteration in enumerate(alterations):
        history = table.note(_HISTORY_KEY, [])
        entry = {"order": statement.commit, "place": index, "made": asdict(alteration)}
        if entry not in history:
            log.info("%s: the source announces %s", statement.table_name, alteration)
            later_entries = [e for e in history if e["order"] > entry["order"]]
            notes = {
                _HISTORY_KEY: [
                    *history[: len(history) - len(later_entries)],
                    entry,
                    *later_entries,
                ]
            }
            if reconciled := _reconcile_late_alteration(
                alteration, [Alteration(**e["made"]) for e in later_entries]
            ):
                _apply_alteration(table, reconciled, statement.commit, notes)
            table.record(notes)


def _reconcile_late_alteration(
    alteration: Alteration, later_alterations: list[Alteration]
) -> Alteration | None:
    """Adjust a late alteration for the already applied ``later_alterations``. Return None if it is superseded."""
    for later in later_alterations:
        if (
            later.action != DROP
            and later.new_name.lower() == alteration.column.lower()
            and alteration.action == DROP
        ):
            return None
        if later.column.lower() != alteration.new_name.lower():
            continue
        if later.action != CHANGE:
            is_rename = (
                alteration.action == CHANGE and alteration.column != alteration.new_name
            )
            return (
                Alteration(DROP, alteration.column, alteration.column)
                if is_rename
                else None
            )
        alteration = replace(
            alteration,
            new_name=later.new_name,
            data_type=later.data_type or alteration.data_type,
        )
    return alteration


def _apply_alteration(
    table: Table, alteration: Alteration, commit_order: list[int], notes: dict
) -> None:
    fields_by_name = {field.name.lower(): field for field in table.version().schema}
    existing = fields_by_name.get(alteration.column.lower()) or fields_by_name.get(
        alteration.new_name.lower()
    )
    data_type = DataType.fromDDL(
        alteration.data_type
        or (existing.dataType.simpleString() if existing else "string")
    )
    notes = {**notes, _ORIGIN_KEY_PREFIX + alteration.new_name: "announced"}
    if existing is None:
        if alteration.action != DROP:
            table.add_column(alteration.new_name, data_type, alteration.default, notes)
    elif alteration.action == DROP:
        table.drop_column(existing.name, notes)
    elif alteration.action == ADD:
        # The column was inferred from row images before its DDL arrived, so backfill the default in older rows only.
        predates_ddl = expr(_COMMIT_ORDER) < lit(commit_order).cast("array<bigint>")
        table.change_column(
            existing.name,
            alteration.new_name,
            data_type,
            notes,
            (predates_ddl, alteration.default),
        )
    elif (existing.name, existing.dataType) != (alteration.new_name, data_type):
        table.change_column(existing.name, alteration.new_name, data_type, notes)


def _migrate_images(changes_df: DataFrame, table: Table) -> DataFrame:
    """Migrate each row image by applying the schema changes committed after it."""
    if not table.note(_HISTORY_KEY):
        return changes_df
    other_fields_sql = (
        "map_filter(held, (name, text) -> lower(name) != lower(step.made.column))"
    )
    rename_sql = "IF(lower(name) = lower(step.made.column), step.made.new_name, name)"
    migration_sql = f"""aggregate(from_json({text_sql(json.dumps(table.note(_HISTORY_KEY)))}, '{_HISTORY_TYPE}'), image,
        (held, step) -> CASE
            WHEN {_COMMIT_ORDER} > step.order THEN held
            WHEN step.made.action = '{DROP}' THEN {other_fields_sql}
            WHEN step.made.action = '{ADD}' AND {_COMMIT_ORDER} < step.order
                THEN map_concat({other_fields_sql}, map(step.made.column, step.made.default))
            WHEN size({other_fields_sql}) = size(held) - 1 AND NOT map_contains_key(held, step.made.new_name)
                THEN transform_keys(held, (name, text) -> {rename_sql})
            ELSE held
        END)"""
    return changes_df.withColumn("image", expr(f"explode(array({migration_sql}))"))


class EvolvingMirror(Mirror):
    """A mirror that applies column additions, drops, renames and type changes from the CRM's DDL events.

    The freight system emits no DDL, so new fields in row images are added as string columns. Rejected schema changes
    do not stop the stream: unsupported statements are quarantined with a reason, as are messages with fields that
    cannot be added as columns. The remaining fields of those messages are still applied.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[str]):
        super().__init__(spark, folder, tables, quarantine=True)

    def source_columns(self, name: str) -> list[StructField]:
        return [
            field
            for field in self.stored[name].version().schema
            if field.name not in _RESERVED_COLUMNS
        ]

    def rows_for(self, name: str, changes_df: DataFrame) -> DataFrame:
        return super().rows_for(name, _migrate_images(changes_df, self.stored[name]))

    def prepare(
        self, messages: DataFrame, changes_by_table: dict[str, DataFrame]
    ) -> None:
        statements_df = feeds.extract_ddl_statements(messages).where(
            f"table_name IN {list_sql(self.stored)}"
        )
        for statement in statements_df.orderBy("commit", "msg_id").toLocalIterator():
            try:
                _apply_ddl_statement(self.opened(statement.table_name), statement)
            except UnsupportedStatementError as error:
                log.warning(
                    "%s: cannot follow %r (%s)",
                    statement.table_name,
                    statement.statement,
                    error,
                )
                rejected_df = statements_df.where(col("msg_id") == statement.msg_id)
                self._set_aside(
                    messages,
                    rejected_df.selectExpr("msg_id", "topic", f"'{error}' AS reason"),
                )
        if changes_by_table:
            with cached(
                union_all(
                    self._new_fields(name, df) for name, df in changes_by_table.items()
                )
            ) as fields_df:
                for row in fields_df.select("table_name").distinct().collect():
                    self._add_fields(
                        row.table_name,
                        fields_df.where(col("table_name") == row.table_name),
                        messages,
                    )

    def _parse(self, messages: DataFrame) -> DataFrame:
        """Parse each feed in separate tasks, since full row images are large. DDL messages need no row image."""
        parse = super()._parse
        is_freight = col("topic").eqNullSafe(FREIGHT)
        parsed_df = union_all(
            parse(messages.where(condition)) for condition in (is_freight, ~is_freight)
        )
        return parsed_df.where(
            f"NOT (reason <=> 'no_image' AND {feeds.IS_DDL_MESSAGE})"
        )

    def _pruned(self, parsed_df: DataFrame) -> DataFrame:
        """Skip field pruning, since any field in a row image may become a column."""
        return parsed_df

    def _new_fields(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Return one row per image ``field`` missing from the schema, with the count per image in ``fields``."""
        known_columns_sql = list_sql(
            set(self.opened(name).version().schema.names) - set(_RESERVED_COLUMNS)
        )
        fields_df = _migrate_images(changes_df, self.stored[name]).selectExpr(
            "msg_id",
            "topic",
            "table_name",
            f"array_except(map_keys(image), array{known_columns_sql}) AS new",
        )
        return fields_df.selectExpr(
            "msg_id",
            "topic",
            "table_name",
            "size(new) AS fields",
            "explode(new) AS field",
        )

    def _add_fields(self, name: str, fields_df: DataFrame, messages: DataFrame) -> None:
        table = self.stored[name]
        limit = max(0, MAX_COLUMNS - len(table.version().schema))
        used_names = list_sql(
            ["", *_RESERVED_COLUMNS, *map(str.lower, table.version().schema.names)]
        )
        valid_df = fields_df.where(
            f"fields <= {limit} AND lower(field) NOT IN {used_names} AND NOT startswith(field, '_')"
        )
        first_seen_df = valid_df.groupBy(lower("field")).agg(
            F.min(struct("msg_id", "field")).alias("first")
        )
        new_columns = [
            row.first.field for row in first_seen_df.orderBy("first").take(limit)
        ]
        for field in new_columns:
            log.info("%s: the field %s has appeared", name, field)
            table.add_column(
                field, StringType(), notes={_ORIGIN_KEY_PREFIX + field: "observed"}
            )
        reason = f"IF(max(fields) > {limit} OR {len(new_columns) == limit}, 'too_many_fields', 'unusable_field') AS reason"
        rejected_df = fields_df.where(~col("field").isin(new_columns))
        if not rejected_df.isEmpty():
            self._set_aside(
                messages, rejected_df.groupBy("msg_id", "topic").agg(expr(reason))
            )

    def _set_aside(self, messages: DataFrame, reasons_df: DataFrame) -> None:
        rejected_df = feeds.filter_rejected(
            messages.join(reasons_df, ["msg_id", "topic"])
        )
        self.quarantine.upsert(
            rejected_df.dropDuplicates(["msg_id", "topic"]), check_unique=False
        )

    def describe(self) -> DataFrame:
        """Return each column's type, ``origin`` (declared, announced or observed), row count and non-null count."""

        def profile_table(name: str) -> DataFrame:
            table = self.stored[name]
            column_stats_sql = ", ".join(f"""struct(
                    {text_sql(field.name)} AS column_name, '{field.dataType.simpleString()}' AS data_type,
                    '{table.note(_ORIGIN_KEY_PREFIX + field.name, "declared")}' AS origin,
                    count(1) AS row_count, count({name_sql(field.name)}) AS filled_count
                )""" for field in self.source_columns(name))
            stats_df = table.read().selectExpr(f"array({column_stats_sql}) AS found")
            return stats_df.selectExpr(f"'{name}' AS table_name", "inline(found)")

        return union_all(map(profile_table, self.stored))


def build_evolved_mirror(
    spark: SparkSession, data_dir: str, archive: str
) -> EvolvingMirror:
    """Seed the customer and waybill mirrors from the snapshot, then replay a message archive into them."""
    mirror = EvolvingMirror(
        spark, new_work_folder(spark, "evolving"), ["tbl_customer", "tbl_waybill"]
    )
    mirror.seed(Snapshot(spark, data_dir))
    return sync_from_archive(mirror, data_dir, archive)


def source_ddl_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer and waybill mirror columns after replaying the regular CDC feeds."""
    return build_evolved_mirror(spark, data_dir, "cdc_messages").describe()


def schema_migration_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer and waybill mirror columns after replaying the schema migration feeds."""
    return build_evolved_mirror(spark, data_dir, "migration_messages").describe()
