"""A keyed table in plain Parquet, for clusters without a transactional table format.

Each write adds one directory (a segment) containing only the affected rows and then commits a new version, so
write cost scales with the size of the change rather than the table. Reads resolve each key to its latest entry
(merge-on-read). Files are never modified or deleted, so concurrent readers and earlier versions stay valid.
A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.types import DataType, StructField, StructType

from parcelhouse.functions.text import name_sql, text_sql
from parcelhouse.operators.changes import (
    EXISTS,
    EXISTS_SINCE,
    exists_after_sql,
    compact_changes,
)
from parcelhouse.operators.joins import semi_join, join_on_keys
from parcelhouse.operators.keys import KeyFilter, RowFilter, apply_row_filter
from parcelhouse.storage.files import Folder
from parcelhouse.storage.segments import (
    RESERVED_NAMES,
    SEGMENT,
    SegmentFiles,
    find_compaction_start,
)
from parcelhouse.storage.versions import Version, VersionLog

Notes = Mapping[str, Any] | None


class Table:
    """A table stored at ``path``. The remaining arguments apply only when the table is created.

    ``keys`` is the primary key; a table without keys supports only appends and overwrites. If ``order_by`` is
    set, that column determines the latest entry for a key instead of write order, so changes may arrive out of
    order. ``partition_by`` and ``sort_by`` control the file layout for partition pruning and data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("id",),
        *,
        null_keys: bool = False,
        order_by: str | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = VersionLog(Folder(spark, self.path))
        self._null_keys = null_keys
        self._design = Version(
            StructType(), list(keys), order_by, list(partition_by), list(sort_by)
        )

    def exists(self) -> bool:
        latest = self._log.latest()
        return latest is not None and not latest.dropped

    def version(self) -> Version:
        """Return the current version's metadata: schema, keys, segments and notes."""
        latest = self._log.latest()
        if latest is None or latest.dropped:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return latest

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest value committed under ``name`` in the table's ``notes``, or ``default``."""
        latest = self._log.latest()
        return latest.notes.get(name, default) if latest else default

    def record(self, notes: Notes) -> None:
        """Commit ``notes`` as a metadata-only change."""
        self._publish(self.version(), notes)

    def read(
        self, version_number: int | None = None, only: RowFilter = None
    ) -> DataFrame:
        """Read a snapshot of the current or an earlier version. Later writes do not affect the DataFrame.

        A predicate or key filter passed as ``only`` is pushed down to the file scan, whereas a filter on the result
        would run only after the latest entry for every key has been resolved.
        """
        version = (
            self.version() if version_number is None else self._log.load(version_number)
        )
        files = self._files(version)
        if only is None:
            df = files.newest_entries(version.segments).where(EXISTS)
        else:
            is_key_filter = isinstance(only, KeyFilter) and only.column in version.keys
            df = files.current_rows(
                lambda entries_df: apply_row_filter(entries_df, only), is_key_filter
            )
        return df.selectExpr(*map(name_sql, version.schema.names))

    def past_and_present(self) -> DataFrame:
        """Scan current rows and any superseded entries still stored, without merging, to find candidate rows."""
        version = self.version()
        return (
            self._files(version)
            .scan(version.segments)
            .selectExpr(*map(name_sql, version.schema.names))
        )

    def touched_since(self, version_number: int) -> DataFrame:
        """Return the before and after images of rows written or deleted since ``version_number``.

        The result also includes unchanged rows that were rewritten by a compaction.
        """
        version = self.version()
        previous = self._log.load(version_number)
        files = self._files(version)
        shared = [
            segment for segment in version.segments if segment in previous.segments
        ]
        changed_df = files.scan(
            [
                segment
                for segment in previous.segments + version.segments
                if segment not in shared
            ]
        )
        only = self._keys_among(changed_df, version.keys)
        images_df = self.read(version_number, only).unionByName(
            self.read(only=only), allowMissingColumns=True
        )
        return files.match_keys(images_df, changed_df, "left_semi")

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._log.publish(self._version_for(schema))
        return self

    def drop(self) -> None:
        """Mark the table as dropped so that its path can be reused."""
        if self.exists():
            self._log.publish(
                replace(self.version(), segments=[], notes={}, dropped=True)
            )

    def add_column(
        self, name: str, data_type: DataType, default: Any = None, notes: Notes = None
    ) -> None:
        """Add a column without rewriting data. Existing rows, and later rows that omit it, get ``default``."""
        version = self.version()
        if name.lower() in map(str.lower, [*version.schema.names, *RESERVED_NAMES]):
            raise ValueError(f"{self.path} already has a column {name}")
        schema = StructType([*version.schema, StructField(name, data_type)])
        defaults = {**version.defaults, name: None if default is None else str(default)}
        new_version = replace(version, schema=schema, defaults=defaults)
        if default is not None:
            # Fail fast if the default cannot be cast to the column type, rather than on every later read.
            self.spark.sql(
                f"SELECT {self._files(new_version).default_sql(schema[name])}"
            ).collect()
        self._publish(new_version, notes)

    def drop_column(self, name: str, notes: Notes = None) -> None:
        """Drop a column without rewriting data. Re-adding the column does not restore its values."""
        version = self._version_to_alter(name)
        segments = [
            replace(
                segment,
                columns=[column for column in segment.columns if column != name],
            )
            for segment in version.segments
        ]
        schema = StructType(
            [column for column in version.schema if column.name != name]
        )
        self._publish(replace(version, schema=schema, segments=segments), notes)

    def change_column(
        self,
        name: str,
        new_name: str,
        data_type: DataType,
        notes: Notes = None,
        backfill: tuple[Column, Any] | None = None,
    ) -> None:
        """Rename a column or change its type by rewriting the table. Values that cannot be cast become null.

        If ``new_name`` already exists, the two columns are coalesced and its values take precedence. ``backfill``
        is a ``(condition, value)`` pair that overwrites the column in matching rows.
        """
        version = self._version_to_alter(name)
        if new_name in version.schema.names:
            self._version_to_alter(new_name)
        source_columns = [
            col(name_sql(column))
            for column in (new_name, name)
            if column in version.schema.names
        ]
        value = coalesce(*[column.try_cast(data_type) for column in source_columns])
        if backfill is not None:
            value = when(backfill[0], lit(backfill[1]).try_cast(data_type)).otherwise(
                value
            )
        other_fields = [
            field for field in version.schema if field.name not in (name, new_name)
        ]
        new_version = replace(
            version,
            schema=StructType([*other_fields, StructField(new_name, data_type)]),
        )
        entries_df = (
            self._files(version)
            .newest_entries(version.segments)
            .withColumn(new_name, value)
        )
        entries_df = entries_df.drop(SEGMENT, *{name} - {new_name})
        defaults = {
            new_name if column == name else column: value
            for column, value in version.defaults.items()
        }
        self._add(
            replace(new_version, segments=[], defaults=defaults),
            entries_df,
            notes,
            overrides=False,
        )

    def append(self, df: DataFrame, notes: Notes = None) -> int:
        """Append rows whose keys are known to be new, without checking existing rows. Return the row count."""
        return self._add(self._version_for(df.schema), df, notes, overrides=False)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert rows with new keys. Return the rows rejected because their key exists with different values."""
        version = self.create(df.schema).version()
        files = self._files(version)
        existing_df = self._within_reach(df, version.keys)
        self._add(
            version,
            files.match_keys(df, existing_df, "left_anti"),
            overrides=False,
            check_unique=True,
        )
        return self._differing(df, existing_df, "inner")

    def upsert(
        self, df: DataFrame, notes: Notes = None, check_unique: bool = True
    ) -> int:
        """Insert or replace rows by key and return the row count.

        Nothing is committed if the input has duplicate keys. Input that is already grouped by key can skip this
        check with ``check_unique=False``.
        """
        return self._add(
            self._version_for(df.schema), df, notes, check_unique=check_unique
        )

    def upsert_changed(self, df: DataFrame, notes: Notes = None) -> int:
        """Upsert and count only new or changed rows. Intended for reloads where most rows are unchanged."""
        if self.exists() and self.version().segments:
            df = self._differing(df, self.read(), "left")
        return self.upsert(df, notes)

    def replace(
        self, df: DataFrame, notes: Notes = None, check_unique: bool = True
    ) -> int:
        """Overwrite the table with ``df`` and return the row count."""
        empty_version = replace(self._version_for(df.schema), segments=[])
        return self._add(
            empty_version, df, notes, overrides=False, check_unique=check_unique
        )

    def update(
        self, df: DataFrame, on: Sequence[str] | None = None, given: str | None = None
    ) -> int:
        """Update existing rows with the columns of ``df``, joining by ``on`` (the table keys by default).

        Other columns are unchanged and no rows are inserted. ``given`` optionally names an array column that lists
        the columns to update for each row. Return the number of matched rows.
        """
        version = self.version()
        on = on or version.keys
        columns = [column for column in df.columns if column not in (*on, given)]
        self._files(version).check_known(columns)
        updates_df = df.select(
            *on, struct(*columns, *([given] if given else [])).alias("_new")
        )

        def build_update_sql(column: str) -> str:
            is_set = (
                f"array_contains(_new.{given}, {text_sql(column)})" if given else "true"
            )
            return f"IF({is_set}, _new.{name_sql(column)}, {name_sql(column)})"

        matched_df = join_on_keys(self._within_reach(df, on), updates_df, on, "inner")
        return self.upsert(
            matched_df.withColumns(
                {name: expr(build_update_sql(name)) for name in columns}
            ).drop("_new")
        )

    def update_where(self, condition: Column, values: Mapping[str, Any]) -> int:
        """Set columns to literals or expressions in rows matching ``condition``. Return the updated row count."""
        version = self.version()
        self._files(version).check_known(values)
        if set(values) & {*version.keys, version.order_by}:
            raise ValueError(
                f"an update cannot set the key or order columns of {self.path}"
            )
        assignments = {
            name: lit(value).cast(version.schema[name].dataType)
            for name, value in values.items()
        }
        return self.upsert(
            self.read(only=condition).withColumns(assignments), check_unique=False
        )

    def delete(self, keys: DataFrame, on: Sequence[str] | None = None) -> int:
        """Delete rows matching ``keys``, joining by ``on`` (the table keys by default). Return the row count."""
        version = self.version()
        retained_columns = {*version.keys, version.order_by, *version.partition_by}
        matched_df = semi_join(
            self._within_reach(keys, on or version.keys), keys, on or version.keys
        )
        tombstone_exprs = [
            name_sql(c) if c in retained_columns else f"NULL AS {name_sql(c)}"
            for c in matched_df.columns
        ]
        return self._add(
            version, matched_df.selectExpr(*tombstone_exprs, f"false AS {EXISTS}")
        )

    def apply(
        self,
        changes_df: DataFrame,
        op_column: str = "op",
        order: str | None = None,
        notes: Notes = None,
        check_unique: bool = True,
    ) -> int:
        """Atomically apply inserts, updates and deletes. Return the number of distinct keys in the changes.

        An insert acts as an upsert, an update replaces a row only if it exists, and a delete removes it. Any other
        value in ``op_column`` fails the write. Changes to the same key are sequenced by the ``order`` column (the
        table's ``order_by`` by default); without one, keys must be unique. ``op_column`` is not stored, and
        ``order`` is stored only if it is the table's ``order_by`` column.
        """
        table_order = (self.version() if self.exists() else self._design).order_by
        if table_order and order not in (None, table_order):
            raise ValueError(f"changes to {self.path} are ordered by {table_order}")
        drop_cols = (
            [op_column]
            if table_order or not order
            else [op_column, order, EXISTS_SINCE]
        )
        version = self._version_for(
            StructType(
                [field for field in changes_df.schema if field.name not in drop_cols]
            )
        )
        order = order or table_order
        if order:
            entries_df = compact_changes(changes_df, version.keys, op_column, order)
        else:
            entries_df = changes_df.withColumn(
                EXISTS, expr(exists_after_sql(name_sql(op_column)))
            )
        return self._add(
            version,
            entries_df.drop(*drop_cols),
            notes,
            check_unique=check_unique and not order,
        )

    def compact(self) -> None:
        """Compact the table into a single segment so that reads need no merge."""
        version = self.version()
        if len(version.segments) > 1:
            self._log.publish(
                replace(version, segments=self._files(version).merged_from(0))
            )

    def folders_in_use(self) -> list[str]:
        """Return the current version's data directories. All others can be deleted once no reader needs them."""
        version = self.version()
        return [
            self._files(version).path_of(segment.name) for segment in version.segments
        ]

    def _files(self, version: Version) -> SegmentFiles:
        return SegmentFiles(self.spark, f"{self.path}/data", version)

    def _keys_among(self, df: DataFrame, on: Sequence[str]) -> KeyFilter | None:
        """Build a filter from the leading key values in ``df``, if that key is in ``on`` and is non-nullable."""
        version = self.version()
        leading_keys = [
            key
            for key in version.keys[:1]
            if key in on and not version.schema[key].nullable
        ]
        return KeyFilter.of(df, leading_keys[0]) if leading_keys else None

    def _within_reach(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read existing rows that may match ``df``. Append-only data needs no merge, so it is scanned unfiltered."""
        is_append_only = not any(
            segment.overrides for segment in self.version().segments
        )
        return self.read(only=None if is_append_only else self._keys_among(df, on))

    def _differing(self, df: DataFrame, existing_df: DataFrame, how: str) -> DataFrame:
        keys = self.version().keys
        row_sql = f"struct({', '.join(map(name_sql, df.columns))})"
        joined_df = join_on_keys(
            df,
            existing_df.selectExpr(*map(name_sql, keys), f"{row_sql} AS _stored"),
            keys,
            how,
        )
        return joined_df.where(f"NOT {row_sql} <=> _stored").drop("_stored")

    def _version_to_alter(self, column: str) -> Version:
        version = self.version()
        if column not in version.schema.names:
            raise ValueError(f"{self.path} has no column {column}")
        if column in (
            *version.keys,
            version.order_by,
            *version.partition_by,
            *version.sort_by,
        ):
            raise ValueError(f"{column} is a key or layout column of {self.path}")
        return version

    def _version_for(self, schema: StructType) -> Version:
        """Return the current version, or an uncommitted initial version with ``schema`` if there is no table."""
        latest = self._log.latest()
        if latest and not latest.dropped:
            return latest
        table_spec = self._design
        missing_keys = set(table_spec.keys) - set(schema.names)
        if missing_keys:
            raise ValueError(f"the key columns {sorted(missing_keys)} are missing")
        non_nullable = [] if self._null_keys else table_spec.keys
        fields = [
            StructField(field.name, field.dataType, field.name not in non_nullable)
            for field in schema
        ]
        return replace(
            table_spec, schema=StructType(fields), number=latest.number if latest else 0
        )

    def _publish(self, version: Version, notes: Notes) -> None:
        new_version = replace(version, notes={**version.notes, **(notes or {})})
        if new_version != self._log.latest():
            self._log.publish(new_version)

    def _add(
        self,
        version: Version,
        df: DataFrame,
        notes: Notes = None,
        overrides: bool = True,
        check_unique: bool = False,
    ) -> int:
        if overrides and not version.keys:
            raise ValueError(f"{self.path} has no keys")
        files = self._files(version)
        segment = files.write(df, overrides and bool(version.segments))
        if check_unique and version.keys and segment.rows > 1:
            files.check_unique(segment)
        if segment.rows:
            version = replace(version, segments=[*version.segments, segment])
        compaction_start = find_compaction_start(version.segments)
        if compaction_start is not None:
            version = replace(
                version, segments=self._files(version).merged_from(compaction_start)
            )
        self._publish(version, notes)
        return segment.rows
