"""Spark jobs for stored tables: segment writes, and merge-on-read that keeps the latest entry per key.

An entry is a row plus the ``_exists`` column: true for an insert, false for a delete (tombstone), and null for an
update, in which case earlier entries determine whether the row exists.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from parcelhouse.functions.text import name_sql, text_sql
from parcelhouse.operators.changes import EXISTS, EXISTS_SINCE
from parcelhouse.operators.joins import join_on_keys, union_all
from parcelhouse.operators.keys import KeyFilter, apply_row_filter
from parcelhouse.sizing import is_small
from parcelhouse.storage.versions import Segment, Version
from parcelhouse.workspace import materialize

MOST_SEGMENTS = 16
# Reads and compactions avoid fully merging older rows while they outnumber newer rows by more than this factor.
SIZE_RATIO = 4
# Parquet looks up every value in its column's dictionary. Large dictionaries (e.g. names, timestamps) slow writes.
_WRITE_OPTIONS = {"parquet.dictionary.page.size": 64 << 10}

SEGMENT = "_segment"
RESERVED_NAMES = (EXISTS, EXISTS_SINCE, SEGMENT)


def _count_rows(segments: Sequence[Segment]) -> int:
    return sum(segment.rows for segment in segments)


def _supersedes(deltas: Sequence[Segment], base: Sequence[Segment]) -> bool:
    """Return whether ``base`` can be ignored for every key in ``deltas``, e.g. a snapshot followed by changes."""
    deltas_take_precedence = base[-1].name < deltas[0].name and not any(
        segment.has_order for segment in base
    )
    return deltas_take_precedence and not any(segment.has_updates for segment in deltas)


def find_compaction_start(segments: Sequence[Segment]) -> int | None:
    """Return the index of the first segment to compact, or None if no compaction is needed.

    Old segments that are much larger than all later ones combined are skipped to limit write amplification.
    """
    if len(segments) <= MOST_SEGMENTS:
        return None
    for index, segment in enumerate(segments[:-2]):
        if segment.rows <= SIZE_RATIO * _count_rows(segments[index + 1 :]):
            return index
    return len(segments) - 2


@dataclass(frozen=True)
class SegmentFiles:
    """Reads and writes the segments under ``folder`` for a given table ``version``."""

    spark: SparkSession
    folder: str
    version: Version

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{SEGMENT}={name}"

    def default_sql(self, field: StructField) -> str:
        default = self.version.defaults.get(field.name)
        value = "NULL" if default is None else text_sql(default)
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {name_sql(field.name)}"

    def check_known(self, columns: Iterable[str]) -> None:
        unknown = set(columns) - {field.name for field in self._entry_fields()}
        if unknown:
            raise ValueError(f"the table has no columns {sorted(unknown)}")

    def write(self, rows: DataFrame, overrides: bool) -> Segment:
        """Write rows to a new segment whose name sorts after those of all earlier versions. Raises on a null key."""
        version = self.version
        entries = self._as_entries(rows)
        if version.sort_by:
            entries = entries.sortWithinPartitions(
                *version.partition_by, *version.sort_by
            )
        has_null_key = " OR ".join(
            f"{name_sql(field.name)} IS NULL"
            for field in version.schema
            if not field.nullable
        )
        leading_key = self._leading_number() or "NULL"
        has_order = (
            f"{name_sql(version.order_by)} IS NOT NULL" if version.order_by else "false"
        )
        metric_sql = {
            "rows": "count(1)",
            "keyless": f"count_if({has_null_key or 'false'})",
            "key_range": f"array(min({leading_key}), max({leading_key}))",
            "has_updates": f"count_if({EXISTS} IS NULL) > 0",
            "has_order": f"count_if({has_order}) > 0",
        }
        name = f"{version.number + 1:012d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        entries = entries.observe(
            observation,
            *[F.expr(f"{expr} AS {metric}") for metric, expr in metric_sql.items()],
        )
        writer = entries.drop(*self._null_columns(rows)).write.options(**_WRITE_OPTIONS)
        writer.partitionBy(*version.partition_by).parquet(self.path_of(name))
        metrics = observation.get
        if metrics["keyless"]:
            raise ValueError(
                f"{metrics['keyless']} rows for {self.folder} have a null key"
            )
        stats = {
            metric: metrics[metric]
            for metric in ("rows", "key_range", "has_updates", "has_order")
        }
        return Segment(name, columns=version.schema.names, overrides=overrides, **stats)

    def check_unique(self, segment: Segment) -> None:
        if (
            len(self.version.keys) == 1
            and self._leading_number()
            and self._distinct_numbers(segment) == segment.rows
        ):
            return
        key_counts = (
            self.scan([segment])
            .groupBy(*self.version.keys)
            .agg(count("*").alias("_copies"))
        )
        duplicate_key = key_counts.where("_copies > 1").drop("_copies").first()
        if duplicate_key is not None:
            raise ValueError(
                f"the key {duplicate_key.asDict()} is given more than once for {self.folder}"
            )

    def merged_from(self, start: int) -> list[Segment]:
        """Compact the segments from index ``start`` onwards into one and return the resulting segment list.

        An ordered table always retains its tombstones, because they must override older changes that arrive late.
        """
        retained = self.version.segments[:start]
        to_compact = self.version.segments[start:]
        entries = self.newest_entries(to_compact).drop(SEGMENT)
        if not retained and not self.version.order_by:
            entries = entries.where(EXISTS)
        compacted = self.write(
            entries,
            overrides=bool(retained)
            and any(segment.overrides for segment in to_compact),
        )
        return [*retained, compacted] if compacted.rows else retained

    def newest_entries(self, segments: Sequence[Segment]) -> DataFrame:
        """Return the latest entry per key. If few keys were overridden, the window function runs only on those."""
        deltas = [segment for segment in segments if segment.overrides]
        base = [segment for segment in segments if not segment.overrides]
        if not deltas:
            return self.scan(segments)
        if _count_rows(base) <= SIZE_RATIO * _count_rows(deltas):
            return self._resolve(self.scan(segments))

        base_df = self.scan(base)
        delta_df = self.scan(deltas)
        dfs = []
        is_below_delta_range = self._beyond_reach_sql(base, deltas)
        if is_below_delta_range:
            dfs.append(base_df.where(is_below_delta_range))
            base_df = base_df.where(f"NOT ({is_below_delta_range})")
        candidates_df = delta_df
        if not _supersedes(deltas, base):
            candidates_df = self.match_keys(base_df, delta_df, "left_semi").unionByName(
                delta_df
            )
        return union_all(
            [
                *dfs,
                self.match_keys(base_df, delta_df, "left_anti"),
                self._resolve(candidates_df),
            ]
        )

    def current_rows(
        self, filter_fn: Callable[[DataFrame], DataFrame], is_key_filter: bool
    ) -> DataFrame:
        """Return the current rows that pass ``filter_fn``, applying it at the scan to avoid shuffling other rows.

        A filter on key columns keeps or drops all entries of a key together. Any other filter may match a stale
        entry, so all entries of the matched keys are then ranked, using only the columns needed for ranking.
        For a large table with few changes, only the matched keys that have changed are ranked.
        """
        keys = self.version.keys
        entries = self.scan(self.version.segments)
        deltas = [segment for segment in self.version.segments if segment.overrides]
        base = [segment for segment in self.version.segments if not segment.overrides]
        filtered_df = filter_fn(entries)
        if not deltas:
            return filtered_df.where(EXISTS)
        if is_key_filter:
            return self._resolve(filtered_df).where(EXISTS)
        if self.version.schema[keys[0]].nullable:
            candidates_df = self.match_keys(entries, filtered_df, "left_semi")
        elif _count_rows(base) > SIZE_RATIO * _count_rows(deltas) and not is_small(
            entries
        ):
            return self._unless_replaced(filtered_df, entries, self.scan(deltas))
        else:
            candidates_df = apply_row_filter(
                entries, KeyFilter.of(filtered_df, keys[0])
            )
        latest_df = (
            self._newest(candidates_df)
            .where(f"_verdict.{EXISTS}")
            .select(*keys, SEGMENT)
        )
        return join_on_keys(filtered_df, latest_df, [*keys, SEGMENT], "left_semi")

    def match_keys(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Semi or anti join on the table's keys.

        Non-nullable keys use plain equality so that filters can be pushed down to both sides.
        """
        keys = self.version.keys
        if any(self.version.schema[key].nullable for key in keys):
            return join_on_keys(rows, other.select(*keys), keys, how)
        return rows.join(other.select(*keys), keys, how)

    def _unless_replaced(
        self, filtered_df: DataFrame, entries: DataFrame, delta_df: DataFrame
    ) -> DataFrame:
        """Return the current rows in ``filtered_df``.

        The latest segment of each changed key is materialized, so each use of the result needs only one scan.
        """
        keys = self.version.keys
        key_filter = KeyFilter.of(
            self.match_keys(filtered_df, delta_df, "left_semi"), keys[0]
        )
        segment_col = F.expr(f"IF(_verdict.{EXISTS}, {SEGMENT}, '') AS _winner")
        latest_df = materialize(
            self._newest(apply_row_filter(entries, key_filter)).select(
                *keys, segment_col
            ),
            "winners",
        )
        is_current = f"coalesce({SEGMENT} = _winner, {EXISTS})"
        return (
            join_on_keys(filtered_df, latest_df, keys, "left")
            .where(is_current)
            .drop("_winner")
        )

    def _distinct_numbers(self, segment: Segment) -> int:
        """Count distinct leading key values using bitmaps, so that 64 consecutive values are shuffled as one row."""
        key_sql = f"bigint({self._leading_number()})"
        bitmap = F.expr(f"bit_or(shiftleft(1L, int({key_sql} & 63))) AS bits")
        bitmaps_df = (
            self.scan([segment])
            .groupBy(F.expr(f"shiftright({key_sql}, 6)"))
            .agg(bitmap)
        )
        return bitmaps_df.agg(F.sum(bit_count("bits"))).first()[0]

    def _null_columns(self, rows: DataFrame) -> list[str]:
        """Return the untyped ``NULL`` columns of ``rows``. Files can omit them, since missing columns read as null."""
        version = self.version
        input_types = dict(rows.dtypes)
        null_cols = [
            name for name in version.schema.names if input_types.get(name) == "void"
        ]
        if version.order_by in null_cols and EXISTS_SINCE not in input_types:
            null_cols.append(EXISTS_SINCE)
        return [name for name in null_cols if name not in version.partition_by]

    def _leading_number(self) -> str | None:
        """Return the SQL identifier of the first key column if it is a non-nullable integer, otherwise None."""
        for key in self.version.keys[:1]:
            field = self.version.schema[key]
            if isinstance(field.dataType, IntegralType) and not field.nullable:
                return name_sql(key)
        return None

    def _beyond_reach_sql(
        self, base: Sequence[Segment], deltas: Sequence[Segment]
    ) -> str | None:
        """Return a predicate for keys below the smallest changed key, if it covers over half the base key range.

        Ids increase over time, so nightly loads touch only the highest ones and older rows can skip the join.
        """
        if self._leading_number() is None:
            return None
        min_delta_key = min(segment.key_range[0] for segment in deltas)
        bounds = [bound for segment in base for bound in segment.key_range]
        return (
            f"{self._leading_number()} < {min_delta_key}"
            if 2 * min_delta_key > min(bounds) + max(bounds)
            else None
        )

    def _entry_fields(self) -> list[StructField]:
        schema = self.version.schema
        order_by = self.version.order_by
        exists_since_fields = (
            [StructField(EXISTS_SINCE, schema[order_by].dataType)] if order_by else []
        )
        return [*schema, StructField(EXISTS, BooleanType()), *exists_since_fields]

    def _as_entries(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the entry schema. A data column may be omitted only if it was added after table creation."""
        input_types = dict(rows.dtypes)
        self.check_known(input_types)
        metadata_defaults = {
            EXISTS: "true",
            EXISTS_SINCE: name_sql(self.version.order_by or ""),
        }

        def build_column_sql(field: StructField) -> str:
            actual_type = input_types.get(field.name)
            expected_type = field.dataType.simpleString()
            if actual_type == expected_type:
                return name_sql(field.name)
            if field.name in metadata_defaults or actual_type == "void":
                return f"CAST({metadata_defaults.get(field.name, 'NULL')} AS {expected_type}) AS {name_sql(field.name)}"
            if actual_type is None and field.name in self.version.defaults:
                return self.default_sql(field)
            raise ValueError(
                f"the column {field.name} must be {expected_type}, but is {actual_type or 'missing'}"
            )

        return rows.selectExpr(*map(build_column_sql, self._entry_fields()))

    def scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read all entries in ``segments``, filling in defaults for columns added since they were written."""
        fields = [*self._entry_fields(), StructField(SEGMENT, StringType())]
        if not segments:
            return self.spark.range(0).selectExpr(*map(self.default_sql, fields))
        dfs = []
        for columns, group in groupby(segments, key=lambda segment: segment.columns):
            added_cols = set(self.version.schema.names) - set(columns)
            read_schema = StructType(
                [field for field in fields if field.name not in added_cols]
            )
            reader = self.spark.read.schema(read_schema).option("basePath", self.folder)
            df = reader.parquet(*[self.path_of(segment.name) for segment in group])
            default_exprs = [
                self.default_sql(field) for field in fields if field.name in added_cols
            ]
            dfs.append(df.selectExpr("*", *default_exprs) if default_exprs else df)
        return union_all(dfs)

    def _resolve(self, entries: DataFrame) -> DataFrame:
        return self._newest(entries).selectExpr(
            *map(name_sql, self.version.schema.names), "_verdict.*"
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        """Keep the latest entry per key, with the metadata of the key's latest insert or delete in ``_verdict``.

        A key has at most one entry in each of about ``MOST_SEGMENTS`` segments, so window partitions stay small.
        """
        order_by = self.version.order_by
        sort_cols = [name_sql(order_by), SEGMENT] if order_by else [SEGMENT]
        state_cols = [EXISTS_SINCE, SEGMENT, EXISTS] if order_by else [SEGMENT, EXISTS]
        window = f"PARTITION BY {', '.join(map(name_sql, self.version.keys))} ORDER BY {' DESC, '.join(sort_cols)} DESC"
        latest_state = (
            f"max(IF({EXISTS} IS NULL, NULL, struct({', '.join(state_cols)})))"
        )
        return entries.selectExpr(
            "*",
            f"row_number() OVER ({window}) AS _rank",
            f"{latest_state} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _verdict",
        ).where("_rank = 1")
