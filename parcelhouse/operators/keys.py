"""Key filters for large tables that avoid shuffling the table and use predicate pushdown to minimize reads."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length

from parcelhouse.operators.joins import join_on_keys
from parcelhouse.sizing import is_small
from parcelhouse.workspace import materialize

MOST_LISTED_KEYS = 1000
MOST_BROADCAST_BYTES = 256 << 20
_MOST_RANGES = 16
# Per-entry overhead in a broadcast hash table, excluding the key itself.
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class KeyFilter:
    """A filter that restricts ``column`` to a set of distinct non-null keys.

    ``condition`` is pushed down to the Parquet scan, which skips non-matching files and pages of a sorted table.
    Small key sets are inlined as an IN list. For larger sets it checks only the min/max range, and ``joined`` holds
    the keys for a semi join, broadcast if their measured size allows.
    """

    column: str
    condition: Column
    joined: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame, value: str, column: str | None = None) -> KeyFilter:
        """Build a filter by eagerly evaluating the expression ``value`` over ``rows``. Large input is read once."""
        column = column or value
        key_col, keys_df = (
            col(column),
            rows.select(expr(value).alias(column)).dropna().distinct(),
        )
        is_large = not is_small(rows)
        keys_df = materialize(keys_df, "keys") if is_large else keys_df
        sorted_keys = sorted(
            row[0] for row in keys_df.orderBy(column).take(MOST_LISTED_KEYS + 1)
        )
        if len(sorted_keys) <= MOST_LISTED_KEYS:
            batches = batched(
                sorted_keys, max(1, math.ceil(len(sorted_keys) / _MOST_RANGES))
            )
            range_condition = reduce(
                or_,
                [key_col.between(batch[0], batch[-1]) for batch in batches],
                lit(False),
            )
            return cls(column, range_condition & key_col.isin(sorted_keys))
        materialized_df = keys_df if is_large else materialize(keys_df, "keys")
        size_bytes = F.sum(octet_length(key_col.cast("string")) + _BYTES_PER_ENTRY)
        min_key, max_key, size_bytes = materialized_df.agg(
            F.min(key_col), F.max(key_col), size_bytes
        ).first()
        join_keys_df = (
            broadcast(materialized_df)
            if size_bytes <= MOST_BROADCAST_BYTES
            else materialized_df
        )
        return cls(column, key_col.between(min_key, max_key), join_keys_df)


# Selects the rows to read from a table: a predicate, a key filter, or None for all rows.
RowFilter = Column | KeyFilter | None


def apply_row_filter(rows: DataFrame, only: RowFilter) -> DataFrame:
    if not isinstance(only, KeyFilter):
        return rows if only is None else rows.where(only)
    rows = rows.where(only.condition)
    return (
        rows
        if only.joined is None
        else join_on_keys(rows, only.joined, [only.column], "left_semi")
    )


def filter_by_any_keys(rows: DataFrame, key_filters: list[KeyFilter]) -> DataFrame:
    """Return the rows that match at least one of ``key_filters``, in a single pass."""
    flagged_df, is_match = rows, lit(False)
    for i, key_filter in enumerate(key_filters):
        if key_filter.joined is None:
            is_match |= key_filter.condition
        else:
            flagged_df = join_on_keys(
                flagged_df,
                key_filter.joined.withColumn(f"_in_{i}", lit(True)),
                [key_filter.column],
                "left",
            )
            is_match |= key_filter.condition & col(f"_in_{i}")
    return flagged_df.where(is_match).select(*rows.columns)
