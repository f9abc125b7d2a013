"""Exact running aggregates over ordered groups, including skewed groups too large for one task.

A plain window sends every row of a group to the same task. This module samples the input to detect skewed
groups and splits them into contiguous slices. Each slice is windowed independently, then combined with the
carry-over from preceding (or following) slices, which is joined in from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from parcelhouse.functions.text import as_column
from parcelhouse.operators.joins import join_on_keys
from parcelhouse.sizing import is_small, get_shuffle_partitions
from parcelhouse.workspace import checkpoint, materialize

SMALLEST_SLICE_ROWS = 10_000
MOST_SLICES = 4096
_SAMPLES_PER_SLICE = 20
_SLICE = "_slice"
_IS_CUT = "_is_cut"

# Spark pads part-file numbers to five digits, so file names no longer sort correctly beyond this limit.
_MOST_ORDERED_FILES = 100_000
# ``monotonically_increasing_id`` stores the row index in these low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, decomposed so that a group can be processed in slices.

    ``within_slice`` computes the slice-local value, ``of_slice`` the slice's partial aggregate, and ``carried`` the
    carry-over from other slices' partial aggregates. ``combined`` merges the local value with the carry-over.
    """

    within_slice: Callable[[WindowSpec], Column]
    of_slice: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregate(
    agg_func: Callable, value: Column | str, combined: Callable
) -> RunningAggregate:
    return RunningAggregate(
        within_slice=lambda window: agg_func(value).over(_cumulative_frame(window)),
        of_slice=lambda order: agg_func(value),
        carried=lambda slice_agg, window: agg_func(slice_agg).over(
            _preceding_frame(window)
        ),
        combined=combined,
    )


def _adjacent_value(
    step: Callable, boundary_func: Callable, value: Column | str
) -> RunningAggregate:
    value_struct = struct(as_column(value).alias("value"))
    return RunningAggregate(
        within_slice=lambda window: step(value_struct).over(window),
        of_slice=lambda order: boundary_func(value_struct, order),
        carried=lambda slice_agg, window: step(slice_agg).over(window),
        combined=lambda local, carry: coalesce(local, carry)["value"],
    )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of a non-null numeric column, including the current row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: local + coalesce(carry, lit(0))
    )


def position() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Return the cumulative maximum, including the current row."""
    return _running_aggregate(F.max, value, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Return the cumulative minimum, including the current row."""
    return _running_aggregate(F.min, value, least)


def previous_value(value: Column | str) -> RunningAggregate:
    """Return the previous row's value (lag), or null for the first row of a group."""
    return _adjacent_value(lag, max_by, value)


def next_value(value: Column | str) -> RunningAggregate:
    """Return the next row's value (lead), or null for the last row of a group."""
    return _adjacent_value(lead, min_by, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first), which must be unique per group."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_stored: bool = False,
        smallest_slice: int | None = None,
    ) -> OrderedGroups:
        """Split skewed groups into slices. ``rows`` is read repeatedly, so it is materialized unless ``is_stored``.

        Small inputs are not split unless ``smallest_slice`` (a row count) is set.
        """
        if smallest_slice is None and is_small(rows):
            return cls(rows, keys, order)
        rows = rows if is_stored else materialize(rows, "ordered")
        sort_key = struct(struct(*keys).alias("key"), struct(*order).alias("order"))
        bounds = _sample_slice_boundaries(
            rows.select(sort_key.alias("place")), smallest_slice or SMALLEST_SLICE_ROWS
        )
        return cls(
            rows if bounds is None else _with_slices(rows, sort_key, *bounds),
            keys,
            order,
        )

    @property
    def is_sliced(self) -> bool:
        return _SLICE in self.frame.columns

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _IS_CUT)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows. Subsequent running aggregates see only the matching rows and need no additional shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add one column for each running aggregate."""
        partition_cols = (
            [*self.keys, _IS_CUT, _SLICE] if self.is_sliced else [*self.keys]
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        df = self.frame.withColumns(
            {name: agg.within_slice(window) for name, agg in aggregates.items()}
        )
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        if self.is_sliced:
            # Safe to broadcast: at most two rows for each of the MOST_SLICES boundaries, regardless of input size.
            df = join_on_keys(
                df,
                broadcast(self._carries(aggregates, carry_cols)),
                partition_cols,
                "left",
            )
        else:
            df = df.withColumns({name: lit(None) for name in carry_cols.values()})
        combined = {
            name: agg.combined(col(name), col(carry_cols[name]))
            for name, agg in aggregates.items()
        }
        return replace(self, frame=df.withColumns(combined).drop(*carry_cols.values()))

    def _carries(
        self, aggregates: dict[str, RunningAggregate], names: dict[str, str]
    ) -> DataFrame:
        order = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return (
            self.frame.where(_IS_CUT)
            .groupBy(*self.keys, _IS_CUT, _SLICE)
            .agg(*[agg.of_slice(order).alias(name) for name, agg in aggregates.items()])
            .select(
                *self.keys,
                _IS_CUT,
                _SLICE,
                *[
                    agg.carried(col(name), slice_window).alias(names[name])
                    for name, agg in aggregates.items()
                ],
            )
        )


def _sample_slice_boundaries(
    sort_keys: DataFrame, smallest_slice: int
) -> tuple[Column, int] | None:
    """Return a sorted literal array of slice boundaries and its length, or None if no group needs splitting.

    Sampling only selects the boundaries, so it affects load balance but never results. Embedding them as a
    literal keeps them stable across task retries.
    """
    row_count = sort_keys.count()
    num_slices = min(
        row_count // smallest_slice, 4 * get_shuffle_partitions(sort_keys), MOST_SLICES
    )
    if num_slices < 2:
        return None
    sample = sort_keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
    )
    stride = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    rank = row_number().over(Window.partitionBy("place.key").orderBy("place.order"))
    bounds_df = sample.withColumn("rank", rank).where(col("rank") % stride == 0)
    # Safe to collect: about one boundary per slice, regardless of input size.
    bounds = [row[0] for row in bounds_df.select(to_json("place")).collect()]
    if not bounds:
        return None
    bounds_array = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(sort_keys.schema["place"].dataType)
    )
    return sort_array(bounds_array), len(bounds)


def _with_slices(
    rows: DataFrame, place: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add a slice ID: the number of boundaries at or before the row, or 0 if its group is not split.

    The binary search is unrolled into one projection per step because a loop would not be eligible for codegen.
    """
    is_split = array_contains(array_distinct(bounds["key"]), place["key"])
    rows = rows.withColumns({"_place": place, _IS_CUT: is_split, _SLICE: lit(0)})
    slice_id = col(_SLICE)
    for power in reversed(range(num_bounds.bit_length())):
        should_advance = col(_IS_CUT) & (
            get(bounds, slice_id + (2**power - 1)) <= col("_place")
        )
        rows = rows.withColumn(
            _SLICE, slice_id + when(should_advance, 2**power).otherwise(0)
        )
    return rows.drop("_place")


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows, then prepend a 1-based global row number as column ``name``.

    Only partition sizes are collected to the driver. Writing the result as is produces files whose names sort in
    row order. ``order`` should end in a unique column, which also spreads ties across partitions.
    """
    num_partitions = min(
        num_partitions or get_shuffle_partitions(rows), _MOST_ORDERED_FILES
    )
    sorted_df = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    indexed_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ),
        initial=1,
    )
    row_number_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part] + _serial % {2**_ROW_BITS}"
    return indexed_df.select(expr(row_number_sql).alias(name), *rows.columns)
