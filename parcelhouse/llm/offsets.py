"""Exact ranks and running totals over a uniformly distributed sort key, without shuffling a whole group to one task.

Rows are range-partitioned into slices that are summed independently. Only each slice's total is carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from parcelhouse.llm.runtime import store
from parcelhouse.sizing import get_shuffle_partitions

MAX_SLICES = 1 << 19
_SLICES_PER_TASK = 16


def seeded_fraction(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *columns), 11) / float(
        1 << 53
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str], weight: Column, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the sum of ``weight`` over the preceding rows in each ``group``, and the group's ``total``.

    The first ``order_by`` column must be uniformly distributed over [0, 1), and ``group`` columns must not be null.
    Columns referenced by these arguments are computed twice, and all others once.
    """
    sliced = _with_slice_offsets(_assign_slices(df, order_by), weight, group)
    return sliced.withColumn(
        "offset", col("carried") + _offset_within_slice(order_by, weight, group)
    ).drop("slice", "carried")


def materialize_with_offsets(
    df: DataFrame, order_by: Sequence[str], weight: Column, label: str
) -> DataFrame:
    """Like ungrouped ``with_offsets``, but materialize the rows in the work directory to compute them only once."""
    stored = store(
        _assign_slices(df, order_by).withColumn(
            "offset", _offset_within_slice(order_by, weight, ())
        ),
        label,
    ).rows
    return (
        _with_slice_offsets(stored, weight, ())
        .withColumn("offset", expr("carried + offset"))
        .drop("slice", "carried")
    )


def _assign_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    num_slices = min(_SLICES_PER_TASK * get_shuffle_partitions(df), MAX_SLICES)
    return df.withColumn("slice", floor(col(order_by[0]) * num_slices))


def _exclusive_prefix_sum(
    weight: Column, partition_by: Sequence, order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def _offset_within_slice(
    order_by: Sequence[str], weight: Column, group: Sequence[str]
) -> Column:
    return _exclusive_prefix_sum(weight, [*group, "slice"], order_by)


def _with_slice_offsets(
    df: DataFrame, weight: Column, group: Sequence[str]
) -> DataFrame:
    join_keys = [*group, "slice"]
    subtotal = col("own")
    offset = _exclusive_prefix_sum(subtotal, group, ["slice"])
    total = F.sum(subtotal).over(Window.partitionBy(*group))
    slice_totals = df.groupBy(*join_keys).agg(F.sum(weight).alias("own"))
    slice_offsets = slice_totals.select(
        *join_keys, offset.alias("carried"), total.alias("total")
    )
    # Without groups there is one offset row per slice regardless of data size, so it is safe to broadcast.
    return df.join(slice_offsets if group else broadcast(slice_offsets), join_keys)
