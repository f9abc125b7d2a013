"""Approximate distinct counts over trailing windows of days."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
)

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
PRECISION = 14


def rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Return the trailing ``row_count`` and distinct-count ``estimate`` for each input day and ``window_days``.

    The input is scanned once to build one sketch per day. Days are bucketed into blocks of the window size, so each
    window is a prefix of its own block plus a suffix of the previous one. Two cumulative unions therefore cover all
    windows, whereas merging each window separately would cost ``window_days`` unions per day.
    """
    daily = df.groupBy(date_col).agg(
        count("*").alias("rows"), hll_sketch_agg(value_col, PRECISION).alias("sketch")
    )
    # Emit each day twice: at its own date, and at the first date whose window no longer includes it.
    entries = (
        daily.withColumn("window_days", explode(lit(list(window_sizes))))
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "place", expr(f"unix_date({date_col}) + IF(is_own, 0, window_days)")
        )
    )
    block = Window.partitionBy("window_days", floor(col("place") / col("window_days")))
    prefix_window = block.orderBy("place", "is_own")
    suffix_window = block.orderBy(desc("place"), desc("is_own"))
    is_unshifted = col("is_own")

    def aggregate_prefix_and_suffix(
        agg_func: Callable[[Column], Column], column: str
    ) -> tuple[Column, Column]:
        prefix_value = when(is_unshifted, col(column))
        suffix_value = when(~is_unshifted, col(column))
        return agg_func(prefix_value).over(prefix_window), agg_func(suffix_value).over(
            suffix_window
        )

    prefix_count, suffix_count = aggregate_prefix_and_suffix(F.sum, "rows")
    prefix_sketch, suffix_sketch = aggregate_prefix_and_suffix(hll_union_agg, "sketch")
    merged_sketch = when(suffix_count.isNull(), prefix_sketch).otherwise(
        hll_union(prefix_sketch, suffix_sketch)
    )
    metrics = {
        "row_count": prefix_count + coalesce(suffix_count, lit(0)),
        "estimate": when(is_unshifted, hll_sketch_estimate(merged_sketch)),
    }
    return (
        entries.withColumns(metrics)
        .where(is_unshifted)
        .select(date_col, "window_days", *metrics)
    )
