"""Daily row count distributions across several dimensions, computed in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

STATISTICS = {
    "sum": "sum({})",
    "max": "max({})",
    "min": "min({})",
    "avg": "round(avg({}), 0)",
}


def counts_per_value(
    df: DataFrame, day_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` per non-null day, ``dimension`` and value. Null dimension values are counted too.

    Each value is in its dimension's column; the columns of the other dimensions are null.
    """
    when_clauses = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{column}'" for column in dimensions
    )
    return (
        df.where(f"{day_col} IS NOT NULL")
        .groupingSets(
            [[day_col, column] for column in dimensions], day_col, *dimensions
        )
        .agg(
            expr(f"CASE {when_clauses} END AS dimension"), expr("count(1) AS row_count")
        )
    )


def distribution_by_day(
    df: DataFrame,
    day_col: str,
    dimensions: Mapping[str, str],
    statistics: Sequence[str],
    with_total: bool,
) -> DataFrame:
    """Return one row per day, with ``<statistic>_<label>_total`` over the counts of each labelled dimension."""
    count_exprs = {
        label: f"IF(dimension = '{column}', row_count, NULL)"
        for label, column in dimensions.items()
    }
    agg_exprs = [
        f"{STATISTICS[statistic].format(count_expr)} AS {statistic}_{label}_total"
        for label, count_expr in count_exprs.items()
        for statistic in statistics
    ]
    if with_total:
        agg_exprs.insert(0, f"sum({next(iter(count_exprs.values()))}) AS total")
    dimension_cols = list(dict.fromkeys(dimensions.values()))
    return (
        counts_per_value(df, day_col, dimension_cols)
        .groupBy(day_col)
        .agg(*map(expr, agg_exprs))
    )


def distribution_by_dimension(
    df: DataFrame, day_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return count statistics and the most and least frequent values per day and dimension.

    Ties go to the smallest value, with nulls last. Values are cast to string if the dimension types differ.
    """
    has_same_type = len({df.schema[column].dataType for column in dimensions}) == 1
    value_cols = [
        col(column) if has_same_type else col(column).cast("string")
        for column in dimensions
    ]

    def min_value_by(order_expr: str) -> Column:
        return expr(
            f"min_by(_value, struct({order_expr}, _value IS NULL, {', '.join(dimensions)}))"
        )

    return (
        counts_per_value(df, day_col, dimensions)
        .withColumn("_value", coalesce(*value_cols))
        .groupBy(day_col, "dimension")
        .agg(
            count("*").alias("value_count"),
            *[
                expr(f"{template.format('row_count')} AS {name}_total")
                for name, template in STATISTICS.items()
            ],
            min_value_by("-row_count").alias("busiest_value"),
            min_value_by("row_count").alias("quietest_value"),
        )
    )
