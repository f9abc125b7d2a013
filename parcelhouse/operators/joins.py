"""Joins that add columns without row fan-out.

No broadcast hints are used: Spark broadcasts a side whose measured size is under the session's threshold, and
shuffles otherwise. Shuffle joins mitigate skew in two ways. Hot keys detected by sampling are salted across all
tasks, and joins without a fixed task count are structured so that adaptive query execution (AQE) can split any
remaining skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    sequence,
    when,
)

from parcelhouse.functions.text import name_sql
from parcelhouse.sizing import (
    get_input_bytes,
    is_broadcastable,
    is_small,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
_SAMPLE_BYTES = 1 << 20


@dataclass(frozen=True)
class SkewedKey:
    """A join key that may have hot values, such as one customer or a default number on a third of all rows.

    Hot values are detected by sampling ``rows``, which should be a plain scan, and salted by hashing ``spread_by``.
    Small inputs skip salting unless ``at_any_size`` is set: skewed data can compress to almost nothing. Setting
    ``tasks`` fixes the partition count of a shuffle join, and AQE does not coalesce those partitions.
    """

    rows: DataFrame
    column: str
    spread_by: str = "id"
    at_any_size: bool = False
    tasks: int | None = None

    @property
    def partitions(self) -> int:
        return self.tasks or get_shuffle_partitions(self.rows)

    def hot_values(self) -> list:
        """Return the values, including null, that are each estimated to fill over half a shuffle partition."""
        sample_df = self.rows.select(self.column).sample(
            min(1.0, _SAMPLE_BYTES / (get_input_bytes(self.rows) or 1)), seed=0
        )
        counts_df = sample_df.rollup(self.column).agg(
            grouping(self.column).alias("is_total"), count("*").alias("rows")
        )
        top_counts = counts_df.orderBy(desc("is_total"), desc("rows")).take(
            MAX_HOT_KEYS + 1
        )
        return [
            row[0]
            for row in top_counts[1:]
            if row.rows > max(1, top_counts[0].rows / (2 * self.partitions))
        ]


@dataclass(frozen=True)
class UniqueKey:
    """A join key that is unique per row. It cannot be skewed, so the join may reuse an existing partitioning."""

    column: str


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, using a balanced tree to keep query planning fast."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def deduplicate_by_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per non-null ``key``, with ``columns`` from the row that has the greatest ``id``.

    Deduplicating a one-to-many table before the join, starting with map-side aggregation, prevents a lookup
    from fanning out to every pair of matching rows.
    """
    latest_values = [F.expr(f"max_by({column}, id) AS {column}") for column in columns]
    return rows.where(f"{key} IS NOT NULL").groupBy(key).agg(*latest_values)


def _force_shuffle_key(key: str) -> str:
    """Wrap ``key`` in a no-op expression that Spark cannot match to an existing partitioning.

    AQE splits a skewed partition only if both sides of the join read directly from their own shuffle. A side
    that was just grouped or joined by the same key would otherwise skip that shuffle.
    """
    return f"greatest({key}, {key})"


def lookup(
    rows: DataFrame,
    key: str | SkewedKey | UniqueKey,
    source: DataFrame,
    on: str = "id",
    /,
    **columns: str,
) -> DataFrame:
    """Add ``columns`` (new name = expression over ``source``) from the row whose ``on`` equals ``key``.

    ``on`` must be unique in ``source``. Null keys never match, and unmatched rows get nulls.
    """
    select_exprs = [f"{expr} AS {name_sql(name)}" for name, expr in columns.items()]
    if isinstance(key, UniqueKey):
        right_df = source.selectExpr(f"{on} AS _found", *select_exprs)
        return rows.join(right_df, F.expr(f"{key.column} = _found"), "left").drop(
            "_found"
        )
    right_df = source.selectExpr(f"{_force_shuffle_key(on)} AS _found", *select_exprs)
    left_df = rows.selectExpr(
        "*",
        f"{_force_shuffle_key(key.column if isinstance(key, SkewedKey) else key)} AS _sought",
    )
    if not isinstance(key, SkewedKey) or (
        not key.at_any_size and (is_small(key.rows) or is_small(source))
    ):
        return left_df.join(right_df, F.expr("_sought = _found"), "left").drop(
            "_sought", "_found"
        )

    # Always salt null keys: nulls introduced by an earlier lookup do not appear in a sample of the source table.
    hot_keys = key.hot_values()
    num_salts = min(8 * key.partitions, MAX_SALTS)
    needs_salt = col("_sought").isin(hot_keys) | col("_sought").isNull()
    left_df = left_df.withColumn(
        "_salt",
        when(needs_salt, F.expr(f"pmod(hash({key.spread_by}), {num_salts})")).otherwise(
            0
        ),
    )
    salts = sequence(
        lit(0), when(col("_found").isin(hot_keys), num_salts - 1).otherwise(0)
    )
    right_df = right_df.withColumn("_copy", explode(salts))
    if key.tasks and not is_broadcastable(right_df):
        left_df = left_df.repartition(key.tasks, "_sought", "_salt")
    joined_df = left_df.join(
        right_df, F.expr("_sought = _found AND _salt = _copy"), "left"
    )
    return joined_df.drop("_sought", "_found", "_salt", "_copy")


def join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared columns using null-safe equality. The keys must be unique in ``other``."""
    left_keys = {f"_sought_{i}": name_sql(key) for i, key in enumerate(keys)}
    right_keys = {f"_found_{i}": name_sql(key) for i, key in enumerate(keys)}
    value_cols = [name_sql(column) for column in other.columns if column not in keys]
    left_df = rows.selectExpr(
        "*",
        *[f"{_force_shuffle_key(key)} AS {name}" for name, key in left_keys.items()],
    )
    right_df = other.selectExpr(
        *value_cols,
        *[f"{_force_shuffle_key(key)} AS {name}" for name, key in right_keys.items()],
    )
    join_condition = " AND ".join(
        f"{left_key} <=> {right_key}"
        for left_key, right_key in zip(left_keys, right_keys)
    )
    return left_df.join(right_df, F.expr(join_condition), how).drop(
        *left_keys, *right_keys
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``other``, which may contain duplicates."""
    return join_on_keys(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``other``."""
    return join_on_keys(rows, other.select(*keys).distinct(), keys, "left_anti")
