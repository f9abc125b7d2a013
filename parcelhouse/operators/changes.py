"""Compaction of change data capture (CDC) logs to their net effect.

These operators use aggregations instead of window ranking, so map-side partial aggregation reduces a frequently
updated key to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from parcelhouse.functions.text import name_sql, text_sql

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Whether the row exists after a key's last insert or delete (null if it only has updates), and when that was.
EXISTS = "_exists"
EXISTS_SINCE = "_exists_since"


def exists_after_sql(op_col: str) -> str:
    """SQL for what an operation says about its row's existence. An unknown operation fails the job."""
    return (
        f"CASE {op_col} WHEN '{INSERT}' THEN true WHEN '{DELETE}' THEN false WHEN '{UPDATE}' THEN NULL "
        f"ELSE raise_error(concat('unknown operation: ', coalesce({op_col}, 'null'))) END"
    )


def as_upserts(changes_df: DataFrame, op_col: str = "op") -> DataFrame:
    """Convert updates to inserts, so they are applied whether or not the row exists."""
    return changes_df.withColumn(
        op_col, expr(f"IF({op_col} = '{UPDATE}', '{INSERT}', {op_col})")
    )


def build_upserts_and_deletes(
    keys_df: DataFrame, recomputed_df: DataFrame, op_col: str = "op"
) -> DataFrame:
    """Return an upsert for each key with a recomputed row and a delete for the rest. ``keys_df`` must be distinct."""
    return keys_df.join(
        recomputed_df.withColumn(op_col, lit(INSERT)), keys_df.columns, "left"
    ).fillna({op_col: DELETE})


def _last_row_sql(
    changes_df: DataFrame, excluded_cols: Sequence[str], order_col: str
) -> str:
    value_cols = [
        name_sql(column) for column in changes_df.columns if column not in excluded_cols
    ]
    return f"max_by(struct({', '.join(value_cols)}), struct({name_sql(order_col)})) AS _last"


def latest_per_key(
    changes_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the greatest ``order_col`` value for each key."""
    return (
        changes_df.groupBy(*keys)
        .agg(expr(_last_row_sql(changes_df, keys, order_col)))
        .select(*keys, "_last.*")
    )


def compact_changes(
    changes_df: DataFrame, keys: Sequence[str], op_col: str, order_col: str
) -> DataFrame:
    """Return one row per key with the net effect of applying its changes in ``order_col`` order.

    An insert writes its row, an update replaces a row only if it exists, and a delete removes it. The last
    change therefore supplies the values, and the last insert or delete determines whether the row exists.
    """
    exists_sql = exists_after_sql(name_sql(op_col))
    state_sql = f"max(IF(({exists_sql}) IS NULL, NULL, named_struct('since', {name_sql(order_col)}, 'alive', {exists_sql})))"
    return (
        changes_df.groupBy(*keys)
        .agg(
            expr(_last_row_sql(changes_df, [*keys, op_col], order_col)),
            expr(f"{state_sql} AS _decisive"),
        )
        .selectExpr(
            *map(name_sql, keys),
            "_last.*",
            f"_decisive.alive AS {EXISTS}",
            f"_decisive.since AS {EXISTS_SINCE}",
        )
    )


def compact_partial_updates(
    updates_df: DataFrame, keys: Sequence[str], mask_col: str, order_col: str
) -> DataFrame:
    """Return one row per key with the latest value set for each column.

    Each update sets only the columns listed in its ``mask_col`` array. In the result, ``mask_col`` lists the
    columns set by any update, and ``update_count`` is the number of updates.
    """
    value_cols = [
        column
        for column in updates_df.columns
        if column not in (*keys, mask_col, order_col)
    ]
    conditions = {
        column: f"array_contains({mask_col}, {text_sql(column)})"
        for column in value_cols
    }
    mask_sql = ", ".join(
        f"IF(bool_or({is_set}), {text_sql(column)}, NULL)"
        for column, is_set in conditions.items()
    )
    return updates_df.groupBy(*keys).agg(
        *[
            expr(
                f"max_by({name_sql(column)}, {order_col}) FILTER (WHERE {is_set})"
            ).alias(column)
            for column, is_set in conditions.items()
        ],
        expr(f"array_compact(array({mask_sql}))").alias(mask_col),
        count("*").alias("update_count"),
    )


def collapse_signed(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current state of an append-only log whose rows add (``sign`` 1) or retract (-1) a ``version``.

    A version is live if its signs sum to more than zero. Each key with a live version produces one row:
    its latest live ``version``, that version's ``net_sign``, and the count of ``alive_versions``.
    """
    return (
        log_df.groupBy(*keys, "version")
        .agg(F.sum("sign").alias("net_sign"))
        .where("net_sign > 0")
        .groupBy(*keys)
        .agg(
            F.max(struct("version", "net_sign")).alias("newest"),
            count("*").alias("alive_versions"),
        )
        .select(*keys, "newest.*", "alive_versions")
    )
