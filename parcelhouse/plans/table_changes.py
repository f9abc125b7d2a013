"""Batch jobs that apply CDC feeds to snapshot tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from parcelhouse.operators.changes import (
    DELETE,
    UPDATE,
    as_upserts,
    latest_per_key,
    compact_partial_updates,
)
from parcelhouse.operators.joins import anti_join
from parcelhouse.operators.ordered import (
    OrderedGroups,
    next_value,
    previous_value,
    running_sum,
)
from parcelhouse.sources import feeds
from parcelhouse.sources.registry import CRM, schema_of
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.table import Table
from parcelhouse.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)


def merge_changes(stored: Table, messages: DataFrame, table: str) -> None:
    """Merge the latest change per key: a delete removes the row, and any other change is upserted."""
    stored.apply(
        as_upserts(feeds.parse_table_changes(messages, table)), order="change_order"
    )


def replay_changes(stored: Table, messages: DataFrame, table: str) -> None:
    """Apply each row's changes in order, ignoring updates to rows that do not exist at that point."""
    stored.apply(feeds.parse_table_changes(messages, table), order="change_order")


def delete_deleted(stored: Table, messages: DataFrame, table: str) -> int:
    """Delete every row with a delete event, regardless of later changes. Return the deleted row count."""
    deleted_count = stored.delete(
        feeds.parse_table_changes(messages, table, ["id"]).where(f"op = '{DELETE}'")
    )
    log.info("%s: %d rows deleted", table, deleted_count)
    return deleted_count


def patch_columns(stored: Table, messages: DataFrame, table: str) -> int:
    """Update only the columns that CRM updates list as changed. Return the number of unmatched updates."""
    updates = feeds.parse_changes(messages, CRM, [table], schema_of(table).names).where(
        f"op = '{UPDATE}'"
    )
    updates = feeds.to_typed_rows(updates, schema_of(table), "given", "change_order")
    patches = materialize(
        compact_partial_updates(updates, ["id"], "given", "change_order"), "patches"
    )
    stored.update(patches.drop("update_count"), given="given")
    unmatched_count = (
        anti_join(patches, stored.read(), ["id"]).agg(F.sum("update_count")).first()[0]
        or 0
    )
    log.info("%s: %d updates have no row", table, unmatched_count)
    return unmatched_count


def table_as_of(rows: DataFrame, changes: DataFrame, instant: str) -> DataFrame:
    """Reconstruct a freight table as of ``instant`` (exclusive), with the ``msg_id`` that last wrote each row."""
    latest_changes = latest_per_key(
        changes.where(col("change_order.op_ts") < instant), ["id"], "change_order"
    )
    latest_changes = materialize(latest_changes, "last-changes")
    upserts = latest_changes.where(f"op != '{DELETE}'").select(
        *rows.columns, "change_order.msg_id"
    )
    return rows.join(latest_changes, "id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def build_version_history(
    rows: DataFrame, changes: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns`` for each CRM row, with each version's validity period.

    The snapshot row and each change become an event with a state, which is null after a delete. Events that
    leave the state unchanged are dropped, so every remaining event closes the previous version.
    """
    state = struct(*tracked_columns)
    change_events = changes.select(
        "id", "change_order", when(col("op") != DELETE, state).alias("tracked")
    )
    events = change_events.unionByName(
        rows.select("id", state.alias("tracked")), allowMissingColumns=True
    )
    return (
        OrderedGroups.of(events, ["id"], ["change_order"])
        .with_columns(earlier=previous_value("tracked"))
        .where("NOT tracked <=> earlier")
        .with_columns(
            version_no=running_sum(expr("int(tracked IS NOT NULL)")),
            closing=next_value("change_order"),
        )
        .rows.where("tracked IS NOT NULL")
        .selectExpr(
            "id",
            "version_no",
            "tracked.*",
            "change_order.es AS valid_from_ms",
            "closing.es AS valid_to_ms",
            "closing IS NULL AS is_current",
        )
    )


def copy_snapshot_table(snapshot: Snapshot, table: str) -> Table:
    """Copy a snapshot table to a keyed table in a new work folder. The snapshot itself is never modified."""
    stored = Table(snapshot.spark, new_work_folder(snapshot.spark, table))
    stored.append(snapshot.table(table))
    return stored


def _run_on_table_copy(
    job: Callable[[Table, DataFrame, str], object],
    spark: SparkSession,
    data_dir: str,
    table: str,
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    stored = copy_snapshot_table(snapshot, table)
    job(stored, snapshot.messages(), table)
    return stored.read()


def express_bill_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the express bill table after merging the latest change per bill in a single batch."""
    return _run_on_table_copy(merge_changes, spark, data_dir, "tbl_express_bill")


def customer_partial_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after applying partial updates from the CRM feed."""
    return _run_on_table_copy(patch_columns, spark, data_dir, "tbl_customer")


def waybill_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waybills that remain after applying every delete in the feed."""
    remaining = _run_on_table_copy(delete_deleted, spark, data_dir, "tbl_waybill")
    return remaining.select(
        "id", "waybill_number", "express_bill_number", "cid", "cdt", "udt"
    )


def package_apply_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the package table after applying the feed's inserts, updates and deletes in order."""
    return _run_on_table_copy(replay_changes, spark, data_dir, "tbl_express_package")


def transport_point_in_time(
    spark: SparkSession, data_dir: str, instant: str = "2024-03-18 12:00:00"
) -> DataFrame:
    """Reconstruct the transport records at a point in time from the snapshot and the CDC feed."""
    snapshot = Snapshot(spark, data_dir)
    table = "tbl_transport_record"
    output_columns = "pw_waybill_number sw_id ew_id transport_tool_id state actual_arrivals_dt udt".split()
    changes = feeds.parse_table_changes(
        snapshot.messages(), table, ["id", *output_columns]
    )
    return table_as_of(
        snapshot.table(table).select("id", *output_columns), changes, instant
    ).select("id", "msg_id", *output_columns)


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's name, mobile, type and state."""
    snapshot = Snapshot(spark, data_dir)
    changes = feeds.parse_table_changes(snapshot.messages(), "tbl_customer")
    history = Table(
        spark, new_work_folder(spark, "customer-history"), ["id", "version_no"]
    )
    versions = build_version_history(
        snapshot.table("tbl_customer"), changes, ["name", "mobile", "type", "state"]
    )
    history.replace(versions, check_unique=False)
    return history.read()
