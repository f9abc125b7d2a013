"""Refresh the bill summary from raw CDC feeds in one batch job, so late and corrected rows also update past days.

The first run is a full build. Each derived table records the versions of its source tables, so later runs are
incremental: they recompute only the bills affected by a changed row and the summaries for those bills' days.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelhouse.operators.changes import build_upserts_and_deletes
from parcelhouse.operators.joins import union_all
from parcelhouse.operators.keys import KeyFilter, filter_by_any_keys
from parcelhouse.plans.lookups import PrunedSources
from parcelhouse.plans.warehouse import SOURCE_VERSIONS_KEY, EXPRESS_BILLS, Warehouse
from parcelhouse.sources.snapshot import Snapshot, Sources
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.table import Table
from parcelhouse.workspace import materialize, new_work_folder

# Bill detail lookups, deepest dependency first: (lookup table, join key, referencing table, foreign key expressions).
BILL_LOOKUPS = (
    ("tbl_company", "id", "tbl_company_dot_map", ["company_id"]),
    ("tbl_company_dot_map", "dot_id", "tbl_dot", ["id"]),
    ("tbl_dot", "id", "tbl_pkg", ["pw_dot_id"]),
    ("tbl_pkg", "pw_bill", "tbl_express_bill", ["express_number"]),
    ("tbl_address", "id", "tbl_consumer_address_map", ["address_id"]),
    ("tbl_consumer_address_map", "consumer_id", "tbl_customer", ["id"]),
    ("tbl_customer", "id", "tbl_express_bill", ["cid"]),
    ("tbl_courier", "id", "tbl_express_bill", ["eid"]),
    (
        "tbl_codes",
        "code",
        "tbl_express_bill",
        ["string(order_channel_id)", "string(order_terminal_type)"],
    ),
)
BILL_SOURCES = [EXPRESS_BILLS.facts, *[table for table, *_ in BILL_LOOKUPS]]


def find_stale_bill_ids(
    mirror: Mirror, processed_versions: dict[str, int]
) -> DataFrame:
    """Return ids of bills that changed, or whose direct or transitive lookups changed, since the given versions.

    Rows that reference a changed row are found with a single scan per table. The scan also matches rows that
    only referenced it in an earlier version; recomputing those is redundant but harmless.
    """
    key_filters: dict[str, dict[str, KeyFilter]] = defaultdict(dict)

    def get_affected_rows(table_name: str) -> list[DataFrame]:
        table, dfs = mirror.stored[table_name], []
        if (
            table_name == EXPRESS_BILLS.facts
            or table.version().number != processed_versions[table_name]
        ):
            dfs.append(table.touched_since(processed_versions[table_name]))
        if key_filters[table_name]:
            key_columns = {
                key_filter.column: expr(key_expr)
                for key_expr, key_filter in key_filters[table_name].items()
            }
            matched_rows = filter_by_any_keys(
                table.past_and_present().withColumns(key_columns),
                list(key_filters[table_name].values()),
            )
            dfs.append(matched_rows.drop(*key_columns))
        return dfs

    for table_name, join_key, referencing_table, key_exprs in BILL_LOOKUPS:
        affected_dfs = get_affected_rows(table_name)
        for key_expr in key_exprs if affected_dfs else ():
            key_filters[referencing_table][key_expr] = KeyFilter.of(
                union_all(affected_dfs),
                join_key,
                f"sought_{len(key_filters[referencing_table])}",
            )
    return materialize(
        union_all(get_affected_rows(EXPRESS_BILLS.facts)).select("id").distinct(),
        "stale-ids",
    )


def _refresh_detail(detail: Table, mirror: Mirror) -> None:
    current_versions = {
        name: table.version().number for name, table in mirror.stored.items()
    }
    processed_versions = detail.note(SOURCE_VERSIONS_KEY)
    if processed_versions is None:
        detail.replace(
            EXPRESS_BILLS.widen(mirror.table(EXPRESS_BILLS.facts), mirror),
            {SOURCE_VERSIONS_KEY: current_versions},
        )
    elif processed_versions != current_versions:
        stale_ids = find_stale_bill_ids(mirror, processed_versions)
        bills = materialize(
            mirror.table(EXPRESS_BILLS.facts, KeyFilter.of(stale_ids, "id")),
            "stale-bills",
        )
        enriched_bills = EXPRESS_BILLS.widen(
            bills, PrunedSources(mirror, bills, EXPRESS_BILLS.trail)
        )
        detail.apply(
            build_upserts_and_deletes(stale_ids, enriched_bills),
            notes={SOURCE_VERSIONS_KEY: current_versions},
        )


def refresh_bills(snapshot: Sources, messages: DataFrame, warehouse_dir: str) -> Table:
    """Merge ``messages`` into the source tables in ``warehouse_dir``, then refresh the bill detail and summary.

    The first run seeds the source tables from ``snapshot``. A run interrupted at any point is completed by the next.
    """
    mirror = Mirror(snapshot.spark, f"{warehouse_dir}/sources", BILL_SOURCES)
    mirror.seed(snapshot)
    mirror.apply(messages)
    warehouse = Warehouse(mirror, warehouse_dir)
    _refresh_detail(warehouse.detail(EXPRESS_BILLS), mirror)
    return warehouse.refresh_summary(EXPRESS_BILLS)


def changes_to_bill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both CDC feeds to the bill source tables and return the daily bill summary."""
    snapshot = Snapshot(spark, data_dir)
    return refresh_bills(
        snapshot, snapshot.messages(), new_work_folder(spark, "refreshed")
    ).read()
