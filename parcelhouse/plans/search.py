"""Search bills and waybills, and populate their search indexes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelhouse.operators.changes import DELETE, latest_per_key
from parcelhouse.operators.finding import find_by_examples, ranked_search, top_terms
from parcelhouse.operators.joins import UniqueKey, lookup, deduplicate_by_key, union_all
from parcelhouse.session import run_concurrently
from parcelhouse.sources import feeds
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.search_index import SearchIndexes
from parcelhouse.streaming.mirrors import sync_from_archive
from parcelhouse.workspace import new_work_folder

# Default queries, as submitted by a search form: an unset field is 0, -1, "" or None.
BILL_EXAMPLES = (
    {
        "order_channel_id": 1,
        "order_terminal_type": 2,
        "type": 1,
        "is_collect_package_timeout": 0,
        "remark": None,
    },
    {"remark": "call first", "express_number": "", "eid": -1, "order_channel_id": 0},
    {"is_collect_package_timeout": 1, "type": 2},
)

COUNTED_FIELDS = (
    "delivery_customer_name",
    "receive_customer_name",
    "pkg_number",
    "remark",
)
FACET_FIELDS = ("delivery_customer_name", "pkg_number", "remark")
SEARCHED_FIELDS = (
    "delivery_customer_name",
    "delivery_addr",
    "receive_customer_name",
    "receive_addr",
    "remark",
)


def query_by_example(
    spark: SparkSession,
    data_dir: str,
    examples: Sequence[Mapping[str, Any]] = BILL_EXAMPLES,
) -> DataFrame:
    """For each example, return the bills that match all of its populated fields."""
    output_columns = "example_no id express_number order_channel_id order_terminal_type is_collect_package_timeout type remark"
    return find_by_examples(
        Snapshot(spark, data_dir).table("tbl_express_bill"), examples
    ).select(*output_columns.split())


def waybill_terms_count(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = COUNTED_FIELDS
) -> DataFrame:
    """Return the ten most frequent values of each of ``fields``, with their waybill counts."""
    return top_terms(Snapshot(spark, data_dir).table("tbl_waybill"), fields)


def waybill_ranked_search(
    spark: SparkSession,
    data_dir: str,
    text: str = "Velora Plaza 门卫 call first",
    size: int = 20,
) -> DataFrame:
    """Run a full-text search on waybill names, addresses and remarks, and return the top hits with highlights."""
    return ranked_search(
        Snapshot(spark, data_dir).table("tbl_waybill"), SEARCHED_FIELDS, text, size
    )


def search_index_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all bills and waybills, remove those whose last change is a delete, and return the documents."""
    snapshot = Snapshot(spark, data_dir)
    indexes = SearchIndexes(spark, new_work_folder(spark, "search"))

    def build_index(name: str) -> DataFrame:
        indexes.load(name, snapshot.table(name))
        changes = feeds.parse_table_changes(snapshot.messages(), name, ["id"])
        indexes.remove(
            name,
            latest_per_key(changes, ["id"], "change_order").where(f"op = '{DELETE}'"),
        )
        return indexes.documents(name)

    return union_all(run_concurrently(spark, build_index, indexes.stored))


def search_index_facets(
    spark: SparkSession,
    data_dir: str,
    text: str = "Quenby tower 北门 velora",
    counted: Sequence[str] = FACET_FIELDS,
) -> DataFrame:
    """Search the waybill index built from the CDC feed and return all hits, the hit count and facet counts."""
    indexes = sync_from_archive(
        SearchIndexes(spark, new_work_folder(spark, "search"), ["tbl_waybill"]),
        data_dir,
    )
    return indexes.search("tbl_waybill", SEARCHED_FIELDS, text, counted)


def search_index_update(
    spark: SparkSession, data_dir: str, congested_warehouse: int = 1
) -> DataFrame:
    """Patch indexed waybills with their last warehouse, then expedite those at ``congested_warehouse`` or collected late.

    ``patched`` and ``matched`` flag the documents affected by the partial update and the update-by-query, respectively.
    """
    snapshot = Snapshot(spark, data_dir)
    indexes = SearchIndexes(spark, new_work_folder(spark, "search"), ["tbl_waybill"])
    indexes.seed(snapshot)
    sync_from_archive(indexes, data_dir)
    last_warehouses = deduplicate_by_key(
        snapshot.table("tbl_transport_record"), "pw_waybill_id", "ew_id"
    ).toDF("id", "last_warehouse_id")
    indexes.patch("tbl_waybill", last_warehouses)
    is_delayed = (col("last_warehouse_id") == congested_warehouse) | (
        col("is_collect_package_timeout") == 1
    )
    indexes.update_where(
        "tbl_waybill", is_delayed, {"transform_type": 2, "remark": "expedite"}
    )

    output_columns = "id waybill_number cid eid is_collect_package_timeout transform_type receive_addr udt remark"
    return lookup(
        indexes.stored["tbl_waybill"].read(),
        UniqueKey("id"),
        last_warehouses,
        reached="true",
    ).select(
        *output_columns.split(),
        "last_warehouse_id",
        col("reached").isNotNull().alias("patched"),
        is_delayed.eqNullSafe(True).alias("matched"),
    )
