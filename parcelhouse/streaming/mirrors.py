"""Streaming queries that replicate source tables into mirrors. One query updates all tables in a mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelhouse.sources.registry import CRM, FREIGHT, TABLES_BY_TOPIC
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.storage.analytics_store import DEFAULT_TRIGGER, AnalyticsMirror
from parcelhouse.storage.mirror import Mirror
from parcelhouse.storage.search_index import DOCUMENT_NUMBER_COLUMNS, SearchIndexes
from parcelhouse.streaming.runner import TRIGGER_NO_DELAY, TRIGGER_AVAILABLE_NOW, start
from parcelhouse.workspace import new_work_folder

_COMMON_COLUMNS = {"cdt": "string", "udt": "string", "remark": "string"}


def follow_mirror(
    mirror: Mirror,
    messages: DataFrame,
    progress: str,
    every: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Create any missing mirror tables and start a query that applies CDC messages to the mirror."""
    mirror.create()
    return start(messages, lambda batch: mirror.apply(batch.rows), progress, every)


def follow_analytics(
    messages: DataFrame, folder: str, progress: str, every: str | None = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start a query that replicates both CDC feeds into the analytics store in ``folder``."""
    return follow_mirror(
        AnalyticsMirror(messages.sparkSession, folder), messages, progress, every
    )


def sync_from_archive(
    mirror: Mirror, data_dir: str, archive: str = "cdc_messages"
) -> Mirror:
    """Replay all messages from an archive in ``data_dir`` into the mirror and return the mirror."""
    messages = Snapshot(mirror.spark, data_dir).stream(archive)
    follow_mirror(
        mirror,
        messages,
        new_work_folder(mirror.spark, "progress"),
        TRIGGER_AVAILABLE_NOW,
    ).awaitTermination()
    return mirror


def ods_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the freight feed and return the rows of all freight tables."""
    mirror = sync_from_archive(
        Mirror(spark, new_work_folder(spark, "freight"), TABLES_BY_TOPIC[FREIGHT]),
        data_dir,
    )
    return mirror.overview(
        {"change_op": "string", **_COMMON_COLUMNS}
    ).withColumnRenamed("change_op", "op")


def crm_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the CRM feed and return the customers, addresses and customer-address mappings."""
    mirror = sync_from_archive(
        Mirror(spark, new_work_folder(spark, "crm"), TABLES_BY_TOPIC[CRM]), data_dir
    )
    customer_columns = {
        "name": "string",
        "mobile": "string",
        "type": "int",
        "state": "int",
    }
    address_columns = {
        "detail_addr": "string",
        "area_id": "bigint",
        "consumer_id": "bigint",
        "address_id": "bigint",
    }
    return mirror.overview({**customer_columns, **address_columns, "udt": "string"})


def analytics_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate both feeds into the analytics store and return its rows. Updates apply only to existing rows."""
    mirror = sync_from_archive(
        AnalyticsMirror(spark, new_work_folder(spark, "analytics")), data_dir
    )
    return mirror.overview({**_COMMON_COLUMNS, "sign": "int", "version": "int"})


def search_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the freight feed to the search indexes and return the bill and waybill documents."""
    indexes = sync_from_archive(
        SearchIndexes(spark, new_work_folder(spark, "search")), data_dir
    )
    output_columns = {
        "cid": "bigint",
        "eid": "bigint",
        "receive_addr": "string",
        "udt": "string",
        "remark": "string",
    }
    doc_number_columns = dict.fromkeys(DOCUMENT_NUMBER_COLUMNS.values(), "string")
    documents = indexes.overview({**doc_number_columns, **output_columns})
    return documents.selectExpr(
        "table_name AS index_name",
        "id",
        f"coalesce({', '.join(doc_number_columns)}) AS doc_number",
        *output_columns,
    )
