"""Streaming materialized views over the freight feed: live bill details, parcel positions and bill matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from parcelhouse.functions.times import (
    SECONDS_PER_DAY,
    to_local_epoch_seconds,
    format_date,
    time_text,
    valid_time,
)
from parcelhouse.operators.changes import INSERT, as_upserts, build_upserts_and_deletes
from parcelhouse.operators.joins import SkewedKey, lookup
from parcelhouse.operators.keys import KeyFilter, apply_row_filter
from parcelhouse.operators.ordered import OrderedGroups, running_min, running_sum
from parcelhouse.plans.dates import legs_with_times
from parcelhouse.plans.lookups import with_code, with_courier_dot
from parcelhouse.sources import feeds
from parcelhouse.sources.registry import FREIGHT, CodeList
from parcelhouse.sources.snapshot import Snapshot, Sources
from parcelhouse.storage.table import Table
from parcelhouse.streaming.runner import (
    TRIGGER_NO_DELAY,
    Batch,
    run_to_completion,
    start,
)
from parcelhouse.workspace import cached, materialize, measured

_PREVIOUS_VERSION_KEY = "version_before_last_batch"
_DOCUMENT_KEY_COLUMNS = ["id", "is_bill"]

LIVE_BILL_COLUMNS = """
    id express_number cid cname ctype eid ename dot_name order_channel_id order_channel_name
    is_collect_package_timeout day
""".split()


def live_bills(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/live_bills", order_by="change_order")


def enrich_bills(
    changes_df: DataFrame, customers_df: DataFrame, sources: Sources
) -> DataFrame:
    """Enrich bill changes with customer, courier, dot and channel names."""
    df = lookup(
        changes_df,
        SkewedKey(changes_df, "cid"),
        customers_df,
        cname="name",
        ctype="type",
    )
    df = with_courier_dot(df, sources).withColumn("day", format_date("cdt"))
    df = with_code(
        df,
        "order_channel_id",
        sources,
        CodeList.ORDER_CHANNEL,
        order_channel_name="code_desc",
    )
    return df.selectExpr(*LIVE_BILL_COLUMNS, "change_order", "op")


def follow_bills(
    messages: DataFrame,
    sources: Sources,
    folder: str,
    progress: str,
    every: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Stream bill changes into ``live_bills``, enriched with customer, courier, dot and channel names.

    The required customer columns are materialized once, sorted by id. Each batch reads only the customers it references.
    """
    columns = "id express_number cid eid order_channel_id is_collect_package_timeout cdt".split()
    changes_df = as_upserts(
        feeds.parse_table_changes(messages, "tbl_express_bill", columns)
    )
    customers_df = materialize(
        sources.table("tbl_customer").select("id", "name", "type").orderBy("id"),
        "customers",
    )
    empty_df = sources.spark.range(0).select(
        *[lit(None).cast(dtype).alias(name) for name, dtype in changes_df.dtypes]
    )
    table = live_bills(sources.spark, folder).create(
        enrich_bills(empty_df, customers_df, sources).drop("op").schema
    )

    def process_batch(batch: Batch) -> None:
        with measured(batch.rows) as batch_df:
            table.apply(
                enrich_bills(
                    batch_df,
                    apply_row_filter(customers_df, KeyFilter.of(batch_df, "cid", "id")),
                    sources,
                )
            )

    return start(changes_df, process_batch, progress, every)


def get_latest_positions(legs_df: DataFrame) -> DataFrame:
    """Return each waybill's position and status timestamp, based on its most recently started leg."""
    return (
        legs_df.groupBy("waybill_number")
        .agg(
            count("*").alias("leg_count"),
            expr("max(struct(started, id, arrived, sw_id, ew_id)) AS leg"),
        )
        .select(
            "waybill_number",
            "leg_count",
            expr("leg.id AS record_id"),
            expr("IF(leg.arrived IS NULL, 'departed', 'arrived') AS status"),
            expr("IF(leg.arrived IS NULL, leg.sw_id, leg.ew_id) AS warehouse_id"),
            time_text(coalesce("leg.arrived", "leg.started")).alias("since"),
        )
    )


def waybill_positions(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/waybill_positions", ["waybill_number"])


def follow_legs(
    messages: DataFrame,
    folder: str,
    progress: str,
    every: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Incrementally update ``waybill_positions`` from transport leg changes.

    When a leg is deleted or reassigned, its waybill falls back to an earlier leg, so the current legs are stored
    in a narrow state table. Each batch recomputes only the previous and current waybills of its changed legs.
    """
    spark = messages.sparkSession
    columns = "id pw_waybill_number sw_id ew_id start_vehicle_dt predict_arrivals_dt actual_arrivals_dt".split()
    changes_df = legs_with_times(
        as_upserts(feeds.parse_table_changes(messages, "tbl_transport_record", columns))
    ).selectExpr(
        "IF(started IS NULL, NULL, pw_waybill_number) AS waybill_number",
        *"id started arrived sw_id ew_id change_order op".split(),
    )
    legs_table = Table(
        spark, f"{folder}/tracked_legs", order_by="change_order", sort_by=["id"]
    )
    legs_table.create(changes_df.drop("op").schema)
    positions_table = waybill_positions(spark, folder).create(
        get_latest_positions(changes_df).schema
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            if batch.is_new_to(legs_table):
                legs_table.apply(
                    batch_df,
                    notes={
                        **batch.notes,
                        _PREVIOUS_VERSION_KEY: legs_table.version().number,
                    },
                )
            previous_df = legs_table.read(
                legs_table.note(_PREVIOUS_VERSION_KEY), KeyFilter.of(batch_df, "id")
            )
            waybill_numbers_df = previous_df.select("waybill_number").union(
                batch_df.select("waybill_number")
            )
            with cached(waybill_numbers_df.dropna().distinct()) as affected_df:
                positions_df = get_latest_positions(
                    legs_table.read(only=KeyFilter.of(affected_df, "waybill_number"))
                )
                positions_table.apply(
                    build_upserts_and_deletes(affected_df, positions_df),
                    check_unique=False,
                )

    return start(changes_df, process_batch, progress, every)


def match_waybills(
    documents_df: DataFrame, window_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """For each bill, count waybills with its ``number`` created up to ``window_seconds`` later and find the earliest.

    ``documents_df`` holds both bills and waybills, with columns ``is_bill``, ``id``, ``number`` and ``created``
    (seconds). To avoid a range join, a running waybill count is computed per number in reverse time order. A bill's
    match count is the difference between the running counts at the two bounds of its window.
    """
    events_df = documents_df.where(
        "number IS NOT NULL AND created IS NOT NULL"
    ).selectExpr("*", "explode(IF(is_bill, array(-1, 1), array(0))) AS side")
    events_df = events_df.withColumn(
        "ago", expr(f"-created - IF(side = -1, {window_seconds}, 0)")
    )
    running_stats = OrderedGroups.of(
        events_df, ["number"], ["ago", "side", "id"], is_stored=True
    ).with_columns(
        waybills=running_sum(expr("int(NOT is_bill)")),
        nearest=running_min(expr("IF(is_bill, NULL, struct(created, id))")),
    )
    unmatchable_df = documents_df.where(
        "is_bill AND (number IS NULL OR created IS NULL)"
    )
    return (
        running_stats.rows.where("is_bill")
        .unionByName(unmatchable_df, allowMissingColumns=True)
        .groupBy("id", "number", "created")
        .agg(
            expr("coalesce(sum(side * waybills), 0) AS match_count"),
            expr("max_by(nearest.id, side) AS nearest_id"),
            expr("max_by(nearest.created, side) AS nearest_created"),
        )
        .selectExpr(
            "id AS bill_id",
            "number AS express_number",
            "match_count",
            "IF(match_count > 0, nearest_id, NULL) AS waybill_id",
            "IF(match_count > 0, nearest_created - created, NULL) AS wait_seconds",
        )
    )


def bill_matches(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/bill_matches", ["bill_id"])


def _find_earlier_inserts(inserts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each document's earliest insert (``new``) where the stored insert (``old``) is missing or later."""
    payload_sql = "struct(change_order, number, created)"
    candidates_df = inserts_df.selectExpr(
        *_DOCUMENT_KEY_COLUMNS, f"{payload_sql} AS new"
    ).unionByName(
        existing_df.selectExpr(*_DOCUMENT_KEY_COLUMNS, f"{payload_sql} AS old"),
        allowMissingColumns=True,
    )
    earliest_df = candidates_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.min("new").alias("new"), F.min("old").alias("old")
    )
    return earliest_df.where("old IS NULL OR new.change_order < old.change_order")


def follow_matches(
    messages: DataFrame,
    folder: str,
    progress: str,
    every: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Incrementally update ``bill_matches``, matching each new bill to waybills created in the next 24 hours.

    Either side may arrive first or days late, and a watermarked join would drop that late data. Instead, the first
    insert of every bill and waybill is stored in a narrow state table, and each batch recomputes matches for the
    affected numbers. The state table is written last, so a retried batch sees the same state.
    """
    spark = messages.sparkSession
    columns = ["express_number", "express_bill_number", "cdt"]
    inserts_df = feeds.parse_changes(
        messages, FREIGHT, ["tbl_express_bill", "tbl_waybill"], columns
    ).where(f"op = '{INSERT}'")
    inserts_df = inserts_df.withColumn(
        "is_bill", expr("table_name = 'tbl_express_bill'")
    ).select(
        "id",
        "is_bill",
        "change_order",
        expr("IF(is_bill, image.express_number, image.express_bill_number) AS number"),
        to_local_epoch_seconds(valid_time(col("image")["cdt"])).alias("created"),
    )
    state_table = Table(
        spark,
        f"{folder}/first_inserts",
        _DOCUMENT_KEY_COLUMNS,
        sort_by=["is_bill", "id"],
    ).create(inserts_df.schema)
    matches_table = bill_matches(spark, folder)
    if not matches_table.exists():
        matches_table.create(match_waybills(state_table.read()).schema)

    def process_batch(batch: Batch) -> None:
        if not batch.is_new_to(state_table):
            return
        with (
            cached(batch.rows) as batch_df,
            cached(
                _find_earlier_inserts(
                    batch_df, state_table.read(only=KeyFilter.of(batch_df, "id"))
                )
            ) as earliest_df,
        ):
            upserts_df = earliest_df.select(*_DOCUMENT_KEY_COLUMNS, "new.*")
            number_filter = KeyFilter.of(
                earliest_df, "explode(array(new.number, old.number))", "number"
            )
            unchanged_df = state_table.read(only=number_filter).join(
                upserts_df, _DOCUMENT_KEY_COLUMNS, "left_anti"
            )
            with cached(
                upserts_df.unionByName(unchanged_df).drop("change_order")
            ) as affected_df:
                matches_table.upsert(match_waybills(affected_df), check_unique=False)
            state_table.upsert(upserts_df, batch.notes, check_unique=False)

    return start(inserts_df, process_batch, progress, every)


def live_bill_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return the live bill details, enriched from the snapshot."""
    snapshot = Snapshot(spark, data_dir)
    return (
        live_bills(
            spark, run_to_completion(follow_bills, snapshot.message_stream(), snapshot)
        )
        .read()
        .drop("change_order")
    )


def waybill_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return the latest known position of each waybill."""
    return waybill_positions(
        spark,
        run_to_completion(follow_legs, Snapshot(spark, data_dir).message_stream()),
    ).read()


def bill_waybill_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to completion and return each new bill's waybill matches in the following 24 hours."""
    return bill_matches(
        spark,
        run_to_completion(follow_matches, Snapshot(spark, data_dir).message_stream()),
    ).read()
