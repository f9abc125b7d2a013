"""Change logs built from the CDC feeds, and reports that monitor feed health."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    from_json,
    get_json_object,
    min_by,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from parcelhouse.functions.json_text import (
    TEXT_FIELDS,
    evaluate_once,
    quote_decimals,
    with_json_object,
)
from parcelhouse.functions.text import name_sql, safe_cast_sql
from parcelhouse.functions.times import (
    epoch_time,
    exact_seconds_between,
    parse_microsecond_time,
)
from parcelhouse.operators.changes import DELETE, INSERT, UPDATE, collapse_signed
from parcelhouse.operators.joins import join_on_keys
from parcelhouse.operators.ordered import (
    OrderedGroups,
    position,
    previous_value,
    running_max,
)
from parcelhouse.sources import feeds
from parcelhouse.sources.registry import (
    CRM,
    FREIGHT,
    TABLES,
    full_schema_of,
    schema_of,
    topic_of,
)
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES, Snapshot
from parcelhouse.storage.mirror import get_quarantine_table
from parcelhouse.workspace import materialize, new_work_folder

log = logging.getLogger(__name__)

ROW = ["table_name", "id"]
_NUMBER_TYPES = ("int", "bigint", "double")


def _message_digest() -> Column:
    """Return the SHA-256 digest of the payload, a compact key for deduplicating redelivered messages."""
    return unhex(sha2("value", 256)).alias("digest")


def change_log(
    messages: DataFrame, topic: str, fields: Sequence[str] = ("udt", "remark")
) -> DataFrame:
    """Return a feed's changes with the given row image ``fields`` as strings and a per-key sequence number ``seq``."""
    image_cols = [col("image")[field].alias(field) for field in fields]
    changes = feeds.parse_changes(messages, topic, fields=fields).select(
        *ROW, "op", "known_op", "change_order", *image_cols
    )
    changes = materialize(changes, f"{topic}-changes")
    log.info(
        "%s: %d changes have an unknown operation code",
        topic,
        changes.where("NOT known_op").count(),
    )
    changes_by_key = OrderedGroups.of(
        changes.drop("known_op"), ROW, ["change_order"], is_stored=True
    )
    return changes_by_key.with_columns(seq=position()).rows


def typed_changes(messages: DataFrame, table: str) -> DataFrame:
    """Cast a table's changes to its schema, with ``msg_id``, ``op`` and a count of failed casts (``unfit_values``)."""
    schema = schema_of(table)
    changes = feeds.parse_changes(messages, topic_of(table), [table], schema.names)
    changes = feeds.to_typed_rows(changes, schema, "msg_id", "op", "image")
    cast_failure_exprs = [
        f"int({name_sql(field.name)} IS NULL AND image['{field.name}'] IS NOT NULL)"
        for field in schema
        if field.dataType.simpleString() != "string"
    ]
    return changes.withColumn(
        "unfit_values", expr(" + ".join(cast_failure_exprs))
    ).drop("image")


def signed_log(messages: DataFrame) -> DataFrame:
    """Convert freight changes to an append-only log: +1 adds a version (``udt``), -1 retracts an old or deleted one."""
    before = when(col("op") == UPDATE, get_json_object("value", "$.before"))
    deduplicated_df = (
        feeds.parse_changes(messages, FREIGHT, fields=["udt"])
        .select(
            *ROW,
            "op",
            expr("coalesce(image['udt'], '') AS version"),
            _message_digest(),
            before.alias("before"),
        )
        .withColumn(
            "before",
            expr(
                "IF(before IS NULL, NULL, coalesce(get_json_object(before, '$.udt'), ''))"
            ),
        )
        .distinct()
    )
    entries = f"array(struct(version, IF(op = '{DELETE}', -1, 1) AS sign), struct(before AS version, -1 AS sign))"
    return deduplicated_df.selectExpr(*ROW, f"inline({entries})").where(
        "version IS NOT NULL"
    )


def changed_columns(messages: DataFrame) -> DataFrame:
    """Count the updates that modify each freight table column, including changes from null and to null."""
    changes = feeds.parse_changes(messages, FREIGHT, fields=[])
    images_schema = f"before {TEXT_FIELDS}, after {TEXT_FIELDS}"
    diff_sql = """map_filter(
        map_zip_with(before, after, (name, old, new) ->
            CASE WHEN old <=> new THEN NULL WHEN old IS NULL THEN 'filled' WHEN new IS NULL THEN 'cleared' ELSE '' END),
        (name, difference) -> difference IS NOT NULL
    )"""
    return (
        with_json_object(
            changes.where(f"op = '{UPDATE}'"),
            "images",
            quote_decimals("value"),
            images_schema,
        )
        .select(*ROW, _message_digest(), "images.*")
        .selectExpr(*ROW, "digest", f"explode({diff_sql}) AS (column_name, difference)")
        .distinct()
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("change_count"),
            count_distinct("id").alias("row_count"),
            count_if(col("difference") == "filled").alias("filled_count"),
            count_if(col("difference") == "cleared").alias("cleared_count"),
        )
    )


def schema_drift(messages: DataFrame, tables: Sequence[str] = TABLES) -> DataFrame:
    """Report fields that are missing from the declared schema and values that fail to cast to their numeric type."""

    def build_schema_entry_sql(table: str) -> str:
        pairs = ", ".join(
            f"'{field.name}', '{field.dataType.simpleString()}'"
            for field in schema_of(table)
        )
        return f"'{table}', map({pairs})"

    cast_failure_sql = " ".join(
        f"WHEN '{dtype}' THEN {safe_cast_sql('text', dtype)} IS NULL"
        for dtype in _NUMBER_TYPES
    )
    return (
        feeds.filter_accepted(feeds.parse_messages(messages, [FREIGHT, CRM]))
        .where(col("table_name").isin(*tables))
        .selectExpr("msg_id", "table_name", "explode(image) AS (column_name, text)")
        .withColumn(
            "kind",
            evaluate_once(
                expr(
                    f"map({', '.join(map(build_schema_entry_sql, tables))})[table_name][column_name]"
                )
            ),
        )
        .where(f"kind IS NULL OR text IS NOT NULL AND CASE kind {cast_failure_sql} END")
        .groupBy(
            "table_name",
            "column_name",
            expr("IF(kind IS NULL, 'extra_column', 'bad_number') AS issue"),
        )
        .agg(
            count("*").alias("change_count"),
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
        )
    )


def replication_lag(messages: DataFrame) -> DataFrame:
    """Compute replication lag, redelivery counts and out-of-order counts per freight table and arrival day."""
    changes = feeds.parse_changes(messages, FREIGHT, fields=[]).select(
        *ROW,
        "msg_id",
        "change_order",
        _message_digest(),
        col("arrived_at").cast("date").alias("arrival_day"),
        exact_seconds_between(
            parse_microsecond_time("change_order.op_ts"), "arrived_at"
        ).alias("lag"),
    )
    changes = materialize(changes, "arrivals")
    group_cols = ["table_name", "arrival_day"]
    first_deliveries = (
        changes.groupBy("table_name", "digest")
        .agg(min_by("arrival_day", "msg_id").alias("arrival_day"))
        .groupBy(*group_cols)
        .agg(count("*").alias("first_count"))
    )
    metrics_df = (
        OrderedGroups.of(changes, ROW, ["msg_id"], is_stored=True)
        .with_columns(newest=running_max("change_order"))
        .rows.groupBy(*group_cols)
        .agg(
            count("*").alias("change_count"),
            count_if(col("newest") > col("change_order")).alias("out_of_order_count"),
            avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
    return join_on_keys(metrics_df, first_deliveries, group_cols, "left").selectExpr(
        *group_cols,
        "change_count",
        "change_count - coalesce(first_count, 0) AS redelivered_count",
        "out_of_order_count",
        "avg_lag_seconds",
        "max_lag_seconds",
    )


def feed_traffic(messages: DataFrame) -> DataFrame:
    """Count changes by operation, and rejected messages, per topic, arrival day and table.

    Messages that do not reference a registered table are grouped under a null ``table_name``.
    """
    is_accepted = "reason IS NULL"
    return (
        feeds.parse_messages(messages, fields=[])
        .groupBy(
            "topic",
            col("arrived_at").cast("date").alias("arrival_day"),
            expr("IF(reason = 'unknown_table', NULL, table_name) AS table_name"),
        )
        .agg(
            *[
                expr(f"count_if({is_accepted} AND op = '{op}') AS {op}_count")
                for op in feeds.OP_CODES
            ],
            expr(f"count_if({is_accepted} AND NOT known_op) AS unknown_op_count"),
            count("reason").alias("rejected_count"),
        )
    )


def capture_lag(messages: DataFrame) -> DataFrame:
    """Compute commit-to-capture and capture-to-arrival lag in seconds, per topic and arrival day."""

    def parse_crm_timestamp(field: str) -> Column:
        seconds = expr(f"string(envelope.{field} div 1000)")
        millis = col(f"envelope.{field}") % 1000
        return epoch_time(seconds) + millis * expr("INTERVAL 1 MILLISECOND")

    freight = feeds.parse_envelopes(
        messages, FREIGHT, ["op_ts", "current_ts"]
    ).withColumns(
        {
            "committed": parse_microsecond_time("envelope.op_ts"),
            "captured": parse_microsecond_time(
                translate("envelope.current_ts", "T", " ")
            ),
        }
    )
    crm = feeds.parse_envelopes(messages, CRM, ["es", "ts"]).withColumns(
        {"committed": parse_crm_timestamp("es"), "captured": parse_crm_timestamp("ts")}
    )
    stages = {"capture": ("committed", "captured"), "queue": ("captured", "arrived_at")}
    metrics = [
        agg_func(exact_seconds_between(*timestamp_cols)).alias(
            f"{agg_name}_{stage}_seconds"
        )
        for stage, timestamp_cols in stages.items()
        for agg_name, agg_func in (("avg", avg), ("max", F.max))
    ]
    timestamps_df = freight.drop("envelope").unionByName(crm.drop("envelope"))
    arrival_day = col("arrived_at").cast("date").alias("arrival_day")
    return timestamps_df.groupBy("topic", arrival_day).agg(
        count("*").alias("message_count"), *metrics
    )


def _row_state(image: str) -> Column:
    """Return a row image's ``udt`` and a ``content`` hash of its typed values, ignoring quoting and unknown fields."""
    dtypes_by_table = {
        table: dict(field.simpleString().split(":") for field in full_schema_of(table))
        for table in TABLES
    }
    dtypes_sql = f"from_json('{json.dumps(dtypes_by_table)}', 'map<string,{TEXT_FIELDS}>')[table_name]"
    casts_sql = " ".join(
        f"WHEN '{dtype}' THEN string({safe_cast_sql(f'{image}[name]', dtype)})"
        for dtype in _NUMBER_TYPES
    )
    normalized_sql = f"transform_values({dtypes_sql}, (name, kind) -> CASE kind {casts_sql} ELSE {image}[name] END)"
    return expr(
        f"struct({image}.udt AS udt, md5(to_json(map_values({normalized_sql}))) AS content)"
    )


def chain_breaks(messages: DataFrame) -> DataFrame:
    """Find freight changes that are inconsistent with the row's previous state, indicating a lost message.

    ``break_kind`` is ``lost_update`` if the ``before`` image differs from the previous ``after`` image in any column,
    ``lost_delete`` if an existing row is inserted again, and ``lost_insert`` if a deleted row is updated or deleted.
    Redelivered messages are deduplicated.
    """
    before = from_json(quote_decimals("value"), f"before {TEXT_FIELDS}")["before"]
    has_after_image = col("op") != DELETE
    changes = (
        feeds.parse_changes(messages, FREIGHT)
        .withColumn("before", evaluate_once(before))
        .select(
            *ROW,
            "op",
            _message_digest(),
            "change_order",
            when(col("before").isNotNull(), _row_state("before")).alias("found"),
            when(has_after_image, _row_state("image")).alias("left"),
        )
    )
    dedup_groups = changes.groupBy(
        *ROW, "op", "digest", "found", "left", "change_order.op_ts", "change_order.pos"
    )
    break_kind_sql = f"""CASE
        WHEN last IS NULL THEN NULL
        WHEN last.left IS NULL THEN IF(op = '{INSERT}', NULL, 'lost_insert')
        WHEN found IS NULL THEN IF(op = '{INSERT}', 'lost_delete', NULL)
        WHEN found.content != last.left.content THEN 'lost_update'
    END AS break_kind"""
    return (
        OrderedGroups.of(
            dedup_groups.agg(F.min("change_order.msg_id").alias("msg_id")),
            ROW,
            ["op_ts", "pos", "msg_id"],
        )
        .with_columns(last=previous_value(struct("msg_id", "left")))
        .rows.selectExpr(
            "msg_id",
            *ROW,
            "op",
            break_kind_sql,
            "found.udt AS found_udt",
            "last.msg_id AS previous_msg_id",
            "last.left.udt AS left_udt",
        )
        .where("break_kind IS NOT NULL")
    )


def freight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freight feed as an ordered change log with normalized table names and operations."""
    changes = change_log(Snapshot(spark, data_dir).messages(), FREIGHT)
    return changes.select(
        "change_order.msg_id",
        *ROW,
        "op",
        "change_order.op_ts",
        "change_order.pos",
        "udt",
        "remark",
        "seq",
    )


def crm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM feed as an ordered change log, exploding multi-row messages into one change per row."""
    changes = change_log(Snapshot(spark, data_dir).messages(), CRM)
    return changes.select(
        "change_order.msg_id",
        "change_order.row_no",
        *ROW,
        "op",
        "change_order.es",
        "udt",
        "remark",
        "seq",
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every message that yields no change, with its rejection reason."""
    quarantine = get_quarantine_table(spark, new_work_folder(spark, "quarantine"))
    quarantine.upsert(
        feeds.filter_rejected(
            feeds.parse_messages(Snapshot(spark, data_dir).messages(), fields=[])
        )
    )
    return quarantine.read()


def typed_transport_changes(
    spark: SparkSession, data_dir: str, table: str = "tbl_transport_record"
) -> DataFrame:
    """Extract one table's changes from the multi-table feed, as typed rows with their operation."""
    changes = materialize(
        typed_changes(Snapshot(spark, data_dir).messages(), table), "typed-changes"
    )
    log.info(
        "%s: %d values do not fit their type",
        table,
        changes.agg(F.sum("unfit_values")).first()[0] or 0,
    )
    return changes.drop("unfit_values")


def signed_version_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each freight row by collapsing the signed change log."""
    return collapse_signed(signed_log(Snapshot(spark, data_dir).messages()), ROW)


def changed_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns the freight system updates, and how often."""
    return changed_columns(Snapshot(spark, data_dir).messages())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the feeds and the declared schemas of the snapshot tables."""
    return schema_drift(Snapshot(spark, data_dir).messages(), SNAPSHOT_TABLES)


def replication_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication lag, redeliveries and out-of-order changes in the freight feed."""
    return replication_lag(Snapshot(spark, data_dir).messages())


def feed_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed brought per day and table: inserts, updates, deletes, unknown operations and rejects."""
    return feed_traffic(Snapshot(spark, data_dir).messages())


def lost_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each freight row's change history, where the mirror may need repair."""
    return chain_breaks(Snapshot(spark, data_dir).messages())


def capture_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's latency, split into capture lag and queue lag."""
    return capture_lag(Snapshot(spark, data_dir).messages())
