"""Streaming aggregations that maintain running totals.

None of them uses a watermark: late messages must always be counted, and one bad timestamp far in the future would
cause all subsequent messages to be dropped. State is therefore unbounded, so use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    lit,
    regexp_substr,
)
from pyspark.sql.streaming import StreamingQuery

from parcelhouse.functions.text import words
from parcelhouse.functions.times import valid_time
from parcelhouse.operators.changes import INSERT
from parcelhouse.operators.joins import join_on_keys
from parcelhouse.sources import feeds
from parcelhouse.sources.order_files import (
    ORDER_COLUMNS,
    filter_order_lines,
    parse_orders,
)
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.sources.streams import replay_order_files
from parcelhouse.storage.table import Table
from parcelhouse.streaming.runner import (
    TRIGGER_NO_DELAY,
    Batch,
    run_to_completion,
    start,
)
from parcelhouse.workspace import cached

DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
VALID_AMOUNT_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task; partial aggregation combines them before the shuffle.
    Each batch has one timestamp that is stable across replays, so a row is new if its min and max batch times match.
    """
    grouped = stream_df.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def add_to_totals(table: Table, increments_df: DataFrame, batch: Batch) -> None:
    """Add a batch's increments to the stored totals by key, skipping batches already committed before a restart."""
    if not batch.is_new_to(table):
        batch.skip()
        return
    version = table.create(increments_df.schema).version()
    measures = [field for field in version.schema if field.name not in version.keys]
    stored_df = table.read().selectExpr(
        *version.keys,
        f"struct({', '.join(field.name for field in measures)}) AS stored",
    )
    sum_exprs = [
        f"CAST({field.name} + coalesce(stored.{field.name}, 0) AS {field.dataType.simpleString()}) AS {field.name}"
        for field in measures
    ]
    totals_df = join_on_keys(increments_df, stored_df, version.keys, "left").selectExpr(
        *version.keys, *sum_exprs
    )
    table.upsert(totals_df, batch.notes, check_unique=False)


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count each ``word`` as ``total`` in a batch or streaming DataFrame. Case- and punctuation-sensitive."""
    return (
        texts.select(explode(words(column)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("total"))
    )


def word_totals(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/word_totals", ["word"])


def follow_words(
    texts: DataFrame, folder: str, progress: str, every: str | None = TRIGGER_NO_DELAY
) -> StreamingQuery:
    """Maintain the ``word_totals`` table. Each batch upserts only the changed totals; an empty batch upserts nothing."""
    counts_df = count_words(texts)
    table = word_totals(texts.sparkSession, folder).create(counts_df.schema)
    return start(
        counts_df,
        lambda batch: table.upsert(batch.rows, check_unique=False),
        progress,
        every,
        "update",
    )


def hourly_bill_counts(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/hourly_bill_counts",
        ["hour_start", "order_channel_id"],
        null_keys=True,
    )


def _count_bills(bills_df: DataFrame) -> DataFrame:
    return bills_df.groupBy("hour_start", "order_channel_id").agg(
        count("*").alias("bill_count")
    )


def follow_new_bills(
    messages: DataFrame,
    folder: str,
    progress: str,
    every: str | None = TRIGGER_NO_DELAY,
) -> StreamingQuery:
    """Maintain the ``hourly_bill_counts`` table, counting distinct inserted bills by creation hour and order channel."""
    changes_df = feeds.parse_table_changes(
        messages, "tbl_express_bill", ["id", "order_channel_id", "cdt"]
    )
    bills_df = changes_df.where((col("op") == INSERT) & valid_time("cdt").isNotNull())
    bills_df = bills_df.selectExpr(
        "concat(left(cdt, 13), ':00:00') AS hour_start", "order_channel_id", "id"
    )
    table = hourly_bill_counts(messages.sparkSession, folder).create(
        _count_bills(bills_df).schema
    )

    def write_batch(batch: Batch) -> None:
        add_to_totals(table, _count_bills(batch.rows), batch)

    return start(deduplicate_stream(bills_df), write_batch, progress, every, "update")


def aggregate_orders(orders_df: DataFrame) -> DataFrame:
    """Compute the order count, missing or invalid price count, and exact total amount by day, area and category."""
    day = regexp_substr("order_time", lit(DATE_PREFIX_PATTERN)).try_cast("date")
    price = regexp_substr("money", lit(VALID_AMOUNT_PATTERN)).cast("decimal(18,2)")
    return orders_df.groupBy(day.alias("day"), "area_name", "category").agg(
        count("*").alias("order_count"),
        count_if(price.isNull()).alias("unpriced_count"),
        coalesce(F.sum(price), lit(0)).cast("decimal(28,2)").alias("money_total"),
    )


def order_totals(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/order_totals",
        ["day", "area_name", "category"],
        null_keys=True,
    )


def get_rejected_order_lines_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/refused_order_lines", keys=[])


def follow_orders(
    lines: DataFrame, folder: str, progress: str, every: str | None = TRIGGER_NO_DELAY
) -> StreamingQuery:
    """Maintain the ``order_totals`` table from deduplicated orders. Quarantine invalid lines in ``refused_order_lines``."""
    spark = lines.sparkSession
    rejection_expr = (
        "IF(reason IS NULL, NULL, struct(file_path, reason, line_text)) AS refusal"
    )
    parsed_df = parse_orders(lines).selectExpr(*ORDER_COLUMNS, rejection_expr)
    totals_table = order_totals(spark, folder).create(
        aggregate_orders(parsed_df).schema
    )
    quarantine_table = get_rejected_order_lines_table(spark, folder)

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            if batch.is_new_to(quarantine_table):
                quarantine_table.append(
                    batch_df.where("refusal IS NOT NULL").select("refusal.*"),
                    batch.notes,
                )
            add_to_totals(
                totals_table, aggregate_orders(batch_df.where("refusal IS NULL")), batch
            )

    return start(deduplicate_stream(parsed_df), write_batch, progress, every, "update")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents with a batch query."""
    return count_words(Snapshot(spark, data_dir).dataset("documents"))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the documents as a stream and return the stored word totals."""
    texts = Snapshot(spark, data_dir).stream("documents", "text")
    return word_totals(spark, run_to_completion(follow_words, texts)).read()


def hourly_bill_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CDC feed as a stream and return the stored counts of new bills by hour and channel."""
    return hourly_bill_counts(
        spark,
        run_to_completion(follow_new_bills, Snapshot(spark, data_dir).message_stream()),
    ).read()


def order_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order files as a stream and return the stored totals by day, area and category."""
    lines = replay_order_files(
        filter_order_lines(Snapshot(spark, data_dir).file_lines())
    )
    return order_totals(spark, run_to_completion(follow_orders, lines)).read()
