"""Streaming sources for queue messages and text: Kafka, folders and archive replay."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from parcelhouse.sizing import SMALLEST_SHARE_BYTES, get_input_bytes
from parcelhouse.sources.order_files import watch_order_lines
from parcelhouse.storage.files import Folder
from parcelhouse.workspace import new_work_folder

MESSAGE_SCHEMA = "msg_id bigint, topic string, arrived_at timestamp_ntz, value string"

REPLAY_BATCHES = 3

_PARTITION_BITS = 12


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` is unique per topic and increases within each partition.

    A partition or offset that overflows ``msg_id`` fails the batch, because id collisions would cause message loss.
    """
    in_range = (
        f"partition < {2**_PARTITION_BITS} AND offset < {2 ** (63 - _PARTITION_BITS)}"
    )
    overflow_error = "raise_error(concat('partition ', partition, ' at offset ', offset, ' does not fit a message id'))"
    return records.selectExpr(
        f"IF({in_range}, shiftleft(offset, {_PARTITION_BITS}) + partition, {overflow_error}) AS msg_id",
        "topic",
        "TIMESTAMP_NTZ '1970-01-01 08:00:00' + unix_micros(timestamp) * INTERVAL 1 MICROSECOND AS arrived_at",
        "CAST(value AS string) AS value",
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    messages_per_batch: int = 10_000_000,
) -> DataFrame:
    """Stream Kafka topics from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def watch_messages(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream messages from existing and new Parquet files in a folder, oldest file first."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def watch_texts(
    spark: SparkSession, source: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines into a ``text`` column from a landing folder or from ``socket://host:port``."""
    url = urlsplit(source)
    if url.scheme == "socket":
        return spark.readStream.load(
            format="socket", host=url.hostname, port=url.port
        ).toDF("text")
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(source)
        .toDF("text")
    )


def _build_replay_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer that splits ``df`` into enough files to parallelise each of several micro-batches."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(
        1, min(cores, get_input_bytes(df) // (REPLAY_BATCHES * SMALLEST_SHARE_BYTES))
    )
    return df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / (REPLAY_BATCHES * files_per_batch))
    )


def _set_mtimes_in_name_order(folder: Folder, files: Sequence[str]) -> None:
    """Set modification times in file name order, since file streams sort by mtime and tasks finish in any order."""
    now = int(time.time())
    for age_seconds, path in enumerate(sorted(files, reverse=True)):
        folder.set_modified(path.rsplit("/", 1)[1], (now - age_seconds) * 1000)


def _get_files_per_batch(spark: SparkSession, file_count: int) -> int:
    """Return a batch size targeting ``REPLAY_BATCHES``, capped at four files per core (large archives take more)."""
    return max(
        1,
        min(
            math.ceil(file_count / REPLAY_BATCHES),
            4 * spark.sparkContext.defaultParallelism,
        ),
    )


def replay(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Replay a Parquet archive unchanged as a stream of several micro-batches, optionally selecting ``columns``.

    An archive with too few files is first copied to a work folder as smaller files.
    """
    archive_df = spark.read.parquet(path).select(*columns or ["*"])
    files = archive_df.inputFiles()
    if len(files) < REPLAY_BATCHES:
        path = new_work_folder(spark, "replay")
        _build_replay_writer(archive_df).parquet(path)
        files = spark.read.schema(archive_df.schema).parquet(path).inputFiles()
        _set_mtimes_in_name_order(Folder(spark, path), files)
    reader = spark.readStream.schema(archive_df.schema).option(
        "maxFilesPerTrigger", _get_files_per_batch(spark, len(files))
    )
    return reader.parquet(path)


def replay_order_files(lines: DataFrame) -> DataFrame:
    """Write archived order lines to text files and stream them with the same reader as live orders."""
    spark = lines.sparkSession
    folder = new_work_folder(spark, "replay")
    _build_replay_writer(lines.select("line_text")).text(folder)
    return watch_order_lines(
        spark,
        folder,
        _get_files_per_batch(spark, len(spark.read.text(folder).inputFiles())),
        "*.txt",
    )
