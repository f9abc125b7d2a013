"""Read landed text files as numbered lines: ``file_path``, ``line_no`` (1-based) and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    substring_index,
)

from parcelhouse.operators.joins import join_on_keys
from parcelhouse.workspace import materialize


def short_file_path(depth: int) -> Column:
    """Return the last ``depth`` components of each row's input file path."""
    return substring_index("_metadata.file_path", "/", -depth).alias("file_path")


def read_lines(spark: SparkSession, pattern: str, depth: int) -> DataFrame:
    """Read numbered lines from files matching ``pattern``, keeping the last ``depth`` components of each path.

    Large files are split into blocks across tasks. A line's number is its position within its block plus the
    line count of all preceding blocks, so no task has to read an entire file.
    """
    raw_df = spark.read.text(pattern).select(
        short_file_path(depth),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    raw_df = materialize(raw_df, "lines")
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - col("lines")
    block_offsets_df = (
        raw_df.groupBy("file_path", "block")
        .agg(F.min("serial").alias("first"), count("*").alias("lines"))
        .select(
            "file_path",
            "block",
            (preceding_line_count - col("first") + 1).alias("shift"),
        )
    )
    joined_df = join_on_keys(raw_df, block_offsets_df, ["file_path", "block"], "left")
    return joined_df.selectExpr("file_path", "serial + shift AS line_no", "line_text")
