"""Read and parse shop orders from JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    schema_of_variant,
    try_parse_json,
)

from parcelhouse.functions.json_text import quote_decimals, with_json_object
from parcelhouse.functions.text import is_blank_sql
from parcelhouse.sources.text_files import short_file_path

# Maps the shop's JSON field names to output column names.
ORDER_FIELDS = {
    "id": "id",
    "areaName": "area_name",
    "category": "category",
    "money": "money",
    "timestamp": "order_time",
}
ORDER_COLUMNS = list(ORDER_FIELDS.values())

_ORDER_JSON_SCHEMA = ", ".join(
    f"{field} {'bigint' if field == 'id' else 'string'}" for field in ORDER_FIELDS
)


def filter_order_lines(file_lines: DataFrame) -> DataFrame:
    """Filter archived lines to those from ``orders/*.json`` files."""
    path = col("file_path")
    return file_lines.where(
        path.startswith("orders/") & path.rlike(r"^orders/[^/]*\.json\z")
    )


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.json`` files in a folder as ``file_path`` and ``line_text``."""
    return spark.read.text(folder, pathGlobFilter="*.json").select(
        short_file_path(2), col("value").alias("line_text")
    )


def watch_order_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000, names: str = "*.json"
) -> DataFrame:
    """Stream ``file_path`` and ``line_text`` from existing and new files in a folder that match the glob ``names``."""
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        folder, pathGlobFilter=names
    )
    return stream.select(short_file_path(2), col("value").alias("line_text"))


def parse_orders(lines: DataFrame) -> DataFrame:
    """Add the parsed order columns to each line, with a rejection ``reason`` for invalid lines.

    A valid order is a well-formed JSON object whose id is an unquoted integer. Other fields are kept as raw strings.
    """
    return with_json_object(
        lines, "found", quote_decimals("line_text"), _ORDER_JSON_SCHEMA
    ).selectExpr(
        *lines.columns,
        *[f"found.{field} AS {column}" for field, column in ORDER_FIELDS.items()],
        f"""CASE
            WHEN found IS NULL THEN IF({is_blank_sql("line_text")}, 'blank', 'malformed')
            WHEN found.id IS NULL THEN 'no_id'
        END AS reason""",
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the schema of JSON lines, returning a ``line_count`` per top-level ``field`` and ``json_type``."""
    fields = try_parse_json("line_text").try_cast("map<string,variant>")
    return (
        lines.select(explode(fields).alias("field", "content"))
        .groupBy("field", schema_of_variant("content").alias("json_type"))
        .agg(count("*").alias("line_count"))
    )


def check_fields(schema_df: DataFrame) -> DataFrame:
    """Validate an inferred schema against the five expected order fields.

    For each ``field``, return its ``json_types``, the ``fitting_lines`` and ``misfit_lines`` counts, and a ``status``:
    ``missing`` if it is never populated (which suggests an upstream rename), otherwise ``mistyped`` or ``ok``.
    """
    expected_df = schema_df.sparkSession.sql(
        f"SELECT explode(array{tuple(ORDER_FIELDS)}) AS field"
    )
    is_valid_type = """CASE field WHEN 'id' THEN json_type = 'BIGINT'
        WHEN 'money' THEN json_type RLIKE '^(STRING|BIGINT|DECIMAL|DOUBLE)' ELSE json_type = 'STRING' END"""
    status = "CASE WHEN size(json_types) = 0 THEN 'missing' WHEN misfit_lines > 0 THEN 'mistyped' ELSE 'ok' END"
    return (
        expected_df.join(schema_df.where("json_type != 'VOID'"), "field", "left")
        .groupBy("field")
        .agg(
            expr(
                "sort_array(collect_set(regexp_extract(json_type, '^[A-Z]+', 0))) AS json_types"
            ),
            expr(f"sum(IF({is_valid_type}, line_count, 0)) AS fitting_lines"),
            expr(f"sum(IF(NOT {is_valid_type}, line_count, 0)) AS misfit_lines"),
        )
        .withColumn("status", expr(status))
    )
