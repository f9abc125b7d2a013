"""Load landed CSV exports and JSON order files into tables, quarantining every rejected line."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.types import StructType

from parcelhouse.operators.joins import union_all
from parcelhouse.session import run_concurrently
from parcelhouse.sizing import ensure_parallelism
from parcelhouse.sources import csv_exports, order_files
from parcelhouse.sources.order_files import ORDER_COLUMNS
from parcelhouse.sources.registry import schema_of
from parcelhouse.sources.snapshot import SNAPSHOT_TABLES, Snapshot
from parcelhouse.storage.table import Table
from parcelhouse.workspace import cached, materialize, new_work_folder

log = logging.getLogger(__name__)

LINE_KEY_COLUMNS = ["file_path", "line_no"]

LEDGER_SCHEMA = (
    StructType()
    .add("file_path", "string")
    .add("line_no", "long")
    .add("table_name", "string")
    .add("status", "string")
    .add("id", "long")
    .add("cdt", "string")
    .add("remark", "string")
    .add("null_count", "integer")
)


def filter_export_lines(file_lines: DataFrame, table: str | None = None) -> DataFrame:
    """Return the archived lines from ``export/<table>/*.csv``, for one table or for all tables."""
    path = col("file_path")
    prefix = f"export/{table}/" if table else "export/"
    return file_lines.where(
        path.startswith(prefix) & path.rlike(r"^export/[^/]+/[^/]*\.csv\z")
    )


def with_load_status(
    parsed: DataFrame, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Add a ``status`` to one table's parsed lines: the parse error if any, otherwise ``loaded`` or ``duplicate``.

    The first valid line for each id is loaded, unless the id is in ``existing_ids``. The result is joined back on
    the unique line key rather than on id, which any number of lines may share.
    """
    first_lines = (
        parsed.where("problem IS NULL")
        .groupBy("row.id")
        .agg(F.min(struct(*LINE_KEY_COLUMNS)).alias("first"))
    )
    if existing_ids is not None:
        first_lines = first_lines.join(existing_ids, "id", "left_anti")
    status = expr("coalesce(problem, IF(is_first, 'loaded', 'duplicate'))")
    return parsed.join(
        first_lines.selectExpr("first.*", "true AS is_first"), LINE_KEY_COLUMNS, "left"
    ).withColumn("status", status)


class ExportLoader:
    """Loads CSV exports into one typed table per source table in ``folder``.

    The ``ledger`` records every processed line and is written last, so loads are idempotent: an interrupted load
    is reprocessed, and rerunning a completed load on the same files adds nothing.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[str] = SNAPSHOT_TABLES
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.ledger = Table(spark, f"{folder}/export_lines", LINE_KEY_COLUMNS)
        self.quarantine = Table(
            spark, f"{folder}/refused_export_lines", LINE_KEY_COLUMNS
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def load(self, lines: DataFrame) -> None:
        """Load the lines that are not yet recorded in the ledger."""
        self.ledger.create(LEDGER_SCHEMA)
        headers = csv_exports.parse_headers(lines, self.tables)
        table_names = [
            row.table_name for row in headers.select("table_name").distinct().collect()
        ]
        if table_names:
            entries = union_all(
                run_concurrently(
                    self.spark,
                    lambda name: self._load_table(name, lines, headers),
                    table_names,
                )
            )
            rejected = entries.where("status != 'loaded'").selectExpr(
                *LINE_KEY_COLUMNS, "status AS reason", "line_text"
            )
            self.quarantine.upsert(rejected, check_unique=False)
            self.ledger.append(entries.drop("line_text"))

    def _load_table(self, name: str, lines: DataFrame, headers: DataFrame) -> DataFrame:
        """Upsert one table's rows and return its ledger entries, including the text of rejected lines."""
        parsed = csv_exports.parse_export(lines, headers, name)
        existing_ids = None
        if self.ledger.version().segments:
            processed = self.ledger.read().where(f"table_name = '{name}'")
            parsed = parsed.join(processed, LINE_KEY_COLUMNS, "left_anti")
            existing_ids = processed.select("id")
        classified = with_load_status(
            materialize(parsed, "export-lines"), existing_ids
        ).selectExpr(
            *LINE_KEY_COLUMNS,
            "status",
            "IF(status = 'loaded', row, NULL) AS row",
            "IF(status = 'loaded', NULL, line_text) AS line_text",
        )
        classified = materialize(classified, "export-verdicts")
        self.table(name).upsert(
            classified.where("status = 'loaded'").select("row.*"), check_unique=False
        )

        columns = schema_of(name).names
        text_exprs = [
            f"{f'row.{column}' if column in columns else 'string(NULL)'} AS {column}"
            for column in ("cdt", "remark")
        ]
        null_count_expr = " + ".join(f"int(row.{column} IS NULL)" for column in columns)
        return classified.selectExpr(
            *LINE_KEY_COLUMNS,
            f"'{name}' AS table_name",
            "status",
            "row.id",
            *text_exprs,
            f"IF(status = 'loaded', {null_count_expr}, NULL) AS null_count",
            "line_text",
        )


def insert_exports(target: Table, rejects: Table, lines: DataFrame, table: str) -> None:
    """Insert the valid export lines of ``table`` into ``target`` with origin ``csv``.

    Rows whose id already exists with different values go to ``rejects``. Reinserting the same lines therefore
    changes neither table.
    """
    parsed = materialize(
        csv_exports.parse_export(
            lines, csv_exports.parse_headers(lines, [table]), table
        ),
        "export-lines",
    )
    valid_rows = (
        with_load_status(parsed)
        .where("status = 'loaded'")
        .selectExpr("row.*", "'csv' AS origin")
    )
    rejected_count = rejects.upsert(target.insert(valid_rows), check_unique=False)
    log.info("%s: %d rows refused because their id is taken", table, rejected_count)


class OrderBook:
    """Stores shop orders in ``folder``.

    Order ids are not unique, so rows use a surrogate key of load number and row number. Corrections by order id
    still write only the matching rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = Table(spark, f"{folder}/orders", ["load_no", "row_no"])
        self.quarantine = Table(spark, f"{folder}/refused_order_lines", keys=[])
        self.file_schema = Table(spark, f"{folder}/file_schema", keys=[])
        self.field_check = Table(spark, f"{folder}/field_check", ["field"])
        self.category_counts = Table(
            spark, f"{folder}/category_counts", ["category"], null_keys=True
        )

    def read(self) -> DataFrame:
        return self._orders.read().drop("load_no", "row_no")

    def load(self, lines: DataFrame, recreate: bool = False) -> int:
        """Append the orders in ``lines``, or overwrite the table if ``recreate``. Return the number loaded."""
        load_no = self._orders.version().number if self._orders.exists() else 0
        key_exprs = [
            f"{load_no}L AS load_no",
            "monotonically_increasing_id() AS row_no",
        ]
        with cached(order_files.parse_orders(lines)) as parsed:
            self._check_fields(parsed)
            rejected = parsed.where("reason IS NOT NULL").select(
                "file_path", "reason", "line_text"
            )
            orders = parsed.where("reason IS NULL").selectExpr(
                *key_exprs, *ORDER_COLUMNS, "1 AS sign", "1 AS version"
            )
            if recreate:
                self.quarantine.replace(rejected)
                return self._orders.replace(orders, check_unique=False)
            self.quarantine.append(rejected)
            return self._orders.append(orders)

    def _check_fields(self, lines: DataFrame) -> None:
        """Infer the files' schema, validate the five order fields against it, and store both results."""
        self.file_schema.replace(order_files.infer_schema(lines))
        self.field_check.replace(
            order_files.check_fields(self.file_schema.read()), check_unique=False
        )
        failures = sorted(self.field_check.read().where("status != 'ok'").collect())
        if missing := [
            failure.field for failure in failures if failure.status == "missing"
        ]:
            log.warning("orders: no line has the fields %s", ", ".join(missing))
        for failure in failures:
            if failure.misfit_lines:
                log.warning(
                    "orders: %s has an unexpected type in %d lines",
                    failure.field,
                    failure.misfit_lines,
                )

    def update(self, corrections: DataFrame) -> int:
        """Update the given columns in all rows matching a correction's ``id``. Return the affected row count."""
        return self._orders.update(corrections, on=["id"])

    def delete(self, keys: DataFrame) -> int:
        """Delete all rows whose ``id`` is in ``keys``. Return the affected row count."""
        return self._orders.delete(keys, on=["id"])

    def count_categories(self) -> DataFrame:
        """Store and return the number of orders per category."""
        counts = self.read().groupBy("category").agg(count("*").alias("order_count"))
        self.category_counts.replace(counts, check_unique=False)
        return self.category_counts.read()


def load_order_store(spark: SparkSession, data_dir: str) -> OrderBook:
    """Create an order store in a new work folder and load the archived order files from ``data_dir``."""
    store = OrderBook(spark, new_work_folder(spark, "orders"))
    store.load(
        ensure_parallelism(
            order_files.filter_order_lines(Snapshot(spark, data_dir).file_lines()),
            "line_no",
        )
    )
    return store


def csv_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports into typed tables and return the load status of every line."""
    loader = ExportLoader(spark, new_work_folder(spark, "exports"))
    loader.load(filter_export_lines(Snapshot(spark, data_dir).file_lines()))
    return loader.ledger.read()


def package_csv_insert(
    spark: SparkSession, data_dir: str, table: str = "tbl_express_package"
) -> DataFrame:
    """Return a snapshot table with its archived CSV rows inserted and every row tagged with its ``origin``."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_work_folder(spark, "archive")
    target = Table(spark, f"{folder}/{table}")
    target.append(snapshot.table(table).withColumn("origin", lit("snapshot")))
    insert_exports(
        target,
        Table(spark, f"{folder}/rejects"),
        filter_export_lines(snapshot.file_lines(), table),
        table,
    )
    return target.read()


def order_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived order files into a new table, and return it."""
    return load_order_store(spark, data_dir).read()


def order_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stored orders per category."""
    return load_order_store(spark, data_dir).count_categories()
