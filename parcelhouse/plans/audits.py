"""Data quality audits of the source tables: row counts, date coverage, code usage and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from parcelhouse.functions.periods import date_sequence
from parcelhouse.functions.times import valid_day
from parcelhouse.operators.changes import DELETE, latest_per_key
from parcelhouse.operators.joins import union_all
from parcelhouse.plans.lookups import with_code
from parcelhouse.sources import feeds
from parcelhouse.sources.registry import TABLES, TABLES_BY_TOPIC, CodeList
from parcelhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from parcelhouse.storage.table import Table
from parcelhouse.workspace import materialize, new_work_folder

FACT_TABLES = ("tbl_express_bill", "tbl_waybill", "tbl_transport_record")
FIRST_BUSINESS_DAY = date(2023, 3, 1)

# Join keys used by the detail jobs, as (source column, target column) pairs.
LINKS = {
    "bill_customer": ("tbl_express_bill.cid", "tbl_customer.id"),
    "bill_courier": ("tbl_express_bill.eid", "tbl_courier.id"),
    "bill_scan": ("tbl_express_bill.express_number", "tbl_pkg.pw_bill"),
    "bill_sender": ("tbl_express_bill.cid", "tbl_consumer_sender_info.ciid"),
    "waybill_bill": (
        "tbl_waybill.express_bill_number",
        "tbl_express_bill.express_number",
    ),
    "waybill_record": (
        "tbl_waybill.waybill_number",
        "tbl_transport_record.pw_waybill_number",
    ),
    "record_waybill": (
        "tbl_transport_record.pw_waybill_number",
        "tbl_waybill.waybill_number",
    ),
    "record_receipt": ("tbl_transport_record.sw_id", "tbl_push_warehouse.warehouse_id"),
    "sender_package": ("tbl_consumer_sender_info.pkg_id", "tbl_express_package.id"),
}

# The columns whose values the detail jobs look up in a code list.
CODED_COLUMNS = {
    "tbl_express_bill.order_channel_id": CodeList.ORDER_CHANNEL,
    "tbl_express_bill.order_terminal_type": CodeList.ORDER_TERMINAL,
    "tbl_waybill.order_channel_id": CodeList.ORDER_CHANNEL,
    "tbl_customer.type": CodeList.CUSTOMER_TYPE,
    "tbl_transport_tool.type": CodeList.VEHICLE_TYPE,
    "tbl_transport_tool.state": CodeList.VEHICLE_STATE,
}


def reconcile_row_counts(snapshot_ids: DataFrame, messages: DataFrame) -> DataFrame:
    """Count snapshot, added, removed and current rows per registered table, plus an ``ALL`` total."""
    key_cols = ["table_name", "id"]
    changes = feeds.filter_accepted(
        feeds.parse_messages(messages, list(TABLES_BY_TOPIC), fields=[])
    ).select(*key_cols, "op", "change_order")
    latest_df = latest_per_key(changes, key_cols, "change_order").selectExpr(
        *key_cols, f"op = '{DELETE}' AS is_gone"
    )
    latest_df = materialize(latest_df, "fates")

    # Count every changed row that still exists as added, then subtract those already in the snapshot.
    count_dfs = [
        snapshot_ids.join(latest_df, key_cols, "left").selectExpr(
            "table_name",
            "1 AS before",
            "-int(is_gone IS FALSE) AS added",
            "int(is_gone IS TRUE) AS removed",
        ),
        latest_df.selectExpr(
            "table_name", "0 AS before", "int(NOT is_gone) AS added", "0 AS removed"
        ),
        messages.sparkSession.sql(
            f"SELECT explode(array{TABLES}) AS table_name, 0 AS before, 0 AS added, 0 AS removed"
        ),
    ]
    sums = {
        "snapshot": "before",
        "added": "added",
        "removed": "removed",
        "current": "before + added - removed",
    }
    counts = (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()])
    )
    with_total = counts.rollup("table_name").agg(
        *[F.sum(name).alias(f"{name}_rows") for name in sums]
    )
    return with_total.fillna({"table_name": "ALL"})


def audit_join_keys(joins: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Report the join cardinality of each named (source, target) pair of single-column DataFrames.

    Both sides are counted per key rather than joined, so a join that would explode costs no more to audit.
    """
    dfs_by_key_type: dict[str, list[DataFrame]] = {}
    for join_name, pair in joins.items():
        for df, is_source in zip(pair, (1, 0)):
            tagged_df = df.toDF("key").selectExpr(
                f"'{join_name}' AS link", "key", f"{is_source} AS is_source"
            )
            dfs_by_key_type.setdefault(pair[0].dtypes[0][1], []).append(tagged_df)
    per_key = union_all(
        union_all(dfs)
        .groupBy("link", "key")
        .agg(
            F.expr("sum(is_source) AS sources"), F.expr("sum(1 - is_source) AS targets")
        )
        .selectExpr("link", "sources", "IF(key IS NULL, NULL, targets) AS matches")
        .where("sources > 0")
        for dfs in dfs_by_key_type.values()
    )
    zero_counts = per_key.sparkSession.range(1).select(
        explode(lit(list(joins))), lit(0), lit(0)
    )
    metrics = (
        "sum(sources) AS source_rows",
        "sum(IF(matches IS NULL, sources, 0)) AS null_keys",
        "sum(IF(matches = 0, sources, 0)) AS unmatched",
        "sum(IF(matches = 1, sources, 0)) AS matched_once",
        "sum(IF(matches > 1, sources, 0)) AS matched_many",
        "max(matches) AS max_matches",
        "try_cast(sum(CAST(sources AS decimal(18)) * CAST(matches AS decimal(18))) AS bigint) AS pair_count",
    )
    return per_key.union(zero_counts).groupBy("link").agg(*map(F.expr, metrics))


def compute_daily_coverage(
    tables: Mapping[str, DataFrame], first: date, last: date
) -> DataFrame:
    """Count rows per table and ``cdt`` date, zero-filling missing days from ``first`` through ``last``."""
    bounds = [lit(str(day)).cast("date") for day in (first, last)]
    count_dfs = []
    for name, df in tables.items():
        expected = df.sparkSession.range(1).select(
            explode(date_sequence(*bounds)).alias("day"), lit(0).alias("rows")
        )
        actual = df.select(valid_day("cdt").alias("day"), lit(1).alias("rows"))
        count_dfs.append(actual.union(expected).withColumn("table_name", lit(name)))
    status = (
        when(col("day").isNull(), "undated")
        .when(~col("day").between(*bounds), "unexpected")
        .when(col("row_count") > 0, "present")
        .otherwise("missing")
    )
    return (
        union_all(count_dfs)
        .groupBy("table_name", "day")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("status", status)
    )


def _materialize_report(rows: DataFrame, name: str) -> DataFrame:
    report = Table(
        rows.sparkSession, new_work_folder(rows.sparkSession, name), rows.columns[:1]
    )
    report.replace(rows, check_unique=False)
    return report.read()


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each table's row counts before and after applying the feeds, for source reconciliation."""
    snapshot = Snapshot(spark, data_dir)
    return _materialize_report(
        reconcile_row_counts(snapshot.ids(), snapshot.messages()), "row-counts"
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts of null keys, unmatched rows and multiple matches for the detail jobs' joins."""
    snapshot = Snapshot(spark, data_dir)

    def select_join_key(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return snapshot.table(table).select(column)

    joins = {
        name: (select_join_key(source), select_join_key(target))
        for name, (source, target) in LINKS.items()
    }
    return _materialize_report(audit_join_keys(joins), "links")


def day_coverage(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Report which days each fact table has rows for, and which days before ``run_date`` are missing."""
    snapshot = Snapshot(spark, data_dir)
    return compute_daily_coverage(
        {name: snapshot.table(name) for name in FACT_TABLES},
        FIRST_BUSINESS_DAY,
        run_date - timedelta(days=1),
    )


def code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the coded columns and look up its name. Unlisted codes have no name in the detail tables."""
    snapshot = Snapshot(spark, data_dir)
    usage_dfs = []
    for qualified_name, code_list in CODED_COLUMNS.items():
        table, column = qualified_name.split(".")
        code_counts = (
            snapshot.table(table)
            .groupBy(col(column).cast("string").alias("code"))
            .count()
        )
        enriched_df = with_code(
            code_counts,
            "code",
            snapshot,
            code_list,
            listed="code",
            code_name="code_desc",
        )
        source_cols = [f"'{table}' AS table_name", f"'{column}' AS column_name"]
        usage_dfs.append(
            enriched_df.selectExpr(
                *source_cols,
                "code",
                "isnotnull(listed) AS is_listed",
                "code_name",
                "count AS row_count",
            )
        )
    return union_all(usage_dfs)
