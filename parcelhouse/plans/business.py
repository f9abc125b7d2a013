"""Business reports on bills and waybills: company revenue, top couriers, area rollups and distinct senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from parcelhouse.functions.times import valid_day, valid_month
from parcelhouse.operators.graphs import roll_up
from parcelhouse.operators.joins import SkewedKey, lookup
from parcelhouse.operators.sketches import rolling_distinct
from parcelhouse.plans.lookups import with_courier_dot, with_latest_leg, with_warehouse
from parcelhouse.plans.summaries import ACTIVE_MAX_DAYS, RETAINED_MAX_DAYS
from parcelhouse.sources.snapshot import Snapshot


def company_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate waybills, customers, weight and revenue by sending company and month, with subtotals and a grand total.

    Each waybill is attributed to the company that owns the origin warehouse of its latest leg.
    """
    snapshot = Snapshot(spark, data_dir)
    waybills = (
        snapshot.table("tbl_waybill")
        .withColumn("month", valid_month("cdt"))
        .where("month IS NOT NULL")
    )
    packages = snapshot.table("tbl_express_package")
    enriched_df = with_latest_leg(waybills, snapshot, "sw_id")
    enriched_df = lookup(
        enriched_df,
        SkewedKey(waybills, "pkg_id"),
        packages,
        weight="weight",
        paid="actual_amount",
    )
    per_customer = (
        with_warehouse(enriched_df, "sw", snapshot)
        .groupBy(col("sw_company_id").alias("company_id"), "month", "cid")
        .agg(
            count("*").alias("waybills"),
            F.sum("weight").alias("weight"),
            F.sum("paid").alias("paid"),
        )
    )
    grains_sql = """inline(array(
        struct('month', company_id, month),
        struct('quarter', company_id, concat(left(month, 5), 'Q', quarter(date(month))) AS month),
        struct('company', company_id, NULL AS month),
        struct('all', NULL AS company_id, NULL AS month)
    )) AS (grain, company_id, period)"""
    zero_total = spark.sql("SELECT 'all' AS grain, 0 AS waybills")
    return (
        per_customer.selectExpr(grains_sql, "cid", "waybills", "weight", "paid")
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", "company_id", "period")
        .agg(
            F.sum("waybills").alias("waybill_count"),
            count_distinct("cid").alias("customer_count"),
            expr("coalesce(sum(weight), 0)").alias("total_weight"),
            expr("coalesce(sum(paid), 0)").alias("revenue"),
        )
    )


def top_couriers(spark: SparkSession, data_dir: str, places: int = 3) -> DataFrame:
    """Return the top couriers by bill count per dot (branch) and month, breaking ties by fewest late pickups."""
    snapshot = Snapshot(spark, data_dir)
    monthly_counts = (
        snapshot.table("tbl_express_bill")
        .groupBy("eid", valid_month("cdt").alias("month"))
        .agg(
            count("*").alias("bill_count"),
            expr("count_if(is_collect_package_timeout = 1) AS timeout_count"),
        )
    )
    rank_window = Window.partitionBy("dot_id", "month").orderBy(
        desc("bill_count"), "timeout_count", "eid"
    )
    return (
        lookup(
            monthly_counts,
            "eid",
            snapshot.table("tbl_courier"),
            dot_id="dot_id",
            ename="name",
        )
        .where("dot_id IS NOT NULL AND month IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "dot_id", "month", "place", "eid", "ename", "bill_count", "timeout_count"
        )
    )


def area_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waybills per area, based on the courier's dot (branch), and roll the counts up the area hierarchy."""
    snapshot = Snapshot(spark, data_dir)
    per_courier = with_courier_dot(
        snapshot.table("tbl_waybill").groupBy("eid").count(), snapshot
    )
    per_area = per_courier.groupBy("manage_area_id").agg(
        F.sum("count").alias("waybills")
    )
    areas = lookup(
        snapshot.table("tbl_areas"),
        "id",
        per_area,
        "manage_area_id",
        waybills="waybills",
    )
    return roll_up(
        areas.selectExpr("id", "pid AS parent", "coalesce(waybills, 0) AS weight")
    ).selectExpr(
        "id AS area_id",
        "depth",
        "root AS root_id",
        "descendants AS descendant_count",
        "weight AS own_waybills",
        "total AS total_waybills",
    )


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bills and approximate distinct senders per day and over the trailing active and retention windows."""
    bills = (
        Snapshot(spark, data_dir)
        .table("tbl_express_bill")
        .select(valid_day("cdt").alias("day"), "cid")
        .dropna()
    )
    rolling_counts = rolling_distinct(
        bills, "day", "cid", [1, ACTIVE_MAX_DAYS, RETAINED_MAX_DAYS]
    )
    return rolling_counts.withColumnsRenamed(
        {"row_count": "bill_count", "estimate": "sender_estimate"}
    )
