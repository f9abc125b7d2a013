"""Customer analytics: lifecycle stages, cohort retention, historical summaries and linked accounts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, datediff, explode, expr, lead, lit

from parcelhouse.functions.periods import date_sequence, month_index
from parcelhouse.functions.text import trim_blanks
from parcelhouse.functions.times import valid_day, valid_month
from parcelhouse.operators.graphs import connected_components
from parcelhouse.operators.joins import SkewedKey, join_on_keys, lookup
from parcelhouse.plans.details import with_package, with_shipment_totals
from parcelhouse.plans.summaries import (
    ACTIVE_MAX_DAYS,
    DORMANT_MIN_DAYS,
    CHURNED_MIN_DAYS,
    RETAINED_MAX_DAYS,
    compute_customer_metrics,
)
from parcelhouse.plans.warehouse import CUSTOMERS, Warehouse
from parcelhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot, Sources
from parcelhouse.storage.table import Table
from parcelhouse.workspace import materialize


def dated_shipments(sources: Sources) -> DataFrame:
    """Return the customer ``id``, ``day`` and ``amount`` of each shipment whose package has a valid timestamp."""
    shipments = with_package(sources.table("tbl_consumer_sender_info"), sources)
    return shipments.where("ciid IS NOT NULL AND sent_at IS NOT NULL").selectExpr(
        "ciid AS id", "date(sent_at) AS day", "amount"
    )


def with_idle_days(sources: Sources, run_date: date) -> DataFrame:
    """Return customer ids with shipment totals and ``idle_days``, the days from the last shipment to the run date."""
    totals = with_shipment_totals(sources.table("tbl_customer").select("id"), sources)
    return totals.withColumn(
        "idle_days", datediff(lit(str(run_date)), valid_day("last_sender_cdt"))
    )


def build_historical_summaries(sources: Sources, first: date, last: date) -> DataFrame:
    """Build the customer summary as of the start of each date from ``first`` through ``last``.

    The data is read once for all dates. A customer's metrics change only on the day after a registration or
    shipment, so each customer has a few validity intervals with constant metrics. Matching intervals are
    pre-aggregated, and only the aggregates are exploded to one row per date.
    """
    if last < first:
        raise ValueError(f"the range of run dates ends before {first}")
    start, end = f"DATE '{first}'", f"DATE '{last}'"
    registrations = (
        sources.table("tbl_customer")
        .select("id", valid_day("reg_dt").alias("day"))
        .dropna()
    )
    events = (
        dated_shipments(sources)
        .selectExpr("*", "day AS sent")
        .unionByName(
            registrations.selectExpr("*", "day AS registered"), allowMissingColumns=True
        )
    )
    daily_activity = (
        events.where(f"day < {end}")
        .groupBy("id", expr(f"greatest(day + 1, {start}) AS since"))
        .agg(
            *[F.max(column).alias(column) for column in ("registered", "sent")],
            count("sent").alias("sendings"),
            F.sum("amount").alias("amount"),
        )
    )
    # A customer has at most one row for each run date.
    customer_window = Window.partitionBy("id").orderBy("since")
    intervals = (
        daily_activity.select(
            "since",
            coalesce(lead("since").over(customer_window) - 1, expr(end)).alias(
                "through"
            ),
            F.max("registered").over(customer_window).alias("registered"),
            F.max("sent").over(customer_window).alias("last_sent"),
            F.sum("sendings").over(customer_window).alias("total_count"),
            F.sum("amount").over(customer_window).alias("total_amount"),
        )
        .where("registered IS NOT NULL")
        .withColumn(
            "registered",
            expr(f"IF(registered >= trunc({start} - 1, 'month'), registered, NULL)"),
        )
        .groupBy("since", "through", "registered", "last_sent")
        .agg(
            count("*").alias("customers"),
            count("last_sent").alias("senders"),
            F.sum("total_count").alias("total_count"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    zero_baseline = sources.spark.sql(
        f"SELECT {start} AS since, {end} AS through, 0 AS customers, 0 AS senders"
    )
    intervals = intervals.unionByName(zero_baseline, allowMissingColumns=True)
    return compute_customer_metrics(
        intervals.withColumn("run_date", explode(date_sequence("since", "through")))
    )


def backfill_summaries(warehouse: Warehouse, first: date, last: date) -> Table:
    """Upsert one customer summary for each run date from ``first`` through ``last``."""
    table = warehouse.summary(CUSTOMERS)
    table.upsert(
        build_historical_summaries(warehouse.sources, first, last), check_unique=False
    )
    return table


def build_account_edges(sources: Sources) -> DataFrame:
    """Build edges between customers who share a mobile number or an address.

    Each customer links only to the minimum id with the same value, so the edge count is linear in the group size.
    """
    customers = sources.table("tbl_customer")
    mobiles = customers.select("id", trim_blanks("mobile").alias("shared")).where(
        "shared != ''"
    )
    address_map = sources.table("tbl_consumer_address_map").selectExpr(
        "consumer_id AS id", "address_id AS shared"
    )
    addresses = join_on_keys(address_map, customers.select("id"), ["id"], "left_semi")
    addresses = join_on_keys(
        addresses,
        sources.table("tbl_address").selectExpr("id AS shared"),
        ["shared"],
        "left_semi",
    )

    def build_star_edges(accounts: DataFrame, join_key: str | SkewedKey) -> DataFrame:
        hubs = (
            accounts.groupBy("shared")
            .agg(F.min("id").alias("hub"), F.max("id").alias("rim"))
            .where("hub < rim")
        )
        return (
            lookup(accounts, join_key, hubs, "shared", hub="hub")
            .where("id != hub")
            .selectExpr("hub AS a", "id AS b")
        )

    return build_star_edges(mobiles, SkewedKey(mobiles, "shared")).union(
        build_star_edges(addresses, SkewedKey(address_map, "shared"))
    )


def customer_summary_backfill(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE, days: int = 30
) -> DataFrame:
    """Backfill and return customer summaries for the last ``days`` run dates, each as of the start of that day."""
    return backfill_summaries(
        Warehouse.fresh(spark, data_dir), run_date - timedelta(days=days - 1), run_date
    ).read()


def customer_lifecycle(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Assign each customer a lifecycle stage using the same inactivity thresholds as the customer summary."""
    stage = f"""CASE
        WHEN total_count IS NULL THEN 'never'
        WHEN idle_days IS NULL THEN 'undated'
        WHEN idle_days <= {ACTIVE_MAX_DAYS} THEN 'active'
        WHEN idle_days < {DORMANT_MIN_DAYS} THEN 'retained'
        WHEN idle_days <= {RETAINED_MAX_DAYS} THEN 'sleeping'
        WHEN idle_days < {CHURNED_MIN_DAYS} THEN 'lapsing'
        ELSE 'lost'
    END AS stage"""
    customers = with_idle_days(Snapshot(spark, data_dir), run_date)
    return customers.selectExpr("id", "idle_days", stage, "total_count", "total_amount")


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort that ships in its registration month and each later month."""
    sources = Snapshot(spark, data_dir)
    customers = (
        sources.table("tbl_customer")
        .select(
            "id",
            valid_month("reg_dt").alias("cohort"),
            month_index(valid_day("reg_dt")).alias("joined"),
        )
        .dropna()
    )
    cohort_sizes = customers.groupBy("cohort").count()
    active_months = (
        dated_shipments(sources)
        .select("id", month_index("day").alias("month"))
        .distinct()
    )
    active_counts = (
        active_months.join(customers, "id")
        .where("month >= joined")
        .groupBy("cohort", expr("month - joined AS month_offset"))
        .agg(count("*").alias("active_customers"))
    )
    return lookup(
        active_counts, "cohort", cohort_sizes, "cohort", cohort_size="count"
    ).selectExpr(
        "cohort",
        "month_offset",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention_rate",
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked, directly or transitively, by a mobile number or an address."""
    sources = Snapshot(spark, data_dir)
    members = materialize(
        connected_components(materialize(build_account_edges(sources), "links")),
        "linked-accounts",
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    component_key = SkewedKey(members, "component", spread_by="node")
    members = lookup(
        members, component_key, groups, "component", least="least", size="size"
    )
    customers = lookup(
        sources.table("tbl_customer"), "id", members, "node", least="least", size="size"
    )
    return customers.selectExpr(
        "id", "coalesce(least, id) AS group_id", "coalesce(size, 1) AS group_size"
    )
