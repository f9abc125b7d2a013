"""Analyses of parcel transport legs between warehouses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    percentile_approx,
    struct,
    substring,
    try_divide,
    unix_date,
    when,
)

from parcelhouse.functions.times import seconds_between, time_text, valid_day
from parcelhouse.operators.distribution import distribution_by_dimension
from parcelhouse.operators.graphs import shortest_paths
from parcelhouse.operators.joins import join_on_keys
from parcelhouse.operators.ordered import (
    OrderedGroups,
    next_value,
    with_global_row_number,
    position,
    running_sum,
)
from parcelhouse.plans.dates import legs_with_times
from parcelhouse.plans.lookups import with_route_name
from parcelhouse.sources.snapshot import Snapshot
from parcelhouse.workspace import materialize, new_work_folder

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _read_transport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("tbl_transport_record")


def build_journeys(records: DataFrame) -> DataFrame:
    """Aggregate ordered legs per waybill number: origin, destination, distance, waiting time and tracking gaps.

    Legs re-entered under a new id are deduplicated, keeping the values with the highest id.
    """
    legs = (
        legs_with_times(records)
        .where("pw_waybill_number IS NOT NULL AND started IS NOT NULL")
        .groupBy(
            col("pw_waybill_number").alias("waybill_number"),
            "started",
            "sw_id",
            "ew_id",
        )
        .agg(
            *[
                max_by(column, "id").alias(column)
                for column in ("id", "arrived", "distance")
            ]
        )
    )
    ordered_legs = OrderedGroups.of(legs, ["waybill_number"], ["started", "id"])
    legs_with_next = ordered_legs.with_columns(
        place=position(), onward=next_value(struct("sw_id", "started"))
    ).rows
    return legs_with_next.groupBy("waybill_number").agg(
        count("*").alias("leg_count"),
        expr("max(IF(place = 1, sw_id, NULL))").alias("origin_id"),
        expr("max(IF(onward IS NULL, ew_id, NULL))").alias("destination_id"),
        time_text(F.min("started")).alias("departed_at"),
        time_text(expr("max(IF(onward IS NULL, arrived, NULL))")).alias("arrived_at"),
        expr("sum(coalesce(distance, 0))").alias("total_distance"),
        expr(
            "count_if(onward IS NOT NULL AND (ew_id = onward.sw_id) IS NOT TRUE)"
        ).alias("break_count"),
        F.sum(greatest(seconds_between("arrived", "onward.started"), lit(0))).alias(
            "waiting_seconds"
        ),
    )


def compute_punctuality(records: DataFrame) -> DataFrame:
    """Compute total, measured and late leg counts, and mean and exact median delay, per route and departure month.

    The median uses cumulative counts per delay value, so no single task holds all the rows of a skewed route.
    """
    group_keys = ["route_id", "month"]
    delay = when(
        col("arrived") >= col("started"), seconds_between("promised", "arrived")
    )
    delay_counts = (
        legs_with_times(records)
        .where("started IS NOT NULL")
        .groupBy(
            "route_id",
            substring("start_vehicle_dt", 1, 7).alias("month"),
            delay.alias("delay"),
        )
        .agg(count("*").alias("legs"))
    )
    delay_counts = materialize(delay_counts, "delays")
    metrics = delay_counts.groupBy(*group_keys).agg(
        F.sum("legs").alias("leg_count"),
        expr("sum(IF(delay IS NULL, 0, legs))").alias("measured_count"),
        expr("sum(IF(delay > 0, legs, 0))").alias("late_count"),
        expr(
            "try_divide(sum(double(delay) * legs), sum(IF(delay IS NULL, 0, legs)))"
        ).alias("avg_delay_seconds"),
    )
    ordered_delays = OrderedGroups.of(
        delay_counts, group_keys, ["delay"], is_stored=True
    )
    cumulative_counts = ordered_delays.with_columns(
        through=running_sum(expr("IF(delay IS NULL, 0, legs)"))
    ).rows
    is_median_row = "measured_count BETWEEN 2 * (through - legs) AND 2 * through"
    median = expr(f"avg(IF({is_median_row}, delay, NULL))").alias(
        "median_delay_seconds"
    )
    return (
        join_on_keys(cumulative_counts, metrics, group_keys, "inner")
        .groupBy(*metrics.columns)
        .agg(median)
    )


def export_sorted(
    rows: DataFrame, folder: str, order: Sequence[str] = ("cdt", "id")
) -> DataFrame:
    """Write sorted rows with a ``row_no`` to a new folder and return them. File names follow the sort order."""
    numbered = with_global_row_number(rows, order, "row_no")
    numbered.write.parquet(folder)
    return rows.sparkSession.read.schema(numbered.schema).parquet(folder)


def waybill_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waybill's origin, destination, distance, waiting time and tracking gaps."""
    return build_journeys(_read_transport_records(spark, data_dir))


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late arrival counts and delay statistics per route and month."""
    sources = Snapshot(spark, data_dir)
    metrics = compute_punctuality(sources.table("tbl_transport_record"))
    return with_route_name(metrics, sources).select(
        "route_id", "month", "route_name", *metrics.columns[2:]
    )


def warehouse_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily inbound and outbound legs per warehouse, with a running balance and rolling 7-day outbound total."""
    movements_expr = """inline(array(
        struct(sw_id AS warehouse_id, date(started) AS day, false AS is_inbound),
        struct(ew_id AS warehouse_id, date(arrived) AS day, true AS is_inbound)
    ))"""
    daily_counts = (
        legs_with_times(_read_transport_records(spark, data_dir))
        .selectExpr(movements_expr)
        .dropna()
        .groupBy("warehouse_id", "day")
        .agg(
            expr("count_if(is_inbound) AS inbound"),
            expr("count_if(NOT is_inbound) AS outbound"),
        )
    )
    # Skew is not a concern for this window: each warehouse is already aggregated to one row per day.
    warehouse_window = Window.partitionBy("warehouse_id").orderBy(unix_date("day"))
    return daily_counts.withColumns(
        {
            "running_balance": F.sum(col("inbound") - col("outbound")).over(
                warehouse_window
            ),
            "outbound_7_days": F.sum("outbound").over(
                warehouse_window.rangeBetween(-6, 0)
            ),
        }
    )


def shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average distance driven with the shortest path over open routes, per origin-destination pair."""
    sources = Snapshot(spark, data_dir)
    endpoint_keys = ["origin_id", "destination_id"]
    journey_stats = (
        build_journeys(sources.table("tbl_transport_record"))
        .dropna(subset=endpoint_keys)
        .groupBy(*endpoint_keys)
    )
    journey_stats = journey_stats.agg(
        count("*").alias("journey_count"), avg("total_distance").alias("avg_driven_m")
    )
    journey_stats = materialize(journey_stats, "travelled")
    routes = sources.table("tbl_route").where("state = 1 AND mileage_m > 0")
    routes = routes.selectExpr(
        "start_warehouse_id AS source",
        "end_warehouse_id AS target",
        "mileage_m AS length",
    )
    paths = shortest_paths(
        routes.dropna(), journey_stats.selectExpr("origin_id AS origin")
    )
    comparison = journey_stats.join(
        paths.toDF(*endpoint_keys, "shortest_m", "hop_count"), endpoint_keys, "left"
    )
    return comparison.withColumn(
        "detour_ratio", try_divide("avg_driven_m", "shortest_m")
    )


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 transit times, per start warehouse and for the whole network."""
    legs = legs_with_times(_read_transport_records(spark, data_dir)).select(
        "sw_id", seconds_between("started", "arrived").alias("seconds")
    )
    return (
        legs.where("seconds >= 0")
        .rollup("sw_id")
        .agg(
            expr("IF(grouping(sw_id) = 1, 'all', 'warehouse') AS scope"),
            count("*").alias("leg_count"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .selectExpr(
            "scope",
            "sw_id",
            "leg_count",
            "found[0] AS p50_seconds",
            "found[1] AS p90_seconds",
            "found[2] AS p99_seconds",
        )
    )


def daily_distribution(
    spark: SparkSession,
    data_dir: str,
    table: str = "tbl_transport_record",
    dimensions: Sequence[str] = ("sw_id", "ew_id", "route_id", "transport_tool_id"),
) -> DataFrame:
    """Compute a table's daily row distribution per dimension, including the most and least frequent values."""
    rows = Snapshot(spark, data_dir).table(table).withColumn("day", valid_day("cdt"))
    return distribution_by_dimension(rows, "day", dimensions)


def time_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transport records globally sorted by creation time, and return the exported rows."""
    records = _read_transport_records(spark, data_dir).select(
        "id", "pw_waybill_number", "sw_id", "ew_id", "cdt"
    )
    return export_sorted(records, new_work_folder(spark, "export"))
