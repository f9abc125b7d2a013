"""Fleet utilisation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from parcelhouse.functions.times import SECONDS_PER_DAY, to_local_epoch_seconds
from parcelhouse.operators.joins import lookup
from parcelhouse.plans.dates import legs_with_times
from parcelhouse.sources.snapshot import Snapshot

_VEHICLE_DAY = ["transport_tool_id", "day"]


def compute_daily_utilisation(records: DataFrame) -> DataFrame:
    """Compute leg count, busy seconds, seconds on multiple routes and peak concurrent legs per vehicle and day.

    A leg spans the half-open interval [start, arrival). A sweep line avoids a self-join: each leg emits a +1 and a
    -1 event for every day it overlaps, and running sums give the number of active legs. Events are pre-aggregated
    per second, so window size is bounded by the seconds in a day, regardless of how many legs a vehicle has.
    """
    legs = legs_with_times(records).where(
        "transport_tool_id IS NOT NULL AND arrived > started"
    )
    legs = legs.withColumns(
        {
            "since": to_local_epoch_seconds("started"),
            "until": to_local_epoch_seconds("arrived"),
        }
    )
    days_expr = f"explode(sequence(floor(since / {SECONDS_PER_DAY}), floor((until - 1) / {SECONDS_PER_DAY}))) AS day"
    events_expr = f"""inline(array(
        struct(greatest(since, day * {SECONDS_PER_DAY}) AS second, 1 AS step),
        struct(least(until, (day + 1) * {SECONDS_PER_DAY}) AS second, -1 AS step)
    ))"""
    events = (
        legs.selectExpr("transport_tool_id", "route_id", "since", "until", days_expr)
        .selectExpr(*_VEHICLE_DAY, "route_id", events_expr)
        .groupBy(*_VEHICLE_DAY, "route_id", "second")
        .agg(F.sum("step").alias("step"), expr("count_if(step = 1) AS begun"))
        .withColumn(
            "on_route",
            F.sum("step").over(
                Window.partitionBy(*_VEHICLE_DAY, "route_id").orderBy("second")
            ),
        )
    )
    route_delta = expr(
        "IF(route_id IS NULL, 0, int(on_route > 0) - int(on_route - step > 0))"
    )
    running_window = Window.partitionBy(*_VEHICLE_DAY).orderBy("second")
    return (
        events.groupBy(*_VEHICLE_DAY, "second")
        .agg(
            F.sum("step").alias("step"),
            F.sum(route_delta).alias("route_step"),
            F.sum("begun").alias("begun"),
        )
        .withColumns(
            {
                "legs": F.sum("step").over(running_window),
                "routes": F.sum("route_step").over(running_window),
                "lasting": lead("second").over(running_window) - col("second"),
            }
        )
        .groupBy(*_VEHICLE_DAY)
        .agg(
            F.sum("begun").alias("leg_count"),
            expr("sum(IF(legs > 0, lasting, 0)) AS busy_seconds"),
            expr("sum(IF(routes > 1, lasting, 0)) AS conflict_seconds"),
            F.max("legs").alias("peak_legs"),
        )
        .withColumn("day", expr("date_from_unix_date(int(day))"))
    )


def vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's daily time in transit and the time it is double-booked on different routes."""
    sources = Snapshot(spark, data_dir)
    utilisation = compute_daily_utilisation(sources.table("tbl_transport_record"))
    enriched = lookup(
        utilisation,
        "transport_tool_id",
        sources.table("tbl_transport_tool"),
        license_plate="license_plate",
    )
    return enriched.select(*_VEHICLE_DAY, "license_plate", *utilisation.columns[2:])
