"""The calendar dimension and date/time jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    month,
    quarter,
    struct,
    weekofyear,
    when,
    year,
)

from parcelhouse.functions import periods, times
from parcelhouse.functions.periods import period_end, period_start
from parcelhouse.functions.times import time_text, valid_day, valid_time
from parcelhouse.sources.snapshot import SNAPSHOT_DATE, Snapshot
from parcelhouse.storage.table import Table
from parcelhouse.workspace import new_work_folder

# Periods relative to the run date, as (calendar unit, offset).
RELATIVE_PERIODS = {
    "today": ("day", 0),
    "yesterday": ("day", -1),
    "tomorrow": ("day", 1),
    "this_week": ("week", 0),
    "last_week": ("week", -1),
    "this_month": ("month", 0),
    "last_month": ("month", -1),
    "this_quarter": ("quarter", 0),
    "this_year": ("year", 0),
}


def calendar(spans: DataFrame, step: int = 7) -> DataFrame:
    """Generate one row per day from ``first_day`` through ``last_day``, with its week, month, quarter and year."""
    bounds = [
        bound_fn("day", unit).alias(f"{unit}_{suffix}")
        for unit in ("week", "month", "quarter", "year")
        for suffix, bound_fn in (("start", period_start), ("end", period_end))
    ]
    return spans.select(
        explode(periods.date_sequence("first_day", "last_day")).alias("day")
    ).select(
        "day",
        year("day").alias("year"),
        quarter("day").alias("quarter"),
        month("day").alias("month"),
        expr("extract(YEAROFWEEK FROM day)").alias("iso_year"),
        weekofyear("day").alias("iso_week"),
        periods.weekday_name("day").alias("weekday_name"),
        *bounds,
        periods.is_leap_year("day").alias("is_leap_year"),
        periods.is_step_day("day", step).alias("is_step_day"),
    )


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the calendar dimension, covering every year from the earliest bill to the latest."""
    bill_dates = (
        Snapshot(spark, data_dir)
        .table("tbl_express_bill")
        .select(valid_day("cdt").alias("day"))
    )
    date_range = bill_dates.agg(
        period_start(F.min("day"), "year").alias("first_day"),
        period_end(F.max("day"), "year").alias("last_day"),
    )
    table = Table(spark, new_work_folder(spark, "calendar"), ["day"])
    table.replace(calendar(date_range), check_unique=False)
    return table.read()


def period_bill_counts(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the bounds, bill count and late pickup count of each period relative to the run date."""
    today = lit(str(run_date)).cast("date")
    cdt = col("cdt")
    daily = (
        Snapshot(spark, data_dir)
        .table("tbl_express_bill")
        .where((cdt >= f"{run_date.year - 1}-12") & (cdt < f"{run_date.year + 1}-02"))
        .groupBy(valid_day(cdt).alias("day"))
        .agg(
            count("*").alias("bill_count"),
            expr("count_if(is_collect_package_timeout = 1) AS timeout_count"),
        )
    )
    period_structs = []
    for period, (unit, offset) in RELATIVE_PERIODS.items():
        start = period_start(today, unit, offset)
        end = period_end(today, unit, offset)
        in_period = col("day").between(start, end)
        counts = [
            coalesce(F.sum(when(in_period, daily[name])), lit(0)).alias(name)
            for name in daily.columns[1:]
        ]
        period_structs.append(
            struct(
                lit(period).alias("period"),
                start.alias("first_day"),
                end.alias("last_day"),
                *counts,
            )
        )
    return daily.agg(array(*period_structs).alias("periods")).select(inline("periods"))


def legs_with_times(records: DataFrame) -> DataFrame:
    """Add ``started``, ``promised`` and ``arrived`` timestamps to transport records; invalid values become null."""
    return records.withColumns(
        {
            "started": valid_time("start_vehicle_dt"),
            "promised": valid_time("predict_arrivals_dt"),
            "arrived": valid_time("actual_arrivals_dt"),
        }
    )


def _load_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs_with_times(Snapshot(spark, data_dir).table("tbl_transport_record"))


def transport_time_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leg's time from departure to arrival in milliseconds, whole days and calendar days."""
    return _load_legs(spark, data_dir).select(
        "id",
        (times.seconds_between("started", "arrived") * 1000).alias("elapsed_ms"),
        times.whole_days_between("started", "arrived").alias("whole_days"),
        times.calendar_days_between("started", "arrived").alias("calendar_days"),
    )


def transport_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each leg's planned arrival, its departure minus and plus one day, and the Monday of that week."""
    return _load_legs(spark, data_dir).select(
        "id",
        time_text(times.shift_minutes("started", "duration")).alias("planned_arrival"),
        time_text(times.shift_days("started", -1)).alias("day_before"),
        time_text(times.shift_days("started", 1)).alias("day_after"),
        period_start("started", "week").alias("week_monday"),
    )


def transport_interval_flags(
    spark: SparkSession, data_dir: str, instant: str = "2024-03-14 12:00:00"
) -> DataFrame:
    """Order each leg's predicted and actual arrivals; flag same-week legs and those in transit at ``instant``."""
    return _load_legs(spark, data_dir).select(
        "id",
        time_text(least("promised", "arrived")).alias("earlier_arrival"),
        time_text(greatest("promised", "arrived")).alias("later_arrival"),
        times.is_within(lit(instant).cast("timestamp_ntz"), "started", "arrived").alias(
            "under_way"
        ),
        periods.same_week("started", "arrived").alias("same_week"),
    )


def login_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer's last login from any of four formats into a standard string and epoch seconds."""
    customers = Snapshot(spark, data_dir).table("tbl_customer")
    parsed_logins = customers.select(
        "id", *[parse("last_login_dt").alias(fmt) for fmt, parse in times.FORMS.items()]
    )
    matched_formats = [when(col(fmt).isNotNull(), fmt) for fmt in times.FORMS]
    login_time = coalesce(*times.FORMS)
    return parsed_logins.select(
        "id",
        coalesce(*matched_formats, lit("unknown")).alias("form"),
        time_text(login_time).alias("login_time"),
        times.epoch_seconds(login_time).alias("epoch_seconds"),
    )
