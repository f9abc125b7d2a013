"""Scheduled warehouse runs. Each run processes the day before its run date.

Progress is committed in the same write as the corresponding rows, so a run can be interrupted at any point and
safely restarted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators.joins import UniqueKey, lookup
from parcelhouse.plans.details import TOTALS_COLUMNS
from parcelhouse.plans.warehouse import (
    CUSTOMERS,
    EXPRESS_BILLS,
    SUBJECTS,
    TRANSPORT_RECORDS,
    WAYBILLS,
    Subject,
    Warehouse,
)
from parcelhouse.session import run_concurrently
from parcelhouse.sources.snapshot import SNAPSHOT_DATE, SNAPSHOT_TABLES, created_on

ONE_DAY = timedelta(days=1)

_FINISHED_RUN_KEY = "finished_run"
_FINISHED_DATES_KEY = "finished_run_dates"


def inclusive_date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def run_warehouse(
    warehouse: Warehouse,
    run_date: date,
    first_run: bool = False,
    subjects: Sequence[Subject] = tuple(SUBJECTS.values()),
) -> list[str]:
    """Build each subject's detail table and then its summary. Return the names of the tables written.

    A first run loads all facts; a later run loads the previous day's facts and sender rows, and all vehicles.
    Tables already completed by the same run are skipped.
    """
    for name in SNAPSHOT_TABLES:
        warehouse.sources.table(name)
    current_run = {"run_date": str(run_date), "first_run": first_run}
    completion_marker = {_FINISHED_RUN_KEY: current_run}

    def build_subject(subject: Subject) -> list[str]:
        written = []
        if warehouse.detail(subject).note(_FINISHED_RUN_KEY) != current_run:
            if subject is CUSTOMERS and not first_run:
                warehouse.customer_totals().add_day(
                    run_date - ONE_DAY, completion_marker
                )
            elif subject.by_day and not first_run:
                warehouse.load_days(subject, [run_date - ONE_DAY], completion_marker)
            else:
                warehouse.load_detail(subject, notes=completion_marker)
            written.append(f"{subject.name}_detail")
        if written or warehouse.summary(subject).note(_FINISHED_RUN_KEY) != current_run:
            if subject.by_day and not first_run:
                warehouse.refresh_summary(subject, completion_marker)
            else:
                warehouse.load_summary(subject, run_date, completion_marker)
            written.append(f"{subject.name}_summary")
        return written

    return [
        name
        for written in run_concurrently(warehouse.spark, build_subject, subjects)
        for name in written
    ]


def run_nightly(
    warehouse: Warehouse, subject: Subject, run_date: date, first_run: bool = False
) -> None:
    """Load the previous day into one subject's tables. A first run loads all days before ``run_date`` instead."""
    if subject is CUSTOMERS:
        merge_shipments(warehouse, run_date, first_run)
        warehouse.load_summary(subject, run_date)
    elif not subject.by_day:
        warehouse.load(subject, run_date)
    elif first_run:
        warehouse.load_detail(subject, before=run_date)
        warehouse.load_summary(subject, run_date)
    else:
        _load_run_dates(warehouse, subject, [run_date])


def backfill(
    warehouse: Warehouse,
    subject: Subject,
    run_dates: Sequence[date],
    dates_per_pass: int = 7,
) -> list[date]:
    """Backfill the unfinished nightly runs in ``run_dates`` and return their dates.

    Dates are processed in batches, because reading the lookup tables costs the same for a week as for a day.
    """
    if not subject.by_day:
        raise ValueError(f"{subject.name} is not loaded by day")
    finished_dates = set(warehouse.summary(subject).note(_FINISHED_DATES_KEY, []))
    pending_dates = sorted(
        run_date for run_date in set(run_dates) if str(run_date) not in finished_dates
    )
    for start in range(0, len(pending_dates), dates_per_pass):
        _load_run_dates(
            warehouse, subject, pending_dates[start : start + dates_per_pass]
        )
    return pending_dates


def _load_run_dates(
    warehouse: Warehouse, subject: Subject, run_dates: Sequence[date]
) -> None:
    days = [run_date - ONE_DAY for run_date in run_dates]
    finished_dates = {
        *warehouse.summary(subject).note(_FINISHED_DATES_KEY, []),
        *map(str, run_dates),
    }
    warehouse.load_days(subject, days)
    warehouse.refresh_summary(subject, {_FINISHED_DATES_KEY: sorted(finished_dates)})


def merge_shipments(
    warehouse: Warehouse, run_date: date, first_run: bool = False
) -> bool:
    """Merge the previous day's sender rows into the customer totals and return whether the merge was applied.

    A first run loads all sender rows before ``run_date`` instead.
    """
    if not first_run:
        return warehouse.customer_totals().add_day(run_date - ONE_DAY)
    warehouse.load_detail(CUSTOMERS, before=run_date)
    return True


def full_warehouse_run(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run an initial load of all twelve tables and return their statistics."""
    warehouse = Warehouse.fresh(spark, data_dir)
    run_warehouse(warehouse, run_date, first_run=True)
    return warehouse.describe()


def express_bill_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the bill summary after an initial load on the day before ``run_date`` and the next nightly run."""
    warehouse = Warehouse.fresh(spark, data_dir)
    run_nightly(warehouse, EXPRESS_BILLS, run_date - ONE_DAY, first_run=True)
    run_nightly(warehouse, EXPRESS_BILLS, run_date)
    return warehouse.summary(EXPRESS_BILLS).read()


def waybill_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the waybill summary after backfilling the week of nightly runs ending on ``run_date``."""
    warehouse = Warehouse.fresh(spark, data_dir)
    backfill(
        warehouse, WAYBILLS, inclusive_date_range(run_date - 6 * ONE_DAY, run_date)
    )
    return warehouse.summary(WAYBILLS).read()


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the transport records loaded by one nightly run, with the dimensions used in their summary."""
    warehouse = Warehouse.fresh(spark, data_dir)
    run_nightly(warehouse, TRANSPORT_RECORDS, run_date)
    output_columns = "id pw_waybill_number sw_id sw_name route_id company_id area_id package_id cid ctype dot_id cdt day"
    return warehouse.detail(TRANSPORT_RECORDS).read().select(*output_columns.split())


def customer_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each customer's totals after an initial load and the next nightly merge, with the count that merge added."""
    warehouse = Warehouse.fresh(spark, data_dir)
    merge_shipments(warehouse, run_date - ONE_DAY, first_run=True)
    merge_shipments(warehouse, run_date)
    new_shipments = warehouse.sources.table("tbl_consumer_sender_info").where(
        created_on([run_date - ONE_DAY])
    )
    counts = new_shipments.groupBy("ciid").count()
    customers = lookup(
        warehouse.detail(CUSTOMERS).read(),
        UniqueKey("id"),
        counts,
        "ciid",
        added="count",
    )
    return customers.selectExpr(
        "id", *TOTALS_COLUMNS, "coalesce(added, 0) AS added_count"
    )
