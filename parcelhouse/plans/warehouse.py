"""Warehouse tables for six subject areas, each with a detail table and a summary table derived from it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators.changes import build_upserts_and_deletes
from parcelhouse.operators.joins import union_all
from parcelhouse.operators.keys import KeyFilter
from parcelhouse.plans import details, summaries
from parcelhouse.plans.lookups import PrunedSources, LookupStep
from parcelhouse.plans.sendings import CustomerTotals
from parcelhouse.sizing import estimate_sort_partitions
from parcelhouse.sources.snapshot import (
    SNAPSHOT_DATE,
    Snapshot,
    Sources,
    created_before,
    created_on,
)
from parcelhouse.storage.table import Notes, Table
from parcelhouse.workspace import cached, new_work_folder

log = logging.getLogger(__name__)

# Metadata key under which a table records the upstream version it was built from.
SOURCE_VERSIONS_KEY = "built_from"


@dataclass(frozen=True)
class Subject:
    """Defines how a subject area's detail and summary tables are built.

    If ``by_day`` is set, facts are assigned to the date of their ``cdt``, so a nightly run only loads the previous
    day. Customers and vehicles represent current state instead. ``trail`` lists the join paths from the fact table
    to every lookup table that grows with business volume.
    """

    name: str
    facts: str
    widen: Callable[..., DataFrame]
    spread: summaries.DailyDistribution | None
    by_day: bool = False
    trail: Sequence[LookupStep] = ()
    rejects: Callable[[DataFrame, Sources], DataFrame] | None = None


EXPRESS_BILLS = Subject(
    "express_bill",
    "tbl_express_bill",
    details.widen_express_bills,
    summaries.summarize_express_bills,
    by_day=True,
    trail=(
        LookupStep("express_number", "tbl_pkg", "pw_bill"),
        LookupStep("cid", "tbl_customer"),
        LookupStep("cid", "tbl_consumer_address_map", "consumer_id"),
        LookupStep("address_id", "tbl_address", of="tbl_consumer_address_map"),
    ),
)
WAYBILLS = Subject(
    "waybill",
    "tbl_waybill",
    details.widen_waybills,
    summaries.summarize_waybills,
    by_day=True,
    trail=(
        LookupStep("waybill_number", "tbl_transport_record", "pw_waybill_number"),
        LookupStep(
            "transport_tool_id", "tbl_transport_tool", of="tbl_transport_record"
        ),
        LookupStep("cid", "tbl_customer"),
    ),
)
TRANSPORT_RECORDS = Subject(
    "warehouse",
    "tbl_transport_record",
    details.widen_transport_records,
    summaries.summarize_transport_records,
    by_day=True,
    trail=(
        LookupStep("pw_waybill_number", "tbl_waybill", "waybill_number"),
        LookupStep(
            "express_bill_number",
            "tbl_express_bill",
            "express_number",
            of="tbl_waybill",
        ),
        LookupStep("cid", "tbl_customer", of="tbl_express_bill"),
        LookupStep("cid", "tbl_consumer_sender_info", "ciid", of="tbl_express_bill"),
        LookupStep("pkg_id", "tbl_express_package", of="tbl_consumer_sender_info"),
        LookupStep("sw_id", "tbl_push_warehouse", "warehouse_id"),
    ),
)
CUSTOMERS = Subject("customer", "tbl_customer", details.widen_customers, None)
DOT_VEHICLES = Subject(
    "dot_vehicle",
    "tbl_dot_transport_tool",
    details.widen_dot_vehicles,
    summaries.summarize_dot_vehicles,
    rejects=details.allocations_without_vehicle,
)
WAREHOUSE_VEHICLES = Subject(
    "warehouse_vehicle",
    "tbl_warehouse_transport_tool",
    details.widen_warehouse_vehicles,
    summaries.summarize_warehouse_vehicles,
    rejects=details.allocations_without_vehicle,
)

SUBJECTS = {
    subject.name: subject
    for subject in (
        EXPRESS_BILLS,
        WAYBILLS,
        TRANSPORT_RECORDS,
        CUSTOMERS,
        DOT_VEHICLES,
        WAREHOUSE_VEHICLES,
    )
}


class Warehouse:
    """Builds the detail and summary tables in ``folder`` from ``sources``."""

    def __init__(self, sources: Sources, folder: str):
        self.spark = sources.spark
        self.sources = sources
        self.folder = folder.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create an empty warehouse in a new work folder, using the snapshot in ``data_dir`` as its source."""
        return cls(Snapshot(spark, data_dir), new_work_folder(spark, "warehouse"))

    def detail(self, subject: Subject) -> Table:
        sort_by = ["cdt"] if subject.by_day else []
        return Table(
            self.spark, f"{self.folder}/{subject.name}_detail", sort_by=sort_by
        )

    def summary(self, subject: Subject) -> Table:
        return Table(self.spark, f"{self.folder}/{subject.name}_summary")

    def rejects(self, subject: Subject) -> Table:
        return Table(self.spark, f"{self.folder}/{subject.name}_rejects")

    def customer_totals(self) -> CustomerTotals:
        return CustomerTotals(self.sources, self.detail(CUSTOMERS))

    def load_detail(
        self, subject: Subject, before: date | None = None, notes: Notes = None
    ) -> Table:
        """Denormalize all of a subject's facts, or only those created ``before`` a date, into its detail table.

        Facts and customers are upserted. Vehicle tables are overwritten so that unallocated vehicles are removed.
        """
        facts_df = self.sources.table(subject.facts)
        table = self.detail(subject)
        if subject.rejects:
            rejected_count = self.rejects(subject).replace(
                subject.rejects(facts_df, self.sources), check_unique=False
            )
            log.info(
                "%s: %d rows of %s rejected",
                subject.name,
                rejected_count,
                subject.facts,
            )
        if subject is CUSTOMERS:
            written_count = self.customer_totals().load(before, notes)
        elif subject.by_day:
            facts_df = facts_df.where(created_before(before)) if before else facts_df
            written_count = table.upsert_changed(
                subject.widen(
                    facts_df, self.sources, tasks=estimate_sort_partitions(facts_df)
                ),
                notes,
            )
        else:
            written_count = table.replace(subject.widen(facts_df, self.sources), notes)
        log.info("%s: %d detail rows written", subject.name, written_count)
        return table

    def widened_days(self, subject: Subject, days: Sequence[date]) -> DataFrame:
        """Return detail rows for the facts created on ``days``, pruning reads of the large lookup tables."""
        facts_df = self.sources.table(subject.facts, created_on(days))
        return subject.widen(
            facts_df, PrunedSources(self.sources, facts_df, subject.trail)
        )

    def load_days(
        self, subject: Subject, days: Sequence[date], notes: Notes = None
    ) -> Table:
        """Upsert the facts created on ``days`` into the subject's detail table."""
        table = self.detail(subject)
        log.info(
            "%s: %d detail rows written",
            subject.name,
            table.upsert(self.widened_days(subject, days), notes),
        )
        return table

    def load_summary(
        self, subject: Subject, run_date: date | None, notes: Notes = None
    ) -> Table:
        """Rebuild the summary from the full detail table. For customers, upsert one row for the run date instead."""
        detail_table = self.detail(subject)
        summary_table = self.summary(subject)
        source_version = detail_table.version().number
        detail_df = detail_table.read()
        if subject.spread is None:
            summary_table.upsert(
                summaries.summarize_customers(detail_df, run_date),
                notes,
                check_unique=False,
            )
        else:
            undated_count = detail_df.where("day IS NULL").count()
            log.info("%s: %d detail rows have no day", subject.name, undated_count)
            notes = {
                **(notes or {}),
                "rows_without_day": undated_count,
                SOURCE_VERSIONS_KEY: source_version,
            }
            summary_table.replace(subject.spread(detail_df), notes, check_unique=False)
        return summary_table

    def refresh_summary(self, subject: Subject, notes: Notes = None) -> Table:
        """Recompute only the days whose detail rows changed since the last refresh, deleting days with no rows left."""
        detail_table = self.detail(subject)
        summary_table = self.summary(subject)
        source_version = summary_table.note(SOURCE_VERSIONS_KEY)
        if source_version is None:
            return self.load_summary(subject, None, notes)
        notes = {**(notes or {}), SOURCE_VERSIONS_KEY: detail_table.version().number}
        with cached(
            detail_table.touched_since(source_version).select("day").dropna().distinct()
        ) as changed_days_df:
            summary_df = subject.spread(
                detail_table.read(only=KeyFilter.of(changed_days_df, "day"))
            )
            summary_table.apply(
                build_upserts_and_deletes(changed_days_df.toDF("id"), summary_df),
                notes=notes,
                check_unique=False,
            )
        return summary_table

    def load(self, subject: Subject, run_date: date) -> Table:
        """Run a full load of a subject's detail and summary tables and return the summary table."""
        self.load_detail(subject)
        return self.load_summary(subject, run_date)

    def describe(
        self, subjects: Sequence[Subject] = tuple(SUBJECTS.values())
    ) -> DataFrame:
        """Return one row per detail and summary table with its layer, row count and date range."""

        def get_table_stats(
            table: Table, table_name: str, layer: str, day_column: str | None
        ) -> DataFrame:
            coverage_exprs = (
                [
                    f"min({day_column})",
                    f"max({day_column})",
                    f"count_if({day_column} IS NULL)",
                ]
                if day_column
                else ["NULL"] * 3
            )
            return table.read().selectExpr(
                f"'{table_name}' AS table_name",
                f"'{layer}' AS layer",
                "count(1) AS row_count",
                f"CAST({coverage_exprs[0]} AS string) AS first_day",
                f"CAST({coverage_exprs[1]} AS string) AS last_day",
                f"CAST({coverage_exprs[2]} AS bigint) AS undated_rows",
            )

        stats_dfs = []
        for subject in subjects:
            day_column = "day" if subject.spread else None
            stats_dfs.append(
                get_table_stats(
                    self.detail(subject), f"{subject.name}_detail", "dwd", day_column
                )
            )
            stats_dfs.append(
                get_table_stats(
                    self.summary(subject), f"{subject.name}_summary", "dws", "id"
                )
            )
        return union_all(stats_dfs)


def express_bill_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every bill with its customer, address, courier, dot, company and code descriptions."""
    return Warehouse.fresh(spark, data_dir).load_detail(EXPRESS_BILLS).read()


def waybill_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every waybill with its customer, courier, area, warehouses, vehicle and route."""
    return Warehouse.fresh(spark, data_dir).load_detail(WAYBILLS).read()


def warehouse_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every transport record with its warehouse, company, area, package, customer and dot."""
    return Warehouse.fresh(spark, data_dir).load_detail(TRANSPORT_RECORDS).read()


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every customer with their first and last shipment, shipment count and amount paid."""
    return Warehouse.fresh(spark, data_dir).load_detail(CUSTOMERS).read()


def dot_vehicle_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every vehicle allocated to a dot, with code descriptions, dot and company."""
    return Warehouse.fresh(spark, data_dir).load_detail(DOT_VEHICLES).read()


def warehouse_vehicle_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every vehicle allocated to a warehouse, with code descriptions, warehouse and company."""
    return Warehouse.fresh(spark, data_dir).load_detail(WAREHOUSE_VEHICLES).read()


def express_bill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bill counts and their distribution by customer type, dot, channel and terminal."""
    return Warehouse.fresh(spark, data_dir).load(EXPRESS_BILLS, SNAPSHOT_DATE).read()


def waybill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily waybill counts and their distribution by area, company, dot, route, vehicle and customer type."""
    return Warehouse.fresh(spark, data_dir).load(WAYBILLS, SNAPSHOT_DATE).read()


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily transport leg distribution by warehouse, dot, route, customer type, package, area and company."""
    return (
        Warehouse.fresh(spark, data_dir).load(TRANSPORT_RECORDS, SNAPSHOT_DATE).read()
    )


def customer_summary(
    spark: SparkSession, data_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return customer acquisition, retention, activity, dormancy, churn and spend metrics for the run date."""
    return Warehouse.fresh(spark, data_dir).load(CUSTOMERS, run_date).read()


def dot_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle distribution by dot, city and company for each allocation day."""
    return Warehouse.fresh(spark, data_dir).load(DOT_VEHICLES, SNAPSHOT_DATE).read()


def warehouse_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle distribution by warehouse, city and company for each allocation day."""
    return (
        Warehouse.fresh(spark, data_dir).load(WAREHOUSE_VEHICLES, SNAPSHOT_DATE).read()
    )
